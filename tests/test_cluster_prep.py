"""Clustering features are fitted and scaled without going back to the order lines."""

from orderlens.operators import segments


def test_customers_are_read_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(row):
        seen.add(1)
        return row
    customers = [(f"C{i}", i, i % 7, float(i), i / 2, float(-i)) for i in range(20)]
    rfm = spark.createDataFrame(spark.sparkContext.parallelize(customers, 2).map(count),
                                "customer_id string, recency int, frequency long, monetary double, avg_order_value double, avg_profit double")
    prep = segments.cluster_prep(rfm)
    assert prep.count() == len(prep.collect()) == 20
    assert seen.value == 20
