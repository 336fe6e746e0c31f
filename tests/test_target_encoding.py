"""Encodings that leave a line's own fold out, on lines made up here."""

import pytest

from orderlens.operators import encoding, segments


def _rows(spark, first=1.0):
    rows = [(i, i % 5, ["A", "a ", None, "B"][i % 4], "X", float(i * i % 17) / 3) for i in range(57)] + [(99, 0, "only here", "X", 5.0)]
    rows[0] = (0, 0, "A", "X", first)
    return rows, spark.createDataFrame(rows, "row_id long, fold int, city string, state string, profit double")


def test_encoded_from_other_folds(spark):
    rows, df = _rows(spark)
    got = {r.row_id: r for r in encoding.out_of_fold_encoding(df, ["city", "state"]).collect()}
    assert len(got) == len(rows)
    for row_id, fold, city, state, _ in rows:
        other = [r for r in rows if r[1] != fold]
        mean = sum(r[4] for r in other) / len(other)
        for value, at, encoded in ((city, 2, got[row_id].city_encoded), (state, 3, got[row_id].state_encoded)):
            same = [r[4] for r in other if r[at] == value]
            assert encoded == pytest.approx((sum(same) + 10 * mean) / (len(same) + 10))


def test_own_target_does_not_matter(spark):
    first, second = ({r.row_id: r.city_encoded for r in encoding.out_of_fold_encoding(_rows(spark, v)[1], ["city"]).collect() if r.fold == 0}
                     for v in (1.0, 1e9 / 7))
    assert first == second


def test_names_given_once(spark):
    means = {"m": [(9, 1, 1), (1, 9, 5), (2, 3, 9), (8, 2, 2), (3, 2, 2)], "two": [(5, 1, 1), (5, 2, 2)], "four": [(4, 1, 1), (1, 9, 5), (2, 3, 9), (3, 3, 3)]}
    rows = [(model, c, metric, float(x)) for model, clusters in means.items() for c, values in enumerate(clusters)
            for metric, x in zip(("recency", "frequency", "monetary"), values)]
    got = segments.segment_names_v2(spark.createDataFrame(rows, "model_id string, cluster int, metric string, mean double"))
    assert {(r.model_id, r.cluster): r.segment_name for r in got.collect()} == {
        ("m", 0): "Lost", ("m", 2): "Big Spenders", ("m", 1): "Loyal Customers", ("m", 3): "Hibernating", ("m", 4): "Low Value",
        ("two", 0): "Lost", ("two", 1): "Big Spenders",
        ("four", 0): "Lost", ("four", 2): "Big Spenders", ("four", 1): "Loyal Customers", ("four", 3): "Low Value"}
