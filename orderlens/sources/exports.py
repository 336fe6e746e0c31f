"""Order lines as the order system exports them: CSV text in UTF-8."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.exprs import parse_dmy_date
from orderlens.sources.tables import ORDER_LINES_SCHEMA

#: Headings of an export, in order, and the columns they are read as.
HEADINGS = {
    "Row ID": "row_id", "Order ID": "order_id", "Order Date": "order_date", "Ship Date": "ship_date",
    "Ship Mode": "ship_mode", "Customer ID": "customer_id", "Customer Name": "customer_name", "Segment": "segment",
    "Country": "country", "City": "city", "State": "state", "Postal Code": "postal_code", "Region": "region",
    "Product ID": "product_id", "Category": "category", "Sub-Category": "sub_category",
    "Product Name": "product_name", "Sales": "sales", "Quantity": "quantity", "Discount": "discount",
    "Profit": "profit",
}
#: Text may hold commas, quotes (doubled), backslashes, line breaks and outer spaces.
CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "lineSep": "\n",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the export files under ``path``, repeats included.

    Dates are parsed by the rule of the clean lines; an empty field is null.  A
    byte-order mark is skipped.  Numbers that don't parse stop the job instead
    of turning into nulls.  As a field may hold line breaks, Spark reads each
    file in one task: large exports should come as many files."""
    kinds = {f.name: f.dataType for f in ORDER_LINES_SCHEMA}
    schema = T.StructType([T.StructField(name, kinds[name]) for name in HEADINGS.values()])
    rows = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(path)
    texts = {f.name: F.nullif(f.name, F.lit("")) for f in schema if isinstance(f.dataType, T.StringType)}
    return rows.withColumns({**texts, "order_date": parse_dmy_date("order_date"), "ship_date": parse_dmy_date("ship_date")})
