"""Cleaning rules that turn the raw order-line export into clean lines.

Rules, applied to every row:
  * exact repeats count once (copies share their row_id, so the de-duplication
    shuffles on row_id only);
  * order_date / ship_date are valid only as D-Mon-YY naming a real date;
  * ship_mode is matched without case / extra white space to the four classes;
  * a row is quarantined, with the first failing rule as its reason, when
    order_date is null, sales is null, quantity is null or <= 0, discount is
    null or outside [0, 1], or profit is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.exprs import normalise_ship_mode, parse_dmy_date

CLEAN_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "country", "city", "state", "postal_code", "region",
    "product_id", "category", "sub_category", "product_name", "sales", "quantity",
    "discount", "profit",
]

# Quarantine rules in the order they are checked; the first one failing names
# the reason.
QUARANTINE_RULES = [
    ("order_date", "order_date is null or not a valid D-Mon-YY date"),
    ("sales", "sales is null"),
    ("quantity", "quantity is null or not positive"),
    ("discount", "discount is null or outside [0, 1]"),
    ("profit", "profit is null"),
]


def standardise(raw: DataFrame) -> DataFrame:
    """Parse dates and normalise ship modes; every other column unchanged."""
    return raw.withColumns({
        "order_date": parse_dmy_date("order_date"),
        "ship_date": parse_dmy_date("ship_date"),
        "ship_mode": normalise_ship_mode("ship_mode"),
    })


def quarantine_reason() -> F.Column:
    """First failing rule of a standardised row, or null when it is clean."""
    checks = [
        F.col("order_date").isNull(),
        F.col("sales").isNull(),
        F.col("quantity").isNull() | (F.col("quantity") <= 0),
        F.col("discount").isNull() | (F.col("discount") < 0) | (F.col("discount") > 1),
        F.col("profit").isNull(),
    ]
    reason = F.lit(None).cast("string")
    for (name, _), failed in reversed(list(zip(QUARANTINE_RULES, checks))):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def drop_repeats(raw: DataFrame) -> DataFrame:
    """Exact repeats once.  Rows sharing a row_id are whole-row copies, so one
    row per row_id is kept; the shuffle is keyed on a single long column and
    map-side partial aggregation drops most copies before it."""
    return raw.dropDuplicates(["row_id"])


def with_reason(raw: DataFrame) -> DataFrame:
    return standardise(raw).withColumn("reason", quarantine_reason())


def clean_lines(raw: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    """Clean lines: distinct, standardised rows that pass every rule."""
    cols = CLEAN_COLUMNS + (["loaded_at"] if keep_loaded_at else [])
    checked = with_reason(raw).filter(F.col("reason").isNull())
    return drop_repeats(checked.select(*cols))


def quarantined_lines(raw: DataFrame) -> DataFrame:
    """Rows failing a rule, once each, with the first failing rule as reason."""
    return drop_repeats(with_reason(raw).filter(F.col("reason").isNotNull()))


# Reference SQL (DuckDB dialect) of the cleaning rules, written independently
# of the DataFrame code above; tests compare the two on the same tables.
_DMY = (r"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{2}}') THEN "
        r"try(make_date(2000 + CAST(split_part({c}, '-', 3) AS INTEGER), "
        r"list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], "
        r"lower(split_part({c}, '-', 2))), CAST(split_part({c}, '-', 1) AS INTEGER))) END")

_SHIP = (r"CASE lower(regexp_replace(regexp_replace(ship_mode, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) "
         r"WHEN 'standard class' THEN 'Standard Class' WHEN 'second class' THEN 'Second Class' "
         r"WHEN 'first class' THEN 'First Class' WHEN 'same day' THEN 'Same Day' END")



def dmy_date_sql(column: str) -> str:
    """DuckDB expression of the D-Mon-YY date rule for one text column."""
    return _DMY.format(c=column)


STANDARDISED_LINES_SQL = f"""
SELECT DISTINCT row_id, order_id,
       {_DMY.format(c='order_date')} AS order_date,
       {_DMY.format(c='ship_date')} AS ship_date,
       {_SHIP} AS ship_mode,
       customer_id, customer_name, segment, country, city, state, postal_code, region,
       product_id, category, sub_category, product_name, sales, quantity, discount, profit,
       loaded_at
FROM order_lines"""

CLEAN_LINES_WITH_LOAD_TIME_SQL = f"""
SELECT * FROM ({STANDARDISED_LINES_SQL}) s
WHERE order_date IS NOT NULL AND sales IS NOT NULL AND quantity > 0
  AND discount BETWEEN 0 AND 1 AND profit IS NOT NULL"""

CLEAN_LINES_SQL = f"SELECT * EXCLUDE (loaded_at) FROM ({CLEAN_LINES_WITH_LOAD_TIME_SQL}) c"
