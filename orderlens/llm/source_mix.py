"""Mix sources to target weights by weighted sampling without replacement.

Every document draws an exponential key whose rate is its quality weight
(Efraimidis-Spirakis); a source's documents in key order are a weighted random
order.  A source whose word budget exceeds its size is first repeated whole;
the rest of the budget is filled in key order up to a prefix sum of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.common import WORD, join_groups, read_documents, staged, text_of

#: Sources in code-point order take these weights in turn.
WEIGHTS = (1, 2, 3)
#: No source is repeated beyond this.
MAX_EPOCHS = 3
#: A source's documents are summed in key ranges of about this many rows.
ROWS_PER_RANGE = 10_000
SEED = 17


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def quality_weight(text: Column) -> Column:
    """1 for plain prose, towards 0 as markup symbols fill the text."""
    symbols = F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", ""))
    return 1 / (1 + 20 * symbols / F.greatest(F.length(text), F.lit(1)))


def sampling_key(identity: list[Column], weight: Column, seed: int = SEED) -> Column:
    """Exponential variate of rate ``weight``, a function of the row and the
    seed alone, so that reruns and retried tasks draw the same one."""
    bits = F.xxhash64(F.lit(seed), *identity).bitwiseAND(F.lit((1 << 52) - 1))
    return -F.log((bits + 0.5) / float(1 << 52)) / weight


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Share the words of all sources out by weight.  ``totals`` has one row
    per source (source, source_size); the result adds ``target``.

    A target stops at ``max_epochs`` times its source's size and the excess
    goes to the others by weight.  With sources in order of size by weight,
    the capped ones come first, so the common level is the highest that any
    split into capped and open sources gives."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    still_open = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return totals.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place)) \
        .withColumn("cap", F.col("source_size") * float(max_epochs)) \
        .withColumn("level", (F.sum("source_size").over(everything) - before) / still_open) \
        .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight"))) \
        .drop("weight", "cap", "level")


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a written table with ``row``, a number of each, which tells
    repeated rows apart, and ``_source``, the source as a key without nulls."""
    return staged(rows.withColumn("row", F.monotonically_increasing_id())
                  .withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))), name)


def plan_mix(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How much of each source to take: one row per source with n (rows),
    source_size, target, ``epochs`` (whole repeats) and ``last``: documents up to
    that key and row number are taken once more.  ``sized`` is a ``numbered``
    table with source, size and key per document.

    Prefix sums run over key ranges first and then inside each range, so a
    source with most of the rows is spread over many tasks.  The document on
    the edge of the budget is taken if that brings the sum closer to it."""
    totals = sized.groupBy("_source", "source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n"), F.avg("key").alias("mean_key"))
    targets = staged(source_targets(totals, weights, max_epochs)
                     .withColumn("epochs", F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast("int"))
                     .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")
    # The distribution function of the keys spreads them evenly over the ranges.
    place = (1 - F.exp(-F.col("key") / F.col("mean_key"))) * F.ceil(F.col("n") / ROWS_PER_RANGE)
    ranged = join_groups(sized.select("_source", "size", "key", "row"), targets.drop("source"), "_source") \
        .select("_source", F.floor(place).alias("range"), "size", "key", "row", "budget")
    sums = ranged.groupBy("_source", "range").agg(F.sum("size").alias("words"))
    preceding = Window.partitionBy("_source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_source", "range", F.coalesce(F.sum("words").over(preceding), F.lit(0)).alias("start"))
    inside = Window.partitionBy("_source", "range").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, 0)
    reached = ranged.withColumn("running", F.sum("size").over(inside)).join(starts, ["_source", "range"])
    taken = F.col("start") + F.col("running") - F.col("size") / 2 < F.col("budget")
    cuts = reached.where(taken).groupBy("_source").agg(F.max(F.struct("key", "row")).alias("last"))
    return staged(targets.join(cuts, "_source", "left").select("_source", "n", "source_size", "target", "epochs", "last"), "mix-plan")


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns and ``copies``, how often the mix takes a row, to
    the ``numbered`` table that was planned for.  Rows of large sources stay
    where they are."""
    once_more = F.coalesce(F.struct("key", "row") <= F.col("last"), F.lit(False)).cast("int")
    return join_groups(rows, plan, "_source").withColumn("copies", F.col("epochs") + once_more)


def sized_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    source_column: str = "source", seed: int = SEED, identity: str | None = None) -> DataFrame:
    """doc_id, source, size in words (null text: 0) and sampling key, drawn
    from the text and the id, or the column ``identity`` in its place."""
    text = text_of(text_column)
    return docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), word_count(text).alias("size"),
                       sampling_key([F.col(identity or id_column), text], quality_weight(text), seed).alias("key"))


def mix_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mixed corpus: each row of ``docs`` (doc_id, text, source and any
    others) as often as the mix takes it, with its own columns only.  Each of
    several equal rows is a document of its own."""
    whole = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "text", "source")
    rows = numbered(sized_documents(whole, "document", "text", seed=seed, identity="doc_id"), "mix-documents")
    return with_copies(rows, plan_mix(rows)).where("copies > 0") \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc_id.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    sized = numbered(sized_documents(read_documents(spark, data_dir)), "mix-sizes")
    return with_copies(sized, plan_mix(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "copies")
