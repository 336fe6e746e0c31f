"""Exact duplicates by distributed radix partitioning.

Texts are split by their length and first bytes; groups with more than one
text are split again by the bytes that follow, until a group holds one text
or its texts have ended.  Texts of a group that ended are equal byte by byte,
so no digest decides.  Each step reads a longer piece than the one before, so
the number of steps grows with the logarithm of the longest text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import read_documents, staged, text_of

#: Bytes read by the first step, and how many times more each next one reads.
FIRST_PIECE, GROWTH = 64, 16


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group of equal texts of every document: doc_id, keep_id (largest id of
    the group), group_size, kept, text_sha256.

    Null and empty texts are equal.  Rows that share id and text count as one
    document each in group_size and are all marked alike; a null id loses to
    any other."""
    text = text_of(text_column)
    data = text.cast("binary")
    rows = docs.select(F.col(id_column).alias("doc_id"), F.sha2(data, 256).alias("text_sha256"),
                       F.octet_length(text).alias("length"), F.substring(data, 1, FIRST_PIECE).alias("piece"), data.alias("data"))
    groups = rows.groupBy("length", "piece").agg(F.count("*").alias("n"), F.max("doc_id").alias("top"))
    # Only texts that need another step are carried on.
    goes_on = (F.col("n") > 1) & (F.col("length") > FIRST_PIECE)
    active = staged(rows.join(groups.hint("shuffle_hash"), ["length", "piece"]).select(
        "doc_id", "text_sha256", "length", "n", "top", F.when(goes_on, F.col("data")).alias("data"),
        F.monotonically_increasing_id().alias("row")), "radix-0")
    done, read, piece = [active.where("data is null")], FIRST_PIECE, FIRST_PIECE
    # The label of a group is one of its rows; the first groups are told apart by what they have read.
    active = active.where("data is not null").withColumn("label", F.struct(
        F.col("length").cast("long").alias("a"), F.substring("data", 1, FIRST_PIECE).alias("b")))
    while not active.isEmpty():
        piece *= GROWTH
        keyed = active.drop("n", "top").withColumn("piece", F.substring("data", read + 1, piece))
        groups = keyed.groupBy("label", "piece").agg(
            F.count("*").alias("n"), F.max("doc_id").alias("top"), F.min("row").alias("first"))
        read += piece
        goes_on = (F.col("n") > 1) & (F.col("length") > read)
        split = staged(keyed.join(groups, ["label", "piece"]).select(
            "doc_id", "text_sha256", "length", "n", "top", F.when(goes_on, F.col("data")).alias("data"), "row",
            F.struct(F.col("first").alias("a"), F.lit(b"").alias("b")).alias("label")), "radix")
        done.append(split.where("data is null").drop("label"))
        active = split.where("data is not null")
    return reduce(DataFrame.unionByName, done).select(
        "doc_id", F.col("top").alias("keep_id"), F.col("n").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("top")).alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document."""
    return copy_groups(read_documents(spark, data_dir))
