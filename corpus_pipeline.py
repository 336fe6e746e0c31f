"""Build a training corpus: filter, remove duplicates, mix and encode the
``documents`` table.

Every stage is a function of (spark, docs, data_dir) and works on all that the
one before it kept.  All but the last return the columns of ``documents``.
Rows may share an id or have none: stages tell them apart by their place in
the table's files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import read_documents, staged
from orderlens.llm.exact_copies import copy_groups
from orderlens.llm.quality_rules import judge
from orderlens.llm.segmentations import sample_encodings
from orderlens.llm.similar_documents import similar_groups
from orderlens.llm.source_mix import mix_documents


def _placed(docs: DataFrame) -> DataFrame:
    """``document``, a whole row, and ``place``, its file and row number there.
    What isn't a Parquet table as it stands is written as one first."""
    place = F.concat_ws(":", F.hex(F.xxhash64("_metadata.file_path")), F.col("_metadata.row_index").cast("string"))
    try:
        return docs.select(F.struct(*docs.columns).alias("document"), place.alias("place"))
    except AnalysisException:
        return _placed(staged(docs, "documents"))


def _only(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Documents at the given places."""
    return rows.join(places, "place", "left_semi").select("document.*")


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every quality rule.

    The filter also reads a row number, which keeps it behind the projection:
    Spark would push it into the text measures and compute them over and over."""
    judged = judge(docs.select(F.struct(*docs.columns).alias("document"), "text"), id_column="document")
    return judged.select("doc_id", "kept", F.monotonically_increasing_id().alias("number")) \
        .where("kept and number >= 0").select("doc_id.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the largest id out of each group of equal texts."""
    rows = _placed(docs)
    groups = copy_groups(rows.select(F.struct("document.doc_id", "place").alias("doc_id"), "document.text"))
    return _only(rows, groups.where("kept").select("doc_id.place"))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id out of each group of near-duplicates."""
    rows = _placed(docs)
    groups = similar_groups(rows.select("place", "document.text"), "place").withColumnRenamed("doc_id", "place")
    first = rows.select("place", "document.doc_id").join(groups, "place").groupBy("component_id").agg(
        F.min(F.struct("doc_id", "place")).alias("first"))
    return _only(rows, first.select("first.place"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_documents(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sampled encodings of every document."""
    return sample_encodings(docs)


STAGES = [
    ("quality rules", good_documents),
    ("exact copies", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("source mix", mixed_documents),
    ("encodings", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each reading what the last one wrote."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
