"""Cut a corpus into shards of bounded size by extendible hashing.

A directory maps leading bits of a document's hash to a shard.  All documents
start in one bucket; only buckets over the byte limit are split, on one more
bit at a time, so adding data later splits single shards and moves nothing else.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.llm.common import read_documents, staged, text_of
from orderlens.session import scratch_path

MAX_SHARD_BYTES = 64_000_000
#: Bits read beyond those that equally filled shards would need.
SPARE_BITS = 4


def _prefix(bits: Column | int) -> Column:
    """The first ``bits`` bits of the hash, as a string of 0 and 1."""
    return F.substring(F.lpad(F.bin("hash"), 64, "0"), F.lit(1), F.lit(bits) if isinstance(bits, int) else bits)


def build_directory(sized: DataFrame, max_bytes: int) -> DataFrame:
    """Directory of the shards: ``shard`` (hash prefix), its bytes and
    documents, and ``cell``, the longer prefixes that lead to it.

    ``sized`` has hash and bytes per document.  Bytes are first summed per
    cell of a fine prefix; a cell's shard is its shortest prefix whose cells
    together fit the limit.  Cells that overflow alone are split further on
    more bits.  What no bit can part (one huge document, or repeats of one
    id) stays together in a shard of its own, which may be over the limit."""
    total = sized.agg(F.sum("bytes")).first()[0] or 0
    bits = min(64, (-(-total // max_bytes)).bit_length() + SPARE_BITS)
    found, above, rest = [], 0, sized
    while True:
        cells = staged(rest.groupBy(_prefix(bits).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("documents"),
            F.min("hash").alias("low"), F.max("hash").alias("high")), "shard-cells")
        buckets = cells.withColumn("depth", F.explode(F.sequence(F.lit(above), F.lit(bits)))) \
            .withColumn("shard", F.substring("cell", F.lit(1), F.col("depth")))
        sums = buckets.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), F.sum("documents").alias("shard_documents"),
                                            F.min("low").alias("low"), F.max("high").alias("high"))
        fits = (F.col("shard_bytes") <= max_bytes) | (F.col("low") == F.col("high"))
        shortest = buckets.select("cell", "shard").join(sums.where(fits).drop("low", "high"), "shard") \
            .groupBy("cell").agg(F.min_by(F.struct("shard", "shard_bytes", "shard_documents"), F.length("shard")).alias("s"))
        found.append(staged(shortest.select("cell", "s.*"), "shard-directory"))
        rest_cells = cells.where((F.col("bytes") > max_bytes) & (F.col("low") < F.col("high"))).select("cell")
        if rest_cells.isEmpty():
            return reduce(DataFrame.unionByName, found)
        rest = rest.withColumn("cell", _prefix(bits)).join(rest_cells, "cell", "left_semi").drop("cell")
        above, bits = bits + 1, min(64, bits + 8)


def _hash(id_column: str, text_column: str) -> Column:
    """Hash of the id; rows without one go by their text."""
    return F.when(F.col(id_column).isNull(), F.xxhash64(F.col(text_column))).otherwise(F.xxhash64(F.col(id_column)))


def place_rows(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """Every row of ``docs``, as the struct ``row``, with its place: bytes
    (UTF-8 length of the text; null: 0), shard, shard_bytes, shard_documents.

    ``docs`` is read twice, for the sizes and for the rows."""
    hashed = docs.select(F.struct(*docs.columns).alias("row"), _hash(id_column, text_column).alias("hash"),
                         F.octet_length(text_of(text_column)).cast("long").alias("bytes"))
    directory = build_directory(staged(hashed.select("hash", "bytes"), "shard-sizes"), max_bytes)
    lengths = [r[0] for r in directory.select(F.length("cell")).distinct().collect()]  # one per round of splits
    probes = hashed.withColumn("cell", F.explode(F.array(*map(_prefix, lengths)))) if lengths else hashed.withColumn("cell", F.lit(""))
    return probes.join(directory, "cell").select("row", "bytes", "shard", "shard_bytes", "shard_documents")


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Shard of every document, without writing any: doc_id, bytes, shard,
    shard_bytes, shard_documents.  An empty table gives no shard."""
    return place_rows(docs, max_bytes, id_column, text_column).select(
        F.col("row")[id_column].alias("doc_id"), "bytes", "shard", "shard_bytes", "shard_documents")


def folder_column(columns: list[str]) -> str:
    """Name of the column that shard folders stand for: ``shard``, with as many
    underscores behind it as tell it from the documents' own columns."""
    name, taken = "shard", {c.lower() for c in columns}
    while name in taken:
        name += "_"
    return name


def write_shards(docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES, id_column: str = "doc_id",
                 text_column: str = "text") -> None:
    """Write every row of ``docs`` once, as one folder per shard under ``path``.

    A folder is named by ``folder_column``, a b and the shard's hash prefix,
    which readers would take for a number without the letter.  Large shards are
    written by several tasks, a file each."""
    folder = folder_column(docs.columns)
    placed = place_rows(docs, max_bytes, id_column, text_column)
    rows = placed.select(*(F.col("row")[c].alias(c) for c in docs.columns), F.concat(F.lit("b"), "shard").alias(folder))
    rows.hint("rebalance", F.col(folder)).write.partitionBy(folder).parquet(path)


def list_shards(spark: SparkSession, path: str, schema: StructType, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """What the shards under ``path`` hold, in the columns of ``assign_shards``;
    ``schema`` is that of the documents written there."""
    folder = folder_column(schema.names)
    written = spark.read.schema(StructType([*schema, StructField(folder, StringType())])).parquet(path)
    rows = staged(written.select(F.col(id_column).alias("doc_id"), F.octet_length(text_of(text_column)).cast("long").alias("bytes"),
                                 F.substring(folder, F.lit(2), F.length(folder)).alias("shard")), "shard-rows")
    sums = rows.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), F.count("*").alias("shard_documents"))
    return rows.join(sums, "shard").select("doc_id", "bytes", "shard", "shard_bytes", "shard_documents")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shards and list what was written."""
    docs, path = read_documents(spark, data_dir), scratch_path(spark, "shards")
    write_shards(docs, path)
    return list_shards(spark, path, docs.schema)
