"""Pieces shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import scratch_path, ship_code

#: Words are runs of anything but ASCII white space (space and \t to \r).
WHITE_SPACE = r"[ \t-\r]+"
WORD = r"[^ \t-\r]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it
    back: later steps neither compute it again nor depend on the executors
    that made it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: No more groups than this can each hold that share of all rows.
LARGE_GROUPS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str = "n") -> DataFrame:
    """Inner join of ``rows`` to the one row of their group.

    Groups that hold more than one in ``LARGE_GROUPS`` of all rows (at most
    that many exist) are broadcast, so that their rows stay where they are;
    only the others are shuffled.  Both tables are read more than once and
    should be written ones; the key has no nulls."""
    large = F.col(size) > (groups.agg(F.sum(size)).first()[0] or 0) / LARGE_GROUPS
    few = F.broadcast(groups.where(large))
    return rows.join(few, key).unionByName(rows.join(few.select(key), key, "left_anti").join(groups.where(~large), key))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body
    (or a lambda inside it) uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_of(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def _parts(batch: pa.RecordBatch, size: int | None) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with about ``size`` bytes of text together."""
    if size is None or not len(batch):
        yield batch
        return
    before = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    starts = np.flatnonzero(np.diff(before // size, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def map_texts(docs: DataFrame, function: Callable[[Iterator], Iterator[tuple]], schema: str,
              id_column: str = "doc_id", text_column: str = "text", keyed: bool = False,
              part_bytes: int | None = None) -> DataFrame:
    """One row per document: its id as ``doc_id``, then the values that
    ``function`` yields for its text in UTF-8.

    ``function`` takes an iterator over the texts of a batch, or over pairs of
    id and text if ``keyed``.  With ``part_bytes``, results that take much more
    room than their texts are handed on after about that much text."""
    ship_code(docs.sparkSession)
    id_type = docs.schema[id_column].dataType.simpleString()
    full = docs.sparkSession.createDataFrame([], f"doc_id {id_type}, {schema}").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        arrow = to_arrow_schema(full)
        for batch in (part for whole in batches for part in _parts(whole, part_bytes)):
            texts = (text.as_py() or b"" for text in batch.column(1))
            rows = zip((key.as_py() for key in batch.column(0)), texts) if keyed else texts
            columns = list(zip(*function(rows))) or [()] * (len(arrow) - 1)
            yield pa.record_batch([batch.column(0), *(pa.array(c, f.type) for c, f in zip(columns, list(arrow)[1:]))],
                                  schema=arrow)

    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text")) \
               .mapInArrow(run, full)
