"""Near-duplicate documents by SimHash fingerprints of 64 bits.

A bit of a fingerprint is set if it is set in more than half of the hashes of
a text's shingles, so texts that share most shingles differ in few bits.
Fingerprints are linked when they differ in at most ``DISTANCE`` bits.

Links are found by the pigeonring principle.  Cut the open bits into a ring of
``2 * DISTANCE + 1`` segments: if all of them together differ in at most
``DISTANCE`` bits, then from some segment on, every chain of consecutive
segments stays within its share of that budget.  For chains of two segments
the share is below one bit, so linked fingerprints agree there, and such
chains are the index.  Longer chains prune what meets in the index before all
bits are compared.  Where many different fingerprints meet under one entry,
the bits that the entry leaves open form a smaller ring and are indexed again,
until few enough meet, which the number of open bits guarantees in the end.
"""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import join_groups, map_texts, read_documents, staged
from orderlens.operators.graph import components

#: Words of a shingle, and the most bits in which linked fingerprints differ.
SHINGLE, DISTANCE = 3, 2
#: Most fingerprints under one index entry that are compared pair by pair.
COMPARED = 64
#: Shingles whose bits are counted at a time.
BLOCK = 1 << 16


def fingerprint(data: bytes) -> int:
    """SimHash of a text in UTF-8 as a signed number; zero without words."""
    from xxhash import xxh64_intdigest
    words = data.lower().split()
    size = min(SHINGLE, len(words))
    if not size:
        return 0
    n = len(words) - size + 1
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*(words[i:] for i in range(size)))), repeat(42))
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        block = np.fromiter(hashes, ">u8", min(BLOCK, n - start))
        ones += np.unpackbits(block.view(np.uint8)).reshape(-1, 64).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def chains(settled: int) -> list[tuple[int, int]]:
    """Chains of the ring that the bits outside ``settled`` form: for every
    first segment, the bits of the longest chain that must agree and those of
    the longest that may differ in less than ``DISTANCE`` bits."""
    free = [1 << i for i in range(64) if not settled >> i & 1]
    ring = 2 * DISTANCE + 1
    segments = [sum(free[i * len(free) // ring:(i + 1) * len(free) // ring]) for i in range(ring)]
    return [(settled | segments[i] | segments[(i + 1) % ring],
             sum(segments[(i + j) % ring] for j in range(ring - 1))) for i in range(ring)]


def _links(prints: DataFrame) -> DataFrame:
    """All pairs (a, b) of different fingerprints, a below b, that differ in at
    most ``DISTANCE`` bits.  ``prints`` has each fingerprint once."""
    spark = prints.sparkSession
    active, masks, found = prints.select("fingerprint", F.lit(0).cast("long").alias("settled")), {0}, []
    differing = F.col("a").bitwiseXOR(F.col("b"))
    while True:
        rings = [(_signed(settled), _signed(key), _signed(chain)) for settled in masks for key, chain in chains(settled)]
        entries = active.join(F.broadcast(spark.createDataFrame(rings, "settled long, key long, chain long")), "settled") \
            .select("fingerprint", "key", "chain", F.col("fingerprint").bitwiseAND(F.col("key")).alias("value"))
        sizes = entries.groupBy("key", "value").agg(F.count("*").alias("n")).where("n > 1")
        entries = staged(entries.join(sizes, ["key", "value"]), "fingerprint-index")
        few = entries.where(F.col("n") <= COMPARED)
        found.append(few.withColumnRenamed("fingerprint", "a").join(
            few.select("key", "value", F.col("fingerprint").alias("b")), ["key", "value"]).where(
            (F.col("a") < F.col("b")) & (F.bit_count(differing.bitwiseAND(F.col("chain"))) < DISTANCE)
            & (F.bit_count(differing) <= DISTANCE)).select("a", "b"))
        active = entries.where(F.col("n") > COMPARED).select("fingerprint", F.col("key").alias("settled"))
        if active.isEmpty():
            return reduce(DataFrame.unionByName, found).distinct()
        masks = {key for settled in masks for key, _ in chains(settled)}


def fingerprint_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every
    document: the smallest id that links lead to, the document's own included.

    Null texts and texts without words have fingerprint zero, which is linked
    like any other.  A null id takes no part in the choice of the smallest; a
    group of nothing else has none."""
    rows = staged(map_texts(docs, lambda texts: ((fingerprint(data),) for data in texts),
                            "fingerprint long", id_column, text_column), "fingerprints")
    prints = staged(rows.groupBy("fingerprint").agg(F.count("*").alias("n"), F.min("doc_id").alias("least")), "fingerprint-sets")
    linked = components(_links(prints)).withColumnRenamed("node", "fingerprint")
    placed = prints.join(linked, "fingerprint")
    least = placed.groupBy("component").agg(F.min("least").alias("first"))
    first = placed.join(least, "component").select("fingerprint", "first")
    labels = staged(prints.join(first, "fingerprint", "left").select(
        "fingerprint", "n", F.coalesce("first", "least").alias("component_id")), "fingerprint-groups")
    return join_groups(rows, labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return fingerprint_groups(read_documents(spark, data_dir))
