"""Near-duplicate documents: a similarity join on sets of word shingles.

Documents are linked when the Jaccard similarity of their shingle sets is at
least ``PERCENT``; every link between different sets is found.

* Documents with equal sets count as one node.
* Two linked sets can differ in a fifth of either at most.  A set with more
  shingles of its own than that has no partner, which settles most documents
  after a look at a part of their shingles.
* The others index a prefix of their shingles, rarest first, as long as a
  linked set needs to share some of it.  Rare shingles are indexed one by one.
  Frequent ones are indexed in pairs, so that a passage many documents quote
  brings together only those that share more of it, at the price of a longer
  prefix.
* Documents under one index entry are compared with its most typical one, the
  one whose shingles are in most other sets.  Only those that did not end up
  in its component are compared with all others.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import map_texts, read_documents, staged
from orderlens.operators.graph import components
from orderlens.session import ship_code

#: Words of a shingle, and the similarity in percent from which sets are linked.
SHINGLE, PERCENT = 5, 80
#: Share of the hash range that the first look at all documents covers.
FIRST_LOOK = 0.25
#: Shingles in more sets than this are indexed in pairs.
FREQUENT = 20


def shingles(data: bytes) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles, A to Z in lower case.  A
    shorter text is one shingle; one without words has none."""
    from xxhash import xxh3_64_intdigest
    words = data.lower().split()
    if not words:
        return np.array([], np.uint64)
    size = min(SHINGLE, len(words))
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - size + 1
    mixed = np.full(n, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * np.uint64(0xBF58476D1CE4E5B9))


def _own_limit(n):
    """Most shingles of a set of ``n`` that a linked set can lack."""
    return n * (100 - PERCENT) // 100


def _described(docs: DataFrame, share: float, id_column: str, text_column: str) -> DataFrame:
    """doc_id, n_shingles, a digest of the whole set, and the hashes below
    ``share`` of the hash range."""
    limit = np.uint64(min(int(share * 2.0**64), 2**64 - 1))

    def described(texts: Iterator[bytes]) -> Iterator[tuple]:
        for data in texts:
            found = shingles(data)
            part = found[:np.searchsorted(found, limit, "right")]
            yield len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), part.view(np.int64)

    return map_texts(docs, described, "n_shingles long, digest binary, hashes array<long>", id_column, text_column)


def _class_count(n: int) -> int:
    """Classes into which a set of ``n`` shingles deals its frequent ones."""
    return 1 << max(0, (n // 4).bit_length() - 1)


def index_entries(n: int, hashes: np.ndarray, counts: np.ndarray) -> set[int]:
    """Index entries of a set of ``n`` shingles, of which ``hashes`` are in
    ``counts`` sets each; the rest is in no other set.

    The prefix is long enough if more of its shingles than a linked set can
    lack would have to be missing there for no entry to be shared.  A rare
    shingle counts as one; of a class of frequent shingles, indexed in pairs,
    all but one can be missing unnoticed, so its first doesn't count.  Linked
    sets of different size deal by the larger one, so a set also deals as a
    set a quarter larger would."""
    order = np.lexsort((hashes, counts))
    ordered = [(int(h), int(c)) for h, c in zip(hashes[order], counts[order])]
    entries = set()
    for classes in {_class_count(n), _class_count(n * 100 // PERCENT)}:
        needed = _own_limit(n) + 1 - (n - len(hashes))
        seen = defaultdict(list)
        for h, count in ordered:
            if needed <= 0:
                break
            if count <= FREQUENT:
                entries.add(h)
                needed -= 1
                continue
            others = seen[h % classes]
            entries.update(hash((classes, other, h)) for other in others)
            needed -= bool(others)
            others.append(h)
    return entries


def _indexed(sets: DataFrame) -> DataFrame:
    """(entry, node, n, common, typical) of every set, for its index entries:
    common is the number of its shingles that other sets have too, typical the
    mean number of sets that its shingles are in.  ``sets`` has node, n,
    hashes, counts."""
    zero = F.lit(0).cast("long")
    schema = sets.select(zero.alias("entry"), "node", "n", zero.alias("common"), F.lit(0.0).alias("typical")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(e, node, n, len(hashes), (sum(counts) + n - len(counts)) / n)
                    for node, n, hashes, counts in zip(*(c.to_pylist() for c in batch.columns))
                    for e in index_entries(n, np.array(hashes, np.int64), np.array(counts, np.int64))]
            columns = list(zip(*rows)) or [()] * len(schema)
            types = [pa.int64(), batch.column(0).type, pa.int64(), pa.int64(), pa.float64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

    return sets.select("node", "n", "hashes", "counts").mapInArrow(run, schema)


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of nodes a and b with the size of their sets' intersection,
    whether that links them, and what only a's set has."""
    left = sets.select(F.col("node").alias("a"), F.col("hashes").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("hashes").alias("of_b"))
    return pairs.join(left, "a").join(right, "b").withColumn("both", F.size(F.array_intersect("of_a", "of_b"))).select(
        *pairs.columns, "both", F.array_except("of_a", "of_b").alias("outside"),
        (100 * F.col("both") >= PERCENT * (F.size("of_a") + F.size("of_b") - F.col("both"))).alias("linked"))


def _can_link(a: str, b: str):
    """Whether two sets (structs of n and common) are alike enough if they
    share as many shingles as they share with any sets at all."""
    most = F.least(F.col(f"{a}.common"), F.col(f"{b}.common"))
    return (100 + PERCENT) * most >= PERCENT * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect exactly the nodes which all links connect.
    ``sets`` has node, n and all hashes of each set."""
    shared = sets.select("node", F.explode("hashes").alias("hash"))
    counts = shared.groupBy("hash").agg(F.count("*").alias("count")).where("count > 1")
    counted = shared.join(counts, "hash").groupBy("node").agg(
        F.collect_list(F.struct("hash", "count")).alias("shared"))
    entries = staged(_indexed(sets.select("node", "n").join(counted, "node").where(
        F.col("n") - F.size("shared") <= F.floor(F.col("n") * (100 - PERCENT) / 100)).select(
        "node", "n", F.col("shared.hash").alias("hashes"), F.col("shared.count").alias("counts"))), "shingle-index")
    entries = entries.select("entry", "node", F.struct("n", "common").alias("size"), "typical")
    centres = entries.groupBy("entry").agg(
        F.min_by(F.struct("node", "size"), F.struct(-F.col("typical"), F.col("node"))).alias("c"), F.count("*").alias("nodes")) \
        .where("nodes > 1").select("entry", F.col("c.node").alias("centre"), F.col("c.size").alias("centre_size"))
    members = entries.drop("typical").join(centres, "entry")
    to_centre = staged(_compared(members.where((F.col("node") != F.col("centre")) & _can_link("size", "centre_size")).select(
        F.col("node").alias("a"), F.col("centre").alias("b"), "size").distinct(), sets), "centre-pairs")
    links = to_centre.where("linked").select("a", "b")
    found = components(links)

    def placed(rows: DataFrame) -> DataFrame:
        """Add the component, and whether it is another than the centre's."""
        of_centre = found.select(F.col("node").alias("centre"), F.col("component").alias("centre_component"))
        return rows.join(found, "node", "left").join(of_centre, "centre", "left") \
            .withColumn("component", F.coalesce("component", "node")) \
            .withColumn("apart", F.col("component") != F.coalesce("centre_component", "centre")).drop("centre_component")

    def across(rows: DataFrame, keys: list[str], condition) -> DataFrame:
        """Pairs of different components under the same keys, one of them apart."""
        other = rows.select(*keys, *(F.col(c).alias(f"other_{c}") for c in ("node", "size", "both", "component", "apart")))
        once = ~F.col("other_apart") | (F.col("node") < F.col("other_node"))
        return rows.where("apart").join(other, keys).where(
            once & (F.col("component") != F.col("other_component")) & (F.col("other_node") != F.col("centre")) & condition) \
            .select(F.greatest("node", "other_node").alias("a"), F.least("node", "other_node").alias("b"))

    # Two sets that share nothing outside the centre's share no more than either does with the centre.
    overlaps = to_centre.select(F.col("a").alias("node"), F.col("b").alias("centre"), "both")
    with_overlap = placed(members.drop("centre_size").join(overlaps, ["node", "centre"], "left"))
    inside = (100 + PERCENT) * F.least("both", "other_both") >= PERCENT * (F.col("size.n") + F.col("other_size.n"))
    within = across(with_overlap, ["entry", "centre"], _can_link("size", "other_size") & (
        F.col("both").isNull() | F.col("other_both").isNull() | inside))
    # Others share one of the shingles that the centre lacks.
    beyond = placed(to_centre.select(F.col("a").alias("node"), F.col("b").alias("centre"), "size", "both", F.explode("outside").alias("hash")))
    outside = across(beyond, ["centre", "hash"], _can_link("size", "other_size"))
    rest = _compared(within.unionByName(outside).distinct(), sets)
    return links.unionByName(rest.where("linked").select("a", "b"))


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, n_shingles, component_id (smallest id that links lead to, the
    document's own included) of every document.  Null texts and texts without
    words have no shingles and stay alone, as do rows with a null id."""
    described = staged(_described(docs, FIRST_LOOK, id_column, text_column), "shingles")
    key = F.xxhash64("digest")
    owners = described.select(key.alias("key"), F.explode("hashes").alias("hash")).groupBy("hash").agg(
        F.min("key").alias("key"), F.max("key").alias("last")).where("key = last").groupBy("key").agg(F.count("*").alias("own"))
    nodes = staged(described.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n")), "shingle-sets")
    open_ = staged(nodes.withColumn("key", key).join(owners, "key", "left").where(
        F.coalesce("own", F.lit(0)) <= F.floor(F.col("n") * (100 - PERCENT) / 100)).select("node", "digest"), "open-sets")
    texts = docs.select(F.col(id_column).alias("node"), F.col(text_column).alias("text")).join(open_.select("node"), "node")
    sets = staged(_described(texts, 1.0, "node", "text").withColumnRenamed("doc_id", "node").join(open_, ["node", "digest"])
                  .select("node", F.col("n_shingles").alias("n"), "hashes").dropDuplicates(["node"]), "open-shingles")
    found = components(_links(sets))
    return described.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest")) \
        .join(nodes.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component")), "digest", "left") \
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of every document."""
    return similar_groups(read_documents(spark, data_dir))
