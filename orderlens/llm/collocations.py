"""Phrases whose words stand together far more often than their parts suggest.

A phrase can only be frequent if every shorter phrase in it is.  So candidates
grow level by level: phrases of n words are looked at only where both phrases of
n - 1 words in them may be frequent.  Which may is told by a bitmap of fixed
size over hashes; it can let a rare phrase through, never hold back a frequent
one.  Candidates and words are then counted exactly, in one pass: a task
reads its texts in blocks, as arrays of word numbers, and builds a double-array trie
of the candidates in each block.  It moves the states of all positions on at once,
level by level, so that counting the states reached counts the phrases.  Spark adds
up the counts of all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.common import read_documents, staged
from orderlens.session import ship_code

#: Most words of a phrase, its fewest occurrences, and phrases reported per language.
LONGEST, LEAST, TOP = 3, 10, 2000
#: A candidate is dropped for a longer one with at least this percentage of its occurrences.
ABSORBED = 50
#: Bits of the bitmap of hashes, and most phrases in one trie.
BITS, TRIE_SIZE = 27, 750_000
#: Bytes of text that a task turns into arrays at a time (a longer text is read whole).
BLOCK = 8 << 20
#: A word is two symbols of the trie, so that no node has more children than this.
DIGIT = 2048

_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class Words:
    """Words of a block of texts: their numbers, the piece of text and the
    language of each, and what the numbers stand for."""
    codes: np.ndarray
    piece: np.ndarray
    lang: np.ndarray
    words: pa.Array
    langs: pa.Array

    def windows(self, size: int) -> np.ndarray:
        """Whether ``size`` words from each position on lie in one piece."""
        return self.piece[:max(0, len(self.piece) - size + 1)] == self.piece[size - 1:]

    @cached_property
    def hashed(self) -> list[np.ndarray]:
        """Hashes of all different words and languages."""
        from xxhash import xxh3_64_intdigest
        return [np.fromiter(map(xxh3_64_intdigest, a.to_pylist()), np.uint64, len(a)) for a in (self.words, self.langs)]

    def hashes(self, size: int) -> np.ndarray:
        """Hash of language and words of every window."""
        of_word, of_lang = self.hashed
        n = max(0, len(self.codes) - size + 1)
        mixed = of_lang[self.lang[:n]] ^ np.uint64(size)
        for i in range(size):
            mixed = (mixed ^ of_word[self.codes[i:i + n]]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return mixed * np.uint64(0xBF58476D1CE4E5B9)


def _read(langs: pa.Array, offsets: np.ndarray, data: np.ndarray) -> Words:
    """Words of texts that lie one after another in ``data``."""
    kind = _KIND[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    word = kind == 0
    starts = word.copy()
    starts[1:] &= ~word[:-1] | begins[1:-1]
    ends = word.copy()
    ends[:-1] &= ~word[1:] | begins[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    lengths = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    found = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(lengths), pa.py_buffer(_LOWER[data[word]])])
    found = found.dictionary_encode()
    piece = np.cumsum((kind == 2) | begins[:-1], dtype=np.int32)[starts]
    langs = langs.cast(pa.large_binary()).dictionary_encode()
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
    return Words(found.indices.to_numpy(), piece, langs.indices.to_numpy()[doc], found.dictionary, langs.dictionary)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """Read (lang, text) in blocks of whole texts."""
    for batch in batches:
        text = batch.column(1).cast(pa.large_binary())
        offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
        start = 0
        while start < len(text):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BLOCK, "right")) - 1)
            end = min(end, len(text))
            part = offsets[start:end + 1]
            yield _read(batch.column(0).slice(start, end - start), part - part[0], data[part[0]:part[-1]])
            start = end


def _over_texts(texts: DataFrame, function, schema: str) -> DataFrame:
    """Rows that ``function`` yields, as tuples of columns, for an iterator
    over the blocks of a task."""
    full = texts.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        arrow = to_arrow_schema(full)
        for columns in function(_blocks(batches)):
            rows = pa.record_batch([c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type)
                                    for c, f in zip(columns, arrow)], schema=arrow)
            yield from (rows.slice(i, 1 << 16) for i in range(0, len(rows), 1 << 16))

    return texts.mapInArrow(run, full)


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """Bytes of a bitmap with the lowest bits of all hashes set."""
    place = F.col("hash").bitwiseAND((1 << BITS) - 1) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bitmap = np.zeros((1 << BITS) // 8, np.uint8)
    for part, bits in parts:
        bitmap[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def _in(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _open(words: Words, size: int, bitmaps: dict) -> np.ndarray:
    """Positions of the windows in which both shorter ones may be frequent."""
    fits = words.windows(size)
    if size > 2:
        shorter = _in(bitmaps[size - 1].value, words.hashes(size - 1))
        fits &= shorter[:-1][:len(fits)] & shorter[1:][:len(fits)]
    return np.flatnonzero(fits)


def _frequent(texts: DataFrame, size: int, bitmaps: dict, least: int) -> DataFrame:
    """Hashes of phrases of ``size`` words that occur ``least`` times or more."""
    def counted(blocks: Iterator[Words]) -> Iterator[tuple]:
        for words in blocks:
            found, counts = np.unique(words.hashes(size)[_open(words, size, bitmaps)], return_counts=True)
            yield found.view(np.int64), counts

    return _over_texts(texts, counted, "hash long, count long").groupBy("hash").agg(F.sum("count").alias("count")) \
        .where(F.col("count") >= least).select("hash")


def _numbered(words: Words, at: np.ndarray, size: int) -> np.ndarray:
    """A number for the language and words of each window; equal ones share it."""
    numbers, n = words.lang[at].astype(np.int64), len(words.words)
    for i in range(size):
        if (int(numbers.max(initial=0)) + 1) * n >= 1 << 63:
            numbers = np.unique(numbers, return_inverse=True)[1]
        numbers = numbers * n + words.codes[at + i]
    return numbers


def _listed(words: Words, longest: int, bitmaps: dict) -> tuple[pa.Array, pa.Array]:
    """Languages and phrases of a block that may be frequent, single words included."""
    langs, phrases = [], []
    for size in range(1, longest + 1):
        at = _open(words, size, bitmaps)
        if size > 1:
            at = at[_in(bitmaps[size].value, words.hashes(size)[at])]
        at = at[np.unique(_numbered(words, at, size), return_index=True)[1]]
        langs.append(words.langs.take(pa.array(words.lang[at])))
        phrases.append(pc.binary_join_element_wise(*(words.words.take(pa.array(words.codes[at + i])) for i in range(size)), pa.scalar(b" ", pa.large_binary())))
    return pa.concat_arrays(langs), pa.concat_arrays(phrases)


class Trie(NamedTuple):
    """Double-array trie of phrases with their language as first word.  Child c
    of a state s is state ``base[s] + c`` if ``check`` of that is s."""
    words: pa.Array
    base: np.ndarray
    check: np.ndarray
    phrase: np.ndarray

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """States after one more word each; -1 where none follows."""
        for symbols in (codes // DIGIT, codes % DIGIT):
            following = self.base[states] + symbols
            states = np.where((states >= 0) & (codes >= 0) & (self.check[following] == states), following, -1)
        return states

    def count(self, text: Words, longest: int, total: np.ndarray) -> None:
        """Add the occurrences in a block of texts to the counts by state."""
        codes = pc.index_in(text.words, self.words).fill_null(-1).to_numpy()[text.codes]
        langs = pc.index_in(text.langs, self.words).fill_null(-1).to_numpy()
        states = self.step(np.zeros(len(langs), np.int64), langs)[text.lang]
        at = np.arange(len(codes))
        for i in range(longest):
            inside = at + i < len(codes)
            at, states = at[inside], states[inside]
            inside = text.piece[at + i] == text.piece[at]
            at = at[inside]
            states = self.step(states[inside], codes[at + i])
            at, states = at[states >= 0], states[states >= 0]
            total += np.bincount(states, minlength=len(total))


def build_trie(langs: pa.Array, phrases: pa.Array) -> Trie:
    """Trie of phrases; ``phrase`` gives the number of the one a state ends."""
    parts = pc.split_pattern(phrases.cast(pa.large_string()), " ")
    symbols = pa.concat_arrays([langs.cast(pa.large_string()), parts.flatten()]).dictionary_encode()
    codes, n = symbols.indices.to_numpy().astype(np.int64), len(phrases)
    length = pc.list_value_length(parts).to_numpy().astype(np.int64)
    starts = np.cumsum(length) - length + n
    node, nodes, edges = np.zeros(n, np.int64), 1, []
    ends = np.full(n, -1, np.int64)
    for level in range(int(length.max(initial=0)) + 1):
        alive = np.flatnonzero(length >= level)
        word = codes[alive] if level == 0 else codes[starts[alive] + level - 1]
        for digit in (word // DIGIT, word % DIGIT):
            keys, inverse = np.unique(node[alive] * DIGIT + digit, return_inverse=True)
            edges.append(keys)
            node[alive] = nodes + inverse
            nodes += len(keys)
        ends[alive[length[alive] == level]] = node[alive[length[alive] == level]]
    keys = np.concatenate(edges)
    parent, symbol = keys // DIGIT, keys % DIGIT
    base, slot = _placed(parent, symbol, nodes)
    place = np.concatenate([[0], slot])
    size = int(max(base.max(initial=0), slot.max(initial=0))) + DIGIT + 1
    bases, check, phrase = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    bases[place] = base
    check[slot] = place[parent]
    phrase[place[ends]] = np.arange(n)
    return Trie(symbols.dictionary.cast(pa.large_binary()), bases, check, phrase)


def _placed(parent: np.ndarray, symbol: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Base of every node and slot of every edge, no slot taken twice.

    Nodes with many children come first.  All nodes with the same number of
    children try random places at once; those that find none after some rounds
    get room of their own."""
    rng = np.random.default_rng(0)
    children = np.bincount(parent, minlength=nodes)
    first = np.cumsum(children) - children
    room = 2 * len(parent) + DIGIT
    taken, base, slot = np.zeros(room + DIGIT, bool), np.zeros(nodes, np.int64), np.zeros(len(parent), np.int64)
    taken[0] = True
    owner = np.zeros(len(taken), np.int64)
    for size in np.unique(children[children > 0])[::-1]:
        waiting = np.flatnonzero(children == size)
        for attempt in range(65):
            edges = first[waiting][:, None] + np.arange(size)
            if attempt == 64:
                places = len(taken) + DIGIT * np.arange(len(waiting))
                taken = np.concatenate([taken, np.zeros(DIGIT * len(waiting) + DIGIT, bool)])
                owner = np.zeros(len(taken), np.int64)
            else:
                places = rng.integers(0, len(taken) - DIGIT, len(waiting))
            slots = places[:, None] + symbol[edges]
            free = ~taken[slots].any(1)
            owner[slots[free]] = waiting[free][:, None]
            free &= (owner[slots] == waiting[:, None]).all(1)
            taken[slots[free]] = True
            base[waiting[free]], slot[edges[free]] = places[free], slots[free]
            waiting = waiting[~free]
            if not len(waiting):
                break
    return base, slot


def phrase_counts(texts: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """(lang, phrase, count) of all words and phrases of up to ``longest`` words
    that occur ``least`` times or more.  ``texts`` has lang and text without nulls."""
    ship_code(texts.sparkSession)
    bitmaps: dict = {}
    for size in range(2, longest + 1):
        bitmaps[size] = texts.sparkSession.sparkContext.broadcast(_bitmap(_frequent(texts, size, bitmaps, least)))
    trie_size = TRIE_SIZE

    def counted(blocks: Iterator[Words]) -> Iterator[tuple]:
        for words in blocks:
            langs, phrases = _listed(words, longest, bitmaps)
            for start in range(0, len(phrases), trie_size):
                part = langs.slice(start, trie_size), phrases.slice(start, trie_size)
                trie = build_trie(*part)
                total = np.zeros(len(trie.base), np.int64)
                trie.count(words, longest, total)
                ends = np.flatnonzero(trie.phrase >= 0)
                yield *(c.take(pa.array(trie.phrase[ends])) for c in part), total[ends]

    counts = _over_texts(texts, counted, "lang string, phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return staged(counts.where(F.col("count") >= least), "phrase-counts")


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP,
                 text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of every language: lang, rank, phrase, a, l, r, n, score.

    Words are runs between blanks and punctuation, A to Z in lower case, and
    phrases do not reach over punctuation, line ends or texts.  ``a`` is how
    often a phrase occurs, ``l`` and ``r`` how often its first part and its rest
    do, ``n`` the number of words in the language.  The score is a million times
    a*a / (l*r), of the cut that gives the lowest.  A phrase inside a longer
    frequent one is left out if most of its occurrences are there.  Ties are
    broken by ``a``, then by the phrase.  A null language is ``und``; null and
    empty texts hold no words."""
    texts = docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.coalesce(text_column, F.lit("")).alias("text"))
    counts = phrase_counts(texts, longest, least)
    words = F.split("phrase", " ")
    found = counts.where((F.col("count") >= least) & (F.size(words) > 1)).withColumn("words", words)
    size = F.size("words")
    joined = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", F.col("count").alias("a"), "k", joined(F.lit(1), F.col("k")).alias("first"),
        joined(F.col("k") + 1, size - F.col("k")).alias("rest"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    wide = lambda c: F.col(c).cast("decimal(19,0)").cast("decimal(38,0)")
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]) \
        .withColumns({"top": wide("a") * wide("a") * 1_000_000, "bottom": wide("l") * wide("r")}) \
        .withColumn("score", F.expr("top div bottom")) \
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = found.where(size > 2).select("lang", F.col("count").alias("longer"), F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), F.size("words") - n + 1), lambda i: F.array_join(
            F.slice("words", i, n), " "))))).alias("phrase")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < ABSORBED * F.col("a")))
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    # The best of every share of a language come first, so that no task sorts all of its phrases.
    share = F.pmod(F.xxhash64("phrase"), F.lit(16))
    best = kept.withColumn("place", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("place") <= top)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")) \
        .where(F.col("rank") <= top).join(F.broadcast(_word_totals(texts)), "lang") \
        .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _word_totals(texts: DataFrame) -> DataFrame:
    """(lang, n): number of words of every language."""
    def totals(blocks: Iterator[Words]) -> Iterator[tuple]:
        for words in blocks:
            yield words.langs, np.bincount(words.lang, minlength=len(words.langs))

    return _over_texts(texts, totals, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of every language in the corpus."""
    return collocations(read_documents(spark, data_dir))
