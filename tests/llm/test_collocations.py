"""Phrases counted by tries against plain counts, on texts made up here."""

import collections
import random
import re

import pyarrow as pa
import pytest

from orderlens.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, score string"


def _texts():
    rng = random.Random(5)
    words = ["The", "red", "house", "of", "STONE", "été", "maß", "a\x00b", "x\x1cy", "日本", *(f"w{i}" for i in range(40))]
    ends = [" ", " ", " ", " ", " ", "  ", "\t", ", ", ".\n", "\x0b", "?!", "; "]
    made = ["".join(rng.choice(words[:rng.choice((6, 50))]) + rng.choice(ends) for _ in range(rng.choice((1, 30, 300)))) for _ in range(60)]
    return [(t, rng.choice(["en", "fr", None, "und"])) for t in made] + [
        (None, "en"), ("", "fr"), (" \n.", None), ("in the end " * 3000, "en"), ("only once here", "de")]


def _plain(texts, longest, least, top):
    counts, n = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in texts:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, count in counts.items():
        found = {p for p in count if len(p) > 1 and count[p] >= least}
        inner = {p[i:i + size] for p in found for size in range(2, len(p)) for i in range(len(p) - size + 1)
                 if 2 * count[p] >= count[p[i:i + size]]}
        scored = []
        for p in found - inner:
            score, k = min((10**6 * count[p]**2 // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        rows += [(lang, i, p.decode(), -a, left, right, n[lang], -score)
                 for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("longest, top, sizes", [(3, 2000, {}), (4, 7, {"BITS": 15, "TRIE_SIZE": 200})])
def test_collocations(spark, monkeypatch, longest, top, sizes):
    """Also with several tries, and many rare phrases let through."""
    for name, value in sizes.items():
        monkeypatch.setattr(collocations, name, value)
    docs = spark.createDataFrame([(i, *row, "extra", "column") for i, row in enumerate(_texts())], SCHEMA).repartition(3)
    got = sorted(map(tuple, collocations.collocations(docs, longest, 5, top).collect()))
    assert got == _plain(_texts(), longest, 5, top)


def test_texts_are_read_as_often_for_many_phrases(spark, monkeypatch):
    """Once for each length of phrase and once for all counts, however many tries these take."""
    passes, over_texts = [], collocations._over_texts
    monkeypatch.setattr(collocations, "_over_texts", lambda *args: passes.append(1) or over_texts(*args))
    monkeypatch.setattr(collocations, "TRIE_SIZE", 20)
    texts = spark.createDataFrame([("en", " ".join(f"w{i}" for i in range(60)))] * 3, "lang string, text string")
    assert collocations.phrase_counts(texts, 3, 3).count() == 60 + 59 + 58
    assert len(passes) == 3


def test_blocks_hold_whole_texts(monkeypatch):
    texts = [(lang or "und", text or "") for text, lang in _texts()]
    batch = pa.record_batch([pa.array(c) for c in zip(*texts)], names=["lang", "text"]).slice(3)

    def phrases():
        for words in collocations._blocks(iter([batch])):
            at = collocations.np.flatnonzero(words.windows(2))
            yield from ((words.langs[words.lang[i]].as_py(), *(words.words[words.codes[i + j]].as_py() for j in (0, 1))) for i in at)

    whole = list(phrases())
    monkeypatch.setattr(collocations, "BLOCK", 500)
    assert list(phrases()) == whole and len(whole) > 1000


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_beyond_64_bits(spark, monkeypatch):
    counts = spark.createDataFrame([("en", "a b", 4 * 10**9), ("en", "a", 5 * 10**9), ("en", "b", 7 * 10**9)],
                                   "lang string, phrase string, count long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: counts)
    docs = spark.createDataFrame([(1, "a b", "en", "", "")], SCHEMA)
    assert [r.score for r in collocations.collocations(docs).collect()] == [10**6 * 16 // 35]


def test_trie_holds_every_phrase():
    """Nodes of many and few children, more words than a node has children."""
    phrases = [f"w{i}" for i in range(5000)] + [f"w{i % 7} w{i}" for i in range(3000)] + [f"w{i % 7} w{i} w{i * i % 50}" for i in range(3000)]
    trie = collocations.build_trie(pa.array(["en"] * len(phrases)), pa.array(phrases))
    known = {w: i for i, w in enumerate(trie.words.to_pylist())}
    for number, phrase in enumerate(phrases):
        state = collocations.np.zeros(1, int)
        for word in [b"en", *phrase.encode().split()]:
            state = trie.step(state, collocations.np.array([known[word]]))
        assert trie.phrase[state[0]] == number
