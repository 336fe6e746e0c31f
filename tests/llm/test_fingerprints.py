"""SimHash groups against a comparison of all pairs, on texts made up here."""

import random
import re

import pytest
import xxhash

from orderlens.llm import fingerprints

SCHEMA = "doc_id long, text string, fingerprint string, n string, component string"


def _plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(prints):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_long_text_in_blocks(monkeypatch):
    text = " ".join(f"w{i}" for i in range(1000))
    monkeypatch.setattr(fingerprints, "BLOCK", 100)
    assert fingerprints.fingerprint(text.encode()) % 2**64 == _plain(text)


def test_groups(spark):
    rng = random.Random(4)
    base = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "One", "one", "two words", "Été à\xa0Paris hier", "same " * 500, *(" ".join(base[:n]) for n in (50, 50, 400))]
    for _ in range(80):
        words = list(base)
        words[rng.randrange(400)] = f"x{rng.randrange(9)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, "extra", "column", "") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprints.fingerprint_groups(docs).collect()}
    prints = list(map(_plain, texts))
    assert got == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, _components(prints)))}


@pytest.mark.parametrize("compared", [64, 8])
def test_crowded_fingerprints(spark, monkeypatch, compared):
    """Many fingerprints that differ in the same few bits are indexed again."""
    monkeypatch.setattr(fingerprints, "COMPARED", compared)
    rng = random.Random(6)
    prints = {rng.getrandbits(64) for _ in range(50)} | {(0xF0F0 << 40) ^ sum(1 << b for b in rng.sample(range(0, 60, 5), 4)) for _ in range(250)}
    signed = [p - (p >> 63 << 64) for p in prints]
    got = {tuple(r) for r in fingerprints._links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 2}


def test_no_documents_and_no_id(spark):
    assert fingerprints.fingerprint_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (None, "d")], "doc_id long, text string")
    got = fingerprints.fingerprint_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 7), (7, 7), (7, 7)]
