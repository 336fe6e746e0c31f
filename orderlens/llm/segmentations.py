"""Sampled SentencePiece encodings, and their decoding.

Draws several distinct segmentations of a text without replacement (Gumbel
top-k): every segmentation has a Gumbel-perturbed log-probability, and a
best-first search emits them in falling order of it.  A search node is a set
of segmentations with the highest perturbed value in it, which can be drawn
without listing the set; taking a node's best leaves smaller sets, one for
each piece at which another segmentation may first differ.

Lattices are built once for each distinct stretch of text, and the texts of a
block are segmented together, with array operations that advance all stretches
at once.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator
from functools import cache
from itertools import chain, islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import pieces
from orderlens.llm.common import map_texts, read_documents

#: Bytes of text whose lattices are built, and encodings handed on, at once; a
#: longer text is on its own.
BLOCK = 1_000_000
#: Characters of distinct stretches whose lattices are kept from block to block.
STORED = 2_000_000


class Sampler:
    """Probabilities of a vocabulary's pieces.

    Pieces of a vocabulary that is scored by rank have probabilities in
    inverse proportion to it."""

    def __init__(self, model: bytes) -> None:
        self.vocabulary = v = pieces.load(model)
        ranked = min(v.scores.values()) < -1000
        weights = {i: 1 / (1 - s) if ranked else math.exp(s) for i, s in v.scores.items()}
        least, total = min(weights.values()), sum(weights.values())
        weights[-1] = least * math.exp(-10)
        known = list(v.pieces.values())
        self.matches = v.matcher({piece: n for n, piece in enumerate(known)}.__getitem__)
        self.log_p = np.array([math.log(weights[piece.id] / total) for piece in known])
        self.length, _, self.tokens, self.ids = (np.array(x) for x in zip(*known))
        self.byte_ids = np.array([v.byte_ids.get(b, 0) for b in range(256)])
        self.surface = [t.replace(pieces.BLANK, " ").encode() for t in v.texts]
        for byte, i in v.byte_ids.items():
            self.surface[i] = bytes([byte])

    def decode(self, ids: np.ndarray) -> str:
        """Text of a segmentation; inverse of every one that is sampled."""
        return b"".join(map(self.surface.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


class Lattices:
    """All segmentations of stretches of text.

    A stretch is looked at once, however many texts it is in.  Stretches lie
    one after another in ``joined``, each closed by a separator; the store
    starts anew when they get too many.  Matches of pieces are ordered so that
    those that start at the same character are neighbours, the longest last."""

    #: Arrays with a value per character: how many of its stretch are left, itself included (0 at
    #: separators), and the first and last match that start there.
    CHARACTERS = ("left", "first", "longest")
    #: Arrays with a value per match: the character behind it, its piece, its probability among those that
    #: start where it does, the log of that, and the probability of all others.
    MATCHES = ("end", "piece", "share", "log_share", "others")

    def __init__(self, sampler: Sampler) -> None:
        self.sampler = sampler
        self.space = {name: np.zeros(0, np.float64 if name in ("share", "log_share", "others") else np.int32)
                      for name in self.CHARACTERS + self.MATCHES}
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.joined = ""
        self.starts = np.zeros(0, np.int64)
        for name, space in self.space.items():
            setattr(self, name, space[:0])

    def _append(self, name: str, values: np.ndarray) -> None:
        """Put values behind an array, in space that doubles when it is used up."""
        used = len(getattr(self, name))
        total = used + len(values)
        if total > len(self.space[name]):
            space = np.empty(2 * total, self.space[name].dtype)
            space[:used] = self.space[name][:used]
            self.space[name] = space
        self.space[name][used:total] = values
        setattr(self, name, self.space[name][:total])

    def add(self, texts: list[str]) -> list[np.ndarray]:
        """The stretches of each text, by number."""
        if len(self.joined) > STORED:
            self.clear()
        number, known = self.number, len(self.number)
        stretches = [np.array([number.setdefault(x, len(number)) for x in pieces.stretches(text)], np.int64)
                     for text in texts]
        if len(number) > known:
            self._build(list(islice(number, known, None)))
        return stretches

    def _build(self, stretches: list[str]) -> None:
        sampler = self.sampler
        joined = "".join(f"{x}\0" for x in stretches)
        size = np.fromiter(map(len, stretches), np.int64, len(stretches)) + 1
        starts = np.cumsum(size) - size
        left = np.repeat(starts + size - 1, size) - np.arange(len(joined))

        found = np.fromiter(chain.from_iterable(sampler.matches(joined)), np.int64).reshape(-1, 2)
        start = found[:, 0] + 1 - sampler.length[found[:, 1]]
        order = np.argsort(left[start] * len(joined) + start, kind="stable")[len(stretches):]
        start, end, piece = start[order], found[order, 0] + 1, found[order, 1]
        first = np.flatnonzero(np.diff(start, prepend=-1))
        count = np.diff(first, append=len(start))

        # Summed probability of all ways to go on from a character, from the stretches' ends backwards.
        onward = np.zeros(len(joined))
        value = sampler.log_p[piece]
        bounds = np.flatnonzero(np.diff(left[start[first]], prepend=0, append=0)).tolist()
        for a, b in zip(bounds, bounds[1:]):
            low, high = first[a], first[b - 1] + count[b - 1]
            value[low:high] += onward[end[low:high]]
            groups = first[a:b] - low
            top = np.maximum.reduceat(value[low:high], groups)
            value[low:high] -= np.repeat(top, count[a:b])
            total = np.log(np.add.reduceat(np.exp(value[low:high]), groups))
            value[low:high] -= np.repeat(total, count[a:b])
            onward[start[first[a:b]]] = top + total
        share = np.exp(value)
        # One match can hold nearly everything; what is left is then the sum of the others, not a difference.
        small = np.add.reduceat(np.where(share > 0.5, 0, share), first)
        others = np.where(share > 0.5, np.repeat(small, count), 1 - share)

        first_match, longest = np.zeros((2, len(joined)), np.int64)
        first_match[start[first]], longest[start[first]] = first, first + count - 1
        characters, matches = len(self.joined), len(self.end)
        self.joined += joined
        self.starts = np.concatenate([self.starts, starts + characters])
        for name, values in (("left", left), ("first", first_match + matches), ("longest", longest + matches),
                             ("end", end + characters), ("piece", piece), ("share", share), ("log_share", value),
                             ("others", others)):
            self._append(name, values)

    def _draw(self, at: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segment stretches at random, each from a given character on:
        matches in the order of the text, and the stretch (index into ``at``)
        of each.  ``ends`` are the places in their texts where the stretches
        end; random numbers come from these and the ``keys``."""
        which, matches = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        rows = np.arange(len(at))
        while True:
            left = self.left[at]
            more = left > 0
            rows, at = rows[more], at[more]
            if not len(rows):
                break
            match = self.longest[at]
            wanted = _uniform(keys[rows], ends[rows] - left[more])
            # The longest piece is by far the likeliest as a rule; only the others are looked up.
            other = np.flatnonzero(wanted >= self.share[match])
            if len(other):
                last = match[other]
                match[other] = self._walk(self.first[at[other]], last, wanted[other] - self.share[last])
            which.append(rows)
            matches.append(match)
            at = self.end[match]
        stretch = np.concatenate(which)
        order = np.argsort(stretch, kind="stable")
        return np.concatenate(matches)[order], stretch[order]

    def _walk(self, match: np.ndarray, last: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The match before ``last`` at which the summed shares pass ``wanted``."""
        going = np.flatnonzero(match < last - 1)
        while len(going):
            share = self.share[match[going]]
            on = wanted[going] >= share
            going = going[on]
            wanted[going] -= share[on]
            match[going] += 1
            going = going[match[going] < last[going] - 1]
        return np.minimum(match, last)

    def _rest(self, excluded: list[int]) -> np.ndarray:
        """Matches that start where the excluded ones do."""
        at = self.end[excluded[0]] - self.sampler.length[self.piece[excluded[0]]]
        return np.array([m for m in range(self.first[at], self.longest[at] + 1) if m not in excluded], np.int64)

    def _ids(self, path: np.ndarray) -> np.ndarray:
        """Token ids of a path; characters without a piece become their bytes."""
        piece = self.piece[path]
        ids = self.sampler.ids[piece]
        unknown = ids < 0
        if unknown.any():
            chars = "".join(self.joined[end - 1] for end in self.end[path[unknown]].tolist())
            ids = np.repeat(ids, self.sampler.tokens[piece])
            ids[ids < 0] = self.sampler.byte_ids[np.frombuffer(chars.encode("utf-8", "replace"), np.uint8)]
        return ids.astype(np.int32)

    def sample(self, texts: list[str], k: int, seeds: list[int]) -> list[list[tuple[np.ndarray, float, float]]]:
        """Up to ``k`` distinct segmentations of each text, in the order drawn:
        token ids, log-probability, and the log of the probability that a
        sample of this size includes it (given the next perturbed value).
        Fewer if the text has fewer; an empty text has one, without tokens.

        Texts take turns: each turn draws one segmentation of every text, all
        in one pass.  What is drawn depends on the text and its seed alone."""
        stretches = self.add(texts)
        starts = self.starts[np.concatenate([np.zeros(0, np.int64), *stretches])]
        edges = np.cumsum([0, *map(len, stretches)])
        ends = np.cumsum(self.left[starts], dtype=np.int64)
        ends -= np.repeat(np.concatenate([[0], ends])[edges[:-1]], np.diff(edges))
        seeds = np.array(seeds, np.uint64)
        none = np.zeros(0, np.int64)
        # (-perturbed value, tie-break, path it shares a start with, stretches of its pieces, first piece to differ, what is excluded there)
        nodes: list[list[tuple]] = [[(math.log(-math.log(u)), 0, none, none, 0, [])] for u in _uniform(seeds, np.array(0)).tolist()]
        found: list[list] = [[] for _ in texts]
        for turn in range(1, k + 1):
            active = [i for i, heap in enumerate(nodes) if heap]
            if not active:
                break
            keys = _mixed(seeds + np.uint64(turn))
            taken, begin, other = [heapq.heappop(nodes[i]) for i in active], edges[active], np.full(len(active), -1)
            for j, (i, (_, _, _, stretch, first, excluded)) in enumerate(zip(active, taken)):
                if excluded:
                    choices = self._rest(excluded)
                    running = np.cumsum(self.share[choices])
                    wanted = _uniform(keys[i], np.array(-1))[0] * running[-1]
                    other[j] = choices[min(np.searchsorted(running, wanted, "right"), len(choices) - 1)]
                    begin[j] = stretch[first]
            sizes = edges[np.array(active) + 1] - begin
            offsets = np.cumsum(sizes) - sizes
            rows = np.repeat(begin - offsets, sizes) + np.arange(sizes.sum())
            at = starts[rows]
            at[offsets[other >= 0]] = self.end[other[other >= 0]]
            tails, own = self._draw(at, ends[rows], np.repeat(keys[active], sizes))
            cuts = np.searchsorted(own, [*offsets, len(rows)]).tolist()
            own = rows[own] if len(own) else none
            for j, (i, (value, _, path, stretch, first, excluded)) in enumerate(zip(active, taken)):
                tail, behind = tails[cuts[j]:cuts[j + 1]], own[cuts[j]:cuts[j + 1]]
                path = np.concatenate([path[:first], other[j:j + 1], tail]) if excluded else tail
                stretch = np.concatenate([stretch[:first + 1], behind]) if excluded else behind
                found[i].append((path, self._split(nodes[i], -value, path, stretch, first, excluded, keys[i], k + 1 - turn)))
        out = []
        for heap, drawn in zip(nodes, found):
            threshold = -heap[0][0] if heap else -math.inf
            out.append([(self._ids(path), log_p, _log_inclusion(log_p - threshold)) for path, log_p in drawn])
        return out

    def _split(self, heap: list[tuple], value: float, path: np.ndarray, stretch: np.ndarray, first: int,
               excluded: list[int], key: np.uint64, wanted: int) -> float:
        """Put what is left of a node without its best path on the heap, as the
        ``wanted`` best of the sets that first differ at one of its pieces;
        log-probability of the path."""
        log_p = np.concatenate([[0.0], np.cumsum(self.log_share[path])])
        rest = self.others[path[first:]]
        if excluded:
            rest[0] = self.share[self._rest([int(path[first]), *excluded])].sum()
        open_ = np.flatnonzero(rest > 0)
        size = log_p[first + open_] + np.log(rest[open_])
        # Gumbel variates around the sets' log-probabilities, cut off at this node's value.
        lower = size - np.logaddexp(size - value, np.log(-np.log(_uniform(key, -2 - first - open_))))
        best = np.argsort(-lower, kind="stable")[:wanted] if len(lower) <= wanted else np.argpartition(-lower, wanted - 1)[:wanted]
        for c in best.tolist():
            j = first + int(open_[c])
            heapq.heappush(heap, (-float(lower[c]), -wanted * len(path) + j, path, stretch, j,
                                  [int(path[j]), *(excluded if j == first else [])]))
        return float(log_p[-1])


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers with their bits mixed (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Random numbers between 0 and 1 that depend on key and place alone."""
    mixed = _mixed(np.atleast_1d(keys) + places.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return ((mixed >> np.uint64(11)) + 0.5) * 2.0 ** -53


def _log_inclusion(excess: float) -> float:
    """log(1 - exp(-exp(excess)))"""
    return excess if excess < -30 else 0.0 if excess > 5 else math.log(-math.expm1(-math.exp(excess)))


@cache
def lattices(model: bytes) -> Lattices:
    return Lattices(Sampler(model))


def sample_encodings(docs: DataFrame, k: int = 2, seed: int = 0, model_path: str | None = None,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``k`` distinct encodings of every document: doc_id; ids, one array of
    token ids per encoding; log_probability and log_inclusion of each;
    decodes, whether all of them give the text back.

    The draw depends on the seed and the document's id and text alone.
    ``model_path`` names a SentencePiece model file on the driver, by default
    the one in the folder TOKENIZER_DIR.  A null text counts as empty."""
    model = pieces.read_model(model_path)

    def encoded(rows: Iterator[tuple]) -> Iterator[tuple]:
        store = lattices(model)
        block = [(key, data.decode("utf-8", "replace")) for key, data in rows]
        seeds = [int.from_bytes(hashlib.blake2b(repr((seed, key)).encode(), digest_size=8).digest()) for key, _ in block]
        texts = [text for _, text in block]
        for text, drawn in zip(texts, store.sample(texts, k, seeds)):
            yield ([ids for ids, _, _ in drawn], [p for _, p, _ in drawn], [q for _, _, q in drawn],
                   all(store.sampler.decode(ids) == text for ids, _, _ in drawn))

    return map_texts(docs, encoded, "ids array<array<int>>, log_probability array<double>, log_inclusion array<double>, decodes boolean",
                     id_column, text_column, keyed=True, part_bytes=BLOCK)


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two distinct sampled encodings of every document."""
    return sample_encodings(read_documents(spark, data_dir))
