"""Vocabulary of a SentencePiece model, prepared for lattices over short
stretches of text.

No piece has white space after other characters or holds a line break, so a
text's segmentations are those of its stretches (blanks and the word behind
them), one after another.  Frequent words need to be looked at only once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

#: What the tokenizer writes for a blank.
BLANK = "▁"
STRETCH = re.compile(r" *[^ \n]+| *\n| +")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_model(path: str | None = None) -> bytes:
    with open(path or default_model(), "rb") as file:
        return file.read()


def stretches(text: str) -> list[str]:
    """Parts of a text that are segmented on their own; the tokenizer puts a
    blank before the first."""
    return STRETCH.findall(" " + text) if text else []


class Piece(NamedTuple):
    """A match in the lattice; id -1 stands for the UTF-8 bytes of a character
    without a piece, which take one token each."""

    length: int
    score: float
    tokens: int
    id: int


class _Known(dict):
    """Translation that keeps characters of the vocabulary and turns others
    into the number of their UTF-8 bytes."""

    def __missing__(self, char: int) -> int:
        self[char] = len(chr(char).encode("utf-8", "replace"))
        return self[char]


class Vocabulary:
    """Pieces of a model and what it does with other characters."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.texts = [processor.id_to_piece(i) for i in ids]
        self.byte_ids = {int(self.texts[i][3:5], 16): i for i in ids if processor.is_byte(i)}
        normal = [i for i in ids if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i))]
        if any(BLANK in self.texts[i].lstrip(BLANK) or "\n" in self.texts[i] for i in normal):
            raise ValueError("the model has pieces that go on behind a word")
        self.scores = {i: processor.get_score(i) for i in normal}
        #: The tokenizer's penalty for a character without a piece.
        self.unknown = min(self.scores.values()) - 10
        self.known = _Known({ord(c): ord(c) for i in normal for c in self.texts[i]} | {ord(" "): ord(BLANK)})
        self.pieces = {self.texts[i]: Piece(len(self.texts[i]), self.scores[i], 1, i) for i in normal}
        self.pieces |= {chr(n): Piece(1, self.unknown, n, -1) for n in range(1, 5)}

    def matcher(self, value: Callable[[Piece], tuple]) -> Callable[[str], Iterator[tuple[int, tuple]]]:
        """Function that yields (last position, value of the piece) of every
        piece in a stretch, by position, longest first."""
        import ahocorasick
        automaton = ahocorasick.Automaton()
        for text, piece in self.pieces.items():
            automaton.add_word(text, value(piece))
        automaton.make_automaton()
        return lambda stretch: automaton.iter(stretch.translate(self.known))


@cache
def load(model: bytes) -> Vocabulary:
    return Vocabulary(model)
