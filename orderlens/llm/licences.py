"""Find licence notices in texts and weigh what they allow.

An Aho-Corasick automaton finds notice phrases and identifier tags in the
words of a text; the expression behind a tag (``MIT OR (GPL-2.0-only AND
BSD-3-Clause)``) is evaluated with a shunting-yard parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.common import map_texts, read_documents

#: Phrases whose every place is reported, with their labels.
BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Further notices that add labels of their own.
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl", "gnu affero general public license": "agpl",
    "mozilla public license": "mpl", "bsd license": "bsd", "cc by nc": "cc-by-nc", "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd", "creative commons zero": "cc0", "public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
#: How freely a text under each label can be reused, from 0 to 1.
FREEDOM = {
    "cc0": 1.0, "public-domain": 1.0, "mit": 1.0, "bsd": 1.0, "isc": 1.0, "apache": 0.9, "cc-by": 0.9, "mpl": 0.6, "lgpl": 0.5,
    "cc-by-sa": 0.5, "gpl": 0.3, "agpl": 0.2, "cc-by-nc": 0.1, "cc-by-nd": 0.1, "all-rights-reserved": 0.0,
}
#: A text without any notice, and one whose licence isn't in the table.
UNKNOWN = 0.5
TAG = "spdx license identifier"
TAGGED = re.compile(r"SPDX-License-Identifier:", re.IGNORECASE)
#: A bracket, operator or identifier of an expression, on the same line.
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:+-]*[A-Za-z0-9+])?)")
_RUNS_ON = re.compile(r"[ \t]+(?!(?:and|or|with)\b)[A-Za-z]", re.IGNORECASE)

#: Words are runs of ASCII letters and digits and of all other code points.
_TO_WORDS = bytes(c if c >= 128 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))


def words_of(data: bytes) -> list[bytes]:
    """Words of a UTF-8 text, A to Z in lower case."""
    return data.translate(_TO_WORDS).split()


@cache
def _phrases():
    import ahocorasick
    automaton = ahocorasick.Automaton()
    for phrase, label in (BASE_PHRASES | MORE_PHRASES | {TAG: TAG}).items():
        automaton.add_word(f" {phrase} ", (phrase, label))
    automaton.make_automaton()
    return automaton


def label_of(identifier: str) -> str:
    """Label of a licence identifier such as ``GPL-2.0-or-later``: the longest
    known label that it starts with, else the identifier itself."""
    name = identifier.lower()
    return max((x for x in FREEDOM if name == x or name.startswith(f"{x}-")), key=len, default=name)


def evaluate(expression: str) -> tuple[float, set[str]] | None:
    """Freedom and labels of a licence expression; None if it is malformed.

    ``or`` leaves the choice and takes the freer side, ``and`` demands both
    and takes the stricter one, ``with`` adds an exception to a licence, which
    leaves its label as it is.  ``with`` binds tightest, then ``and``."""
    binds = {"or": 1, "and": 2, "with": 3}
    values: list[tuple[float, set[str]]] = []
    waiting: list[str] = []
    expects_value = True

    def apply() -> None:
        operator, (right, right_labels), (left, left_labels) = waiting.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append((left, left_labels))
        else:
            values.append(((max if operator == "or" else min)(left, right), left_labels | right_labels))

    for token in re.findall(r"[()]|[^\s()]+", expression):
        word = token.lower()
        if word == "(" or (word not in binds and word != ")"):
            if not expects_value:
                return None
            if word == "(":
                waiting.append(word)
                continue
            label = label_of(token)
            values.append((FREEDOM.get(label, UNKNOWN), {label}))
            expects_value = False
            continue
        if expects_value:
            return None
        if word == ")":
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                return None
            waiting.pop()
            continue
        while waiting and waiting[-1] != "(" and binds[waiting[-1]] >= binds[word]:
            apply()
        waiting.append(word)
        expects_value = True
    if expects_value or "(" in waiting:
        return None
    while waiting:
        apply()
    return values[0]


def expression_at(text: str, start: int) -> str:
    """The longest licence expression at a place of a text; empty if none is there.

    It ends before the first token that can't continue it, such as a comment's
    closing mark or the next word of a sentence.  A small ``and``, ``or`` or
    ``with`` before an unknown name and yet another word is part of a sentence."""
    at = end = start
    depth, operator, expects_value = 0, "", True
    while token := _TOKEN.match(text, at):
        word = token[1].lower()
        if word in ("and", "or", "with", ")"):
            if expects_value or (word == ")" and not depth):
                break
            depth -= word == ")"
            expects_value = word != ")"
            operator = token[1]
        elif not expects_value:
            break
        elif word == "(":
            depth += 1
        else:
            if operator.islower() and label_of(word) not in FREEDOM and _RUNS_ON.match(text, token.end()):
                break
            expects_value = False
        at = token.end()
        if not expects_value and not depth:
            end = at
    return text[start:end].strip()


def read_notices(data: bytes) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels, score."""
    words = words_of(data)
    line = f" {b' '.join(words).decode('utf-8', 'replace')} "
    starts, base, labels, tagged = [], set(), set(), False
    seen = at = 0
    for end, (phrase, label) in _phrases().iter(line):
        # Words up to here: those up to the last hit, and since.
        seen, at = seen + line.count(" ", at, end), end
        if phrase in BASE_PHRASES:
            starts.append(seen - phrase.count(" ") - 1)
            base.add(label)
        tagged |= phrase == TAG
        labels.add(label)
    scores = [FREEDOM[x] for x in labels - {TAG}]
    if tagged:
        labels.discard(TAG)
        text = data.decode("utf-8", "replace")
        for tag in TAGGED.finditer(text):
            if value := evaluate(expression_at(text, tag.end())):
                scores.append(value[0])
                labels |= value[1]
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), min(scores, default=UNKNOWN))


def scan_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence notices of every document: doc_id; n_words; n_base, places of
    ``BASE_PHRASES`` with the first and last of them (words from 0, null if
    there is none); base_labels; labels, with those of ``MORE_PHRASES`` and of
    tagged expressions; score, how freely the text can be reused: the
    strictest notice decides.  Empty and null texts have no notice.  Time grows
    in line with a text's length, however many notices it holds."""
    return map_texts(docs, lambda texts: map(read_notices, texts),
                     "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
                     id_column, text_column)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_documents(read_documents(spark, data_dir))
