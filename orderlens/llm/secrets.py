"""Find credentials in texts with one deterministic automaton for all rules.

The rules' regular expressions are turned around, joined into one
nondeterministic automaton over bytes, made deterministic by subset
construction and minimised.  One pass over a text from its end to its start
then reports every place where a match of some rule begins, whatever the
number of rules; from there the rule's own automaton finds the longest match.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from re import _constants as op
from re import _parser
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.common import map_texts, read_documents


class Rule(NamedTuple):
    """A kind of secret: ``head`` leads up to it, ``secret`` is its own form.
    A match counts if the secret has ``least`` characters or more."""

    kind: str
    secret: str
    least: int
    head: str = ""


#: The kinds that every run reports, in the order that breaks ties.
BASE_RULES = (
    Rule("assign", r"[A-Za-z0-9+/_.=-]+", 12,
         head=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16}[0-9a-f]*", 16),
)
#: Credentials with a fixed form of their own.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----", 27),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("url_password", r"://[A-Za-z0-9._-]+:[A-Za-z0-9._~!$-]+@", 8),
)


class Nfa:
    """Nondeterministic automaton: byte moves and empty moves by state."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.empty.append([])
        return len(self.moves) - 1

    def add(self, tree: Iterable[tuple], start: int, backwards: bool, ignore_case: bool = False) -> int:
        """Append the parsed pattern behind ``start``; its last state."""
        for kind, what in reversed(list(tree)) if backwards else tree:
            if kind in (op.LITERAL, op.IN):
                chars = self._bytes([(kind, what)] if kind is op.LITERAL else what)
                if ignore_case:
                    chars |= {ord(x) for c in chars for x in (chr(c).lower(), chr(c).upper())}
                end = self.state()
                self.moves[start].append((frozenset(chars), end))
            elif kind is op.SUBPATTERN:
                end = self.add(what[3], start, backwards, ignore_case or bool(what[1] & op.SRE_FLAG_IGNORECASE))
            elif kind is op.BRANCH:
                end = self.state()
                for branch in what[1]:
                    self.empty[self.add(branch, start, backwards, ignore_case)].append(end)
            elif kind is op.MAX_REPEAT:
                least, most, part = what
                end = start
                for _ in range(least):
                    end = self.add(part, end, backwards, ignore_case)
                if most is op.MAXREPEAT:
                    again = self.state()
                    self.empty[end].append(again)
                    self.empty[self.add(part, again, backwards, ignore_case)].append(again)
                    end = again
                else:
                    last = self.state()
                    self.empty[end].append(last)
                    for _ in range(most - least):
                        end = self.add(part, end, backwards, ignore_case)
                        self.empty[end].append(last)
                    end = last
            else:
                raise ValueError(f"rules can't use {kind}")
            start = end
        return start

    @staticmethod
    def _bytes(items: Iterable[tuple]) -> set[int]:
        found: set[int] = set()
        for kind, what in items:
            if kind is op.LITERAL:
                found.add(what)
            elif kind is op.RANGE:
                found.update(range(what[0], what[1] + 1))
            else:
                raise ValueError(f"rules can't use {kind} in a set")
        if max(found) > 127:
            raise ValueError("rules are made of ASCII characters")
        return found

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for x in self.empty[todo.pop()]:
                if x not in seen:
                    seen.add(x)
                    todo.append(x)
        return frozenset(seen)


class Dfa(NamedTuple):
    """``table[state + byte]`` is the next state.  States are multiples of
    256; those from ``accepting`` on accept, ``rules[state]`` says for whom."""

    table: list[int]
    start: int
    accepting: int
    rules: dict[int, tuple[int, ...]]


def compile_rules(patterns: list[str], backwards: bool) -> Dfa:
    """One automaton for all patterns.  ``backwards`` reads texts from the end
    and looks for matches anywhere; else a match begins with the first byte."""
    nfa = Nfa()
    root = nfa.state()
    ends = {}
    for i, pattern in enumerate(patterns):
        start = nfa.state()
        nfa.empty[root].append(start)
        ends[nfa.add(_parser.parse(pattern), start, backwards)] = i
    if backwards:
        nfa.moves[root].append((frozenset(range(256)), root))
    first = nfa.closure([root])
    number, rows, todo = {first: 0}, [], [first]
    for states in todo:
        targets = defaultdict(set)
        for s in states:
            for chars, target in nfa.moves[s]:
                for c in chars:
                    targets[c].add(target)
        row = []
        for c in range(256):
            after = nfa.closure(targets.get(c, ()))
            if after not in number:
                number[after] = len(number)
                todo.append(after)
            row.append(number[after])
        rows.append(row)
    accepts = [tuple(sorted(ends[s] for s in states if s in ends)) for states in todo]
    return _minimised(rows, accepts)


def _minimised(rows: list[list[int]], accepts: list[tuple[int, ...]]) -> Dfa:
    """Merge states that no continuation tells apart: split classes by where
    their bytes lead until no class splits any more."""
    classes, count = accepts, 0
    while True:
        names: dict = {}
        classes = [names.setdefault((classes[i], *(classes[t] for t in row)), len(names)) for i, row in enumerate(rows)]
        if len(names) == count:
            break
        count = len(names)
    member = {c: i for i, c in enumerate(classes)}
    order = sorted(member, key=lambda c: bool(accepts[member[c]]))
    place = {c: 256 * i for i, c in enumerate(order)}
    table = [place[classes[t]] for c in order for t in rows[member[c]]]
    rules = {place[c]: accepts[member[c]] for c in order if accepts[member[c]]}
    return Dfa(table, place[classes[0]], min(rules, default=len(table)), rules)


@cache
def _automata(rules: tuple[Rule, ...]) -> tuple[Dfa, list[Dfa], list[Dfa]]:
    """Of all rules backwards; of each whole rule and of each head forwards."""
    whole = [r.head + r.secret for r in rules]
    return compile_rules(whole, True), [compile_rules([p], False) for p in whole], [compile_rules([r.head], False) for r in rules]


def _longest(dfa: Dfa, data: bytes, start: int) -> int:
    """End of the longest match that begins at ``start``."""
    table, state, end = dfa.table, dfa.start, start
    dead = next((s for s in range(0, dfa.accepting, 256) if all(t == s for t in table[s:s + 256])), None)
    for i in range(start, len(data)):
        state = table[state + data[i]]
        if state >= dfa.accepting:
            end = i + 1
        elif state == dead:
            break
    return end


def find_secrets(data: bytes, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> list[tuple[int, int, int]]:
    """(start, rule's place in ``rules``, end) of the leftmost non-overlapping
    matches of each rule, in order; positions count code points of the UTF-8
    text ``data``."""
    scan, whole, heads = _automata(rules)
    table, state, accepting = scan.table, scan.start, scan.accepting
    begins = []
    at = len(data)
    for byte in reversed(data):
        at -= 1
        state = table[state + byte]
        if state >= accepting:
            begins += [(at, rule) for rule in scan.rules[state]]
    free, spans, before, counted = [0] * len(rules), [], 0, 0
    for start, rule in sorted(begins):
        if start < free[rule]:
            continue
        free[rule] = end = _longest(whole[rule], data, start)
        if end - _longest(heads[rule], data, start) >= rules[rule].least:
            # A match is ASCII, so only what lies before it shifts code points.
            before += len(data[counted:start].decode("utf-8", "replace"))
            counted = start
            spans.append((before, rule, before + end - start))
    return spans


def scan_documents(docs: DataFrame, more_rules: tuple[Rule, ...] = MORE_RULES, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Secrets of every document: doc_id; n_assign, n_access, n_hex; spans,
    all of them as ``kind:start:end`` joined by commas (end exclusive, by
    start, then by rule); base_sha256, digest of that list without the kinds
    of ``more_rules``.  Empty and null texts have none."""
    rules = BASE_RULES + more_rules

    def found(texts: Iterator[bytes]) -> Iterator[tuple]:
        for data in texts:
            spans = find_secrets(data, rules)
            names = [f"{rules[r].kind}:{s}:{e}" for s, r, e in spans]
            base = [n for n, (_, r, _) in zip(names, spans) if r < len(BASE_RULES)]
            yield (*(sum(r == i for _, r, _ in spans) for i in range(len(BASE_RULES))),
                   hashlib.sha256(",".join(base).encode()).hexdigest(), ",".join(names))

    return map_texts(docs, found, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
                     id_column, text_column)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan_documents(read_documents(spark, data_dir))
