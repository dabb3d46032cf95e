"""Secrets in texts, found by one automaton compiled from all rules."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from re import _constants as op
from re import _parser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.frames import load

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


class Rule(NamedTuple):
    """A kind of secret: its ``pattern``, and how long the part must be that ``measured`` takes.

    Matches are leftmost, longest and do not overlap. A match must stay one
    while it grows byte by byte, as patterns do that end in a repetition;
    ``SecretAutomaton`` refuses others. Short matches are dropped afterwards.
    """

    kind: str
    pattern: str
    least: int = 1
    measured: str = r"(.*)"


RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        8,
        r"""[^:=]*[:=]\x20*["']?(.*)""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_.-]+", 40),
    Rule("private_key", r"-----BEGIN [A-Z]+ PRIVATE KEY-----"),
)
BASE_KINDS = ("assign", "access", "hex")

# Ends every scan; no UTF-8 text has this byte.
END = 0xFF


class Positions:
    """A regular expression as positions: the bytes each takes and which may follow which."""

    def __init__(self, pattern: str):
        self.bytes: list[frozenset[int]] = []
        self.follow: list[set[int]] = []
        empty, self.first, self.last = self._sequence(_parser.parse(pattern), False)
        if empty:
            raise ValueError(f"{pattern} matches the empty text")
        self.before: list[set[int]] = [set() for _ in self.bytes]
        for position, after in enumerate(self.follow):
            for other in after:
                self.before[other].add(position)

    def _sequence(self, items, any_case: bool) -> tuple[bool, set[int], set[int]]:
        empty, first, last = True, set(), set()
        for item in items:
            e, f, l = self._item(*item, any_case)
            for position in last:
                self.follow[position] |= f
            first = first | f if empty else first
            last = last | l if e else l
            empty = empty and e
        return empty, first, last

    def _item(self, kind, value, any_case: bool) -> tuple[bool, set[int], set[int]]:
        if kind is op.SUBPATTERN:
            return self._sequence(value[3], any_case or bool(value[1] & re.IGNORECASE))
        if kind is op.BRANCH:
            parts = [self._sequence(branch, any_case) for branch in value[1]]
            return any(p[0] for p in parts), set().union(*(p[1] for p in parts)), set().union(*(p[2] for p in parts))
        if kind is op.MAX_REPEAT:
            least, most, inner = value
            copies = [(op.SUBPATTERN, (None, 0, 0, inner))] * max(1, least)
            empty, first, last = self._sequence(copies[:-1], any_case)
            e, f, l = self._sequence(inner, any_case)
            if most is op.MAXREPEAT:
                for position in l:
                    self.follow[position] |= f
            elif most > max(1, least):
                raise ValueError("a repetition has at most one copy more, or no upper bound")
            for position in last:
                self.follow[position] |= f
            e = e or least == 0
            return empty and e, first | f if empty else first, last | l if e else l
        taken = self._bytes(kind, value)
        if any_case:
            taken |= {ord(chr(b).swapcase()) for b in taken if chr(b).isalpha()}
        self.bytes.append(frozenset(taken))
        self.follow.append(set())
        return False, {len(self.bytes) - 1}, {len(self.bytes) - 1}

    def _bytes(self, kind, value) -> set[int]:
        if kind is op.LITERAL:
            return {value}
        if kind is op.RANGE:
            return set(range(value[0], value[1] + 1))
        if kind is op.IN and value[0][0] is not op.NEGATE:
            return set().union(*(self._bytes(*part) for part in value))
        raise ValueError(f"rules take literals, ranges, groups, branches and repetitions, not {kind}")

    def start_of(self, text: bytes, end: int, least: int) -> int:
        """The leftmost start, at or after ``least``, of a match that ends at ``end``."""
        start, now = end, frozenset(self.last)
        for at in range(end - 1, least - 1, -1):
            taken, now = self._back(now, text[at])
            if taken is None:
                break
            start = at if taken else start
        return start

    def _back(self, now: frozenset[int], byte: int) -> tuple[bool | None, frozenset[int]]:
        memory = self.__dict__.setdefault("memory", {})
        if (now, byte) not in memory:
            here = {p for p in now if byte in self.bytes[p]}
            before = frozenset().union(*(self.before[p] for p in here))
            memory[now, byte] = (bool(here & self.first) if here else None, before)
        return memory[now, byte]


# One rule's place in a scan: the positions reached from each possible start,
# earliest start first. A start that matches ends the search for later ones.
Place = tuple[frozenset[int], ...]


def next_place(rule: Positions, place: Place, byte: int) -> tuple[Place, bool]:
    """The place after ``byte``, and whether a match ended just before it."""
    matched = bool(place) and bool(place[-1] & rule.last)
    moved, seen = [], set()
    for group in place:
        after = {q for p in group for q in rule.follow[p] if byte in rule.bytes[q]} - seen
        seen |= after
        moved.append(frozenset(after))
    ended = matched and not moved[-1]
    if ended and any(moved):
        raise ValueError("an earlier start is undecided when a later match ends")
    if matched and not ended and not moved[-1] & rule.last:
        raise ValueError("a match does not stay one while it grows")
    if not matched or ended:
        moved.append(frozenset({q for q in rule.first if byte in rule.bytes[q]} - seen))
    kept: list[frozenset[int]] = []
    for group in filter(None, moved):
        kept.append(group)
        if group & rule.last:
            break
    return tuple(kept), ended


class SecretAutomaton:
    """All rules in one deterministic automaton over bytes.

    Its states are the rules' places, found by subset construction; states
    that no text can tell apart are merged. ``table[s, b]`` is the state after
    byte ``b``, and ``ends[s, b]`` has bit ``r`` set if a match of rule ``r``
    ended before it.
    """

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.positions = [Positions(rule.pattern) for rule in rules]
        alike: dict[tuple[bool, ...], list[int]] = {}
        for byte in range(256):
            alike.setdefault(tuple(byte in taken for r in self.positions for taken in r.bytes), []).append(byte)
        kinds = list(alike.values())
        numbers = {((),) * len(rules): 0}
        table, ends = [], []
        for places in (todo := list(numbers)):
            steps = [[next_place(r, place, kind[0]) for r, place in zip(self.positions, places)] for kind in kinds]
            targets = [tuple(place for place, _ in step) for step in steps]
            for target in targets:
                if target not in numbers:
                    numbers[target] = len(numbers)
                    todo.append(target)
            table.append([numbers[target] for target in targets])
            ends.append([sum(ended << r for r, (_, ended) in enumerate(step)) for step in steps])
        small, ends = self._minimised(np.array(table), np.array(ends))
        kind_of = np.zeros(256, dtype=np.int64)
        for number, members in enumerate(kinds):
            kind_of[members] = number
        self.table, self.ends = small[:, kind_of], ends[:, kind_of]
        self._link()

    @staticmethod
    def _minimised(table: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Splits classes of states by what follows until none splits; state 0 stays first."""
        _, group = np.unique(ends, axis=0, return_inverse=True)
        while True:
            _, split = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)
            if split.max() == group.max():
                break
            group = split
        _, chosen = np.unique(group, return_index=True)
        order = np.argsort(chosen)
        number = np.argsort(order)
        return number[group[table[chosen[order]]]], ends[chosen[order]]

    def _link(self) -> None:
        """Transition arrays that hold the next array itself; ``None`` where a match ends."""
        self.arrays: list[list] = [[None] * 257 for _ in self.table]
        self.events = {}
        for state, row in enumerate(self.arrays):
            row[256] = state
            for byte, (target, ended) in enumerate(zip(self.table[state].tolist(), self.ends[state].tolist())):
                if ended:
                    self.events[state, byte] = (ended, self.arrays[target])
                else:
                    row[byte] = self.arrays[target]

    def scan(self, text: str | None) -> list[tuple[str, int, int]]:
        """Kind, start and end (code points, end exclusive) of every secret, by start and rule."""
        data = (text or "").encode() + bytes([END])
        row, found, done = self.arrays[0], [], [0] * len(self.rules)
        for at, byte in enumerate(data):
            after = row[byte]
            if after is None:
                ended, after = self.events[row[256], byte]
                for number, rule in enumerate(self.rules):
                    if ended >> number & 1:
                        start = self.positions[number].start_of(data, at, done[number])
                        done[number] = at
                        part = re.fullmatch(rule.measured, data[start:at].decode("latin-1"), re.DOTALL)
                        if len(part[1]) >= rule.least:
                            found.append((start, number, at))
            row = after
        found.sort()
        if found and not text.isascii():
            place = np.cumsum((np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80) - 1
            found = [(int(place[s]), n, int(place[e])) for s, n, e in found]
        return [(self.rules[n].kind, s, e) for s, n, e in found]


@lru_cache(maxsize=4)
def automaton(rules: tuple[Rule, ...]) -> SecretAutomaton:
    return SecretAutomaton(rules)


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets of ``text`` as an array of kind, start and end; empty for a null text."""
    rows = [tuple(rule) for rule in rules]

    @F.pandas_udf(SPANS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = automaton(tuple(Rule(*row) for row in rows))
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in scanner.scan(t)] for t in texts], dtype=object)

    return scan(text)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    docs = load(spark, data_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s.kind.isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")
    return docs.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("found")).alias("spans"),
    )
