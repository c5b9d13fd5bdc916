"""Secret scans behind a trigram index.

Each rule is a regular expression.  From its parse tree follows a Boolean
query over trigrams that every match must contain ("pas" and "ass" and "ssw"
..., or "sec" and "ecr" ...).  Every batch of texts is indexed once: a posting
bitmap for each trigram that any rule asks for.  A rule's expression then runs
only over the texts its query leaves; a rule without mandatory trigrams (a run
of hex digits) runs over all of them.  The index decides what is skipped,
never what is found.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayport.llm.columns import text_or_empty
from dayport.session import ship_package

#: A literal part with more spellings than this asks for no trigrams.
_SPELLINGS = 256


@dataclass(frozen=True)
class Rule:
    """A kind of secret; matches whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    ignore_case: bool = False
    group: int = 0
    least: int = 0

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        ignore_case=True,
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("github", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("login", r"[a-z][a-z0-9+.-]{1,15}://[^\s/:@]{1,256}:[^\s/@]{1,256}@"),
)


def _spellings(node) -> set[str] | None:
    """All strings that a parse-tree node matches, or None if they are many."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value)}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value) and len(value) <= 8:
        return {chr(v) for _, v in value}
    if kind is op.SUBPATTERN:
        return _sequence(value[-1])
    if kind is op.BRANCH:
        parts = [_sequence(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] <= 2:
        once = _sequence(value[2])
        if once is not None:
            more = {0: {""}, 1: once, 2: {a + b for a in once for b in once}}
            return set().union(*(more[n] for n in range(value[0], value[1] + 1)))
    return None


def _sequence(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        more = _spellings(node)
        if more is None or len(found) * len(more) > _SPELLINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[bytes]]]:
    """Clauses that all hold for a text with a match.

    A clause holds when the text, its A-Z lower-cased, contains every trigram
    of one of the clause's sets.  No clause: the pattern has no mandatory
    trigrams.
    """
    clauses, parts = [], {""}

    def close(parts: set[str]) -> None:
        spelled = [x.encode().lower() for x in parts]
        if min(map(len, spelled)) >= 3:
            clauses.append([frozenset(x[i : i + 3] for i in range(len(x) - 2)) for x in sorted(set(spelled))])

    for node in _parser.parse(pattern):
        more = _spellings(node)
        if more is not None and len(parts) * len(more) <= _SPELLINGS:
            parts = {a + b for a in parts for b in more}
        else:
            close(parts)
            parts = more if more is not None else {""}
    close(parts)
    return clauses


class Scanner:
    """Finds the spans of all rules in batches of texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(rule, rule.compiled(), trigram_query(rule.pattern)) for rule in rules]
        asked = sorted({t for _, _, query in self.rules for clause in query for ts in clause for t in ts})
        self.row = {t: i for i, t in enumerate(asked)}
        self.number = np.full(1 << 24, -1, np.int16)
        for t, i in self.row.items():
            self.number[t[0] << 16 | t[1] << 8 | t[2]] = i
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[65:91] += 32

    def postings(self, texts: pa.Array) -> np.ndarray:
        """For each trigram asked for, which of the texts hold it."""
        found = np.zeros((len(self.row), len(texts)), bool)
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        if len(texts) == 0 or offsets[-1] - offsets[0] < 3:
            return found
        raw = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        raw = self.lower[raw].astype(np.int32)
        number = self.number[raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]]
        at = np.flatnonzero(number >= 0)
        ends = offsets[1:] - offsets[0]
        doc = np.searchsorted(ends, at, side="right")
        inside = at + 2 < ends[doc]
        found[number[at[inside]], doc[inside]] = True
        return found

    def scan(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """(start, rule number, end) of every match in each text, in order."""
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        index = self.postings(texts)
        strings = texts.to_pylist()
        for number, (rule, pattern, query) in enumerate(self.rules):
            keep = np.ones(len(strings), bool)
            for clause in query:
                keep &= np.any([index[[self.row[t] for t in ts]].all(axis=0) for ts in clause], axis=0)
            for i in np.flatnonzero(keep):
                for m in pattern.finditer(strings[i]):
                    if len(m[rule.group]) >= rule.least:
                        found[i].append((m.start(), number, m.end()))
        return [sorted(spans) for spans in found]


def find_secrets(
    docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES
) -> DataFrame:
    """Add ``secrets``: an array of (kind, start, end) for each row of ``docs``.

    Offsets count code points, the end is exclusive; matches of one rule don't
    overlap.  Spans are in order of their start, then of the rules.  A null or
    empty text has none (an empty array).  A column named ``secrets`` is replaced.
    """
    ship_package(docs.sparkSession)
    kinds = [rule.kind for rule in rules]
    scanner: list[Scanner] = []

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def secrets(texts: pa.Array) -> pa.Array:
        if not scanner:
            scanner.append(Scanner(rules))
        spans = [
            [{"kind": kinds[k], "start": a, "end": b} for a, k, b in found] for found in scanner[0].scan(texts)
        ]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(spans, pa.list_(kind))

    return docs.withColumn("secrets", secrets(text_or_empty(text_col)))
