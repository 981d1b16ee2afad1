"""Secret scanning with a trigram index.

Every rule is a regular expression.  From its parsed form a Boolean query over trigrams is
derived that any matching text must satisfy, such as ``AND(aki, kia)`` or
``OR(AND(tok, oke, ken), ...)``.  Texts are indexed in segments: the postings of a trigram
list the texts of the segment that hold it.  A rule is verified only on the texts that its
query selects by intersecting and uniting postings; a rule without mandatory trigrams is
run on every text.  Trigrams are compared in lower case, so a query never misses a match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rankfeat.llm.storage import read_table
from rankfeat.llm.text_arrays import blocks


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches of ``pattern`` (leftmost, not overlapping) whose ``group``
    has at least ``min_length`` characters.  ``ignore_case`` folds A-Z only."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    ignore_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6, group=2, ignore_case=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]+", min_length=24),
)

# Formats that carry their own marker: private key blocks, signed web tokens, and the
# prefixed tokens of code hosts and chat services.
MARKED_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("host_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
)

# A trigram query is True (no condition), a trigram, or ("and" | "or", queries).
Query = bool | str | tuple

_MAX_STRINGS = 64


def trigram_query(rule: SecretRule) -> Query:
    """The condition on lower-cased trigrams that every text with a match fulfils."""
    flags = re.ASCII | (re.IGNORECASE if rule.ignore_case else 0)
    strings, query = _required(list(regex_parser.parse(rule.pattern, flags)))
    return _both(query, _any_of(strings))


def _required(items: list) -> tuple[set[str] | None, Query]:
    """For a sequence: all strings it can match, if they are few (else None), and what any
    match needs besides."""
    run: set[str] = {""}
    query: Query = True
    exact = True
    for kind, value in items:
        strings, needs = _one(kind, value)
        query = _both(query, needs)
        if strings is not None and len(run) * len(strings) <= _MAX_STRINGS:
            run = {a + b for a, b in product(run, strings)}
        else:
            query, exact = _both(query, _any_of(run)), False
            run = strings if strings is not None and len(strings) <= _MAX_STRINGS else {""}
    return (run, query) if exact else (None, _both(query, _any_of(run)))


def _one(kind, value) -> tuple[set[str] | None, Query]:
    if kind is op.LITERAL:
        return {chr(value).lower()}, True
    if kind is op.SUBPATTERN:
        return _required(list(value[3]))
    if kind is op.BRANCH:
        parts = [_required(list(branch)) for branch in value[1]]
        if all(strings is not None and query is True for strings, query in parts):
            return set().union(*(strings for strings, _ in parts)), True
        return None, _either([_both(query, _any_of(strings)) for strings, query in parts])
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT):
        low, high, inner = value
        strings, query = _required(list(inner))
        if (low, high) == (0, 1) and strings is not None and query is True:
            return strings | {""}, True
        return None, _both(query, _any_of(strings)) if low else True
    if kind is op.IN and all(k is op.LITERAL for k, _ in value) and len(value) <= 8:
        return {chr(v).lower() for _, v in value}, True
    if kind is op.AT:
        return {""}, True
    return None, True


def _any_of(strings: set[str] | None) -> Query:
    """One of the strings is there, so all trigrams of one of them are."""
    if strings is None or any(len(s) < 3 for s in strings):
        return True
    return _either([_all_of(s) for s in sorted(strings)])


def _all_of(s: str) -> Query:
    grams = [s[i:i + 3] for i in range(len(s) - 2) if s[i:i + 3].isascii()]
    query: Query = True
    for gram in dict.fromkeys(grams):
        query = _both(query, gram)
    return query


def _both(a: Query, b: Query) -> Query:
    return b if a is True else a if b is True else ("and", (a, b))


def _either(queries: list[Query]) -> Query:
    return True if any(q is True for q in queries) or not queries else ("or", tuple(queries))


def _grams(query: Query) -> set[str]:
    if isinstance(query, str):
        return {query}
    return set() if query is True else set().union(*map(_grams, query[1]))


def candidates(query: Query, postings: dict[str, np.ndarray], n_rows: int) -> np.ndarray:
    """The rows of a segment that a query selects, ascending."""
    if query is True:
        return np.arange(n_rows)
    if isinstance(query, str):
        return postings[query]
    found = [candidates(q, postings, n_rows) for q in query[1]]
    merge = np.intersect1d if query[0] == "and" else np.union1d
    out = found[0]
    for other in found[1:]:
        out = merge(out, other)
    return out


class TrigramIndex:
    """Postings of the trigrams that a rule set asks for."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.queries = [trigram_query(r) for r in rules]
        self.grams = sorted(set().union(*map(_grams, self.queries)))
        self._slot = np.zeros(1 << 24, np.uint8 if len(self.grams) < 256 else np.uint16)
        for i, gram in enumerate(self.grams):
            a, b, c = gram.encode()
            self._slot[a << 16 | b << 8 | c] = i + 1
        self._lower = np.arange(256, dtype=np.uint32)
        self._lower[ord("A"):ord("Z") + 1] += 32

    def postings(self, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Rows of a segment by trigram; a trigram never spans two rows."""
        out = {gram: np.zeros(0, np.int64) for gram in self.grams}
        if len(data) < 3 or not self.grams:
            return out
        low = self._lower[data]
        slots = self._slot[low[:-2] << 16 | low[1:-1] << 8 | low[2:]]
        at = np.flatnonzero(slots)
        row = np.searchsorted(offsets, at, side="right") - 1
        inside = at + 3 <= offsets[row + 1]
        found = np.unique(slots[at[inside]].astype(np.int64) * len(offsets) + row[inside])
        gram, row = np.divmod(found, len(offsets))
        for i in np.unique(gram):
            out[self.grams[i - 1]] = row[gram == i]
        return out


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + MARKED_RULES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``doc_id`` and ``secrets``, an array of
    (kind, start, end) in code points, end exclusive, by start and then by rule order.

    A null text has no secrets.  Rows are treated one by one: repeated rows repeat, an empty
    table gives an empty result, and further columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, patterns = TrigramIndex(rules), [r.compiled() for r in rules]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            texts = batch.column(1)
            found: list[list[tuple[int, int, int]]] = [[] for _ in range(batch.num_rows)]
            for first, data, offsets in blocks(texts):
                postings = index.postings(data, offsets)
                for order, (rule, pattern) in enumerate(zip(rules, patterns)):
                    for row in candidates(index.queries[order], postings, len(offsets) - 1):
                        text = texts[first + int(row)].as_py() or ""
                        found[first + int(row)] += [
                            (m.start(), order, m.end())
                            for m in pattern.finditer(text)
                            if m.end(rule.group) - m.start(rule.group) >= rule.min_length
                        ]
            spans = [[{"kind": rules[k].kind, "start": s, "end": e} for s, k, e in sorted(x)] for x in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, secrets array<struct<kind: string, start: bigint, end: bigint>>"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, the digest of their spans, and
    all spans as ``kind:start:end`` joined by commas."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    base = "'assign', 'access', 'hex'"
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.selectExpr(
        "doc_id",
        *[f"cast(size(filter(secrets, s -> s.kind = '{k}')) as bigint) AS n_{k}" for k in ("assign", "access", "hex")],
        f"sha2({joined.format(f'filter(secrets, s -> s.kind in ({base}))')}, 256) AS base_sha256",
        f"{joined.format('secrets')} AS spans",
    )
