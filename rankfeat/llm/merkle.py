"""Document fingerprints as Merkle trees.

A text is a tree: sections of paragraphs (lines), paragraphs of short runs of words.  Every
node's digest is made from its children's, up to the root.  Equal roots mean equal texts;
where roots differ, only branches with different digests need to be followed to find the
edits.  Sections end at blank lines and at paragraphs chosen by their own digest, and runs
end at words chosen the same way, so an insertion changes only the nodes around it.

A fingerprint is written as ``root:section/paragraph.runs,paragraph.runs;section/...`` in
hexadecimal digits: 32 for the root, 8 for a section or paragraph, 6 for each run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rankfeat.llm.text_arrays import RangeHasher, blocks, folded, word_starts

RUN_WORDS = 4
SECTION_PARAGRAPHS = 8
_RUN_DIGITS = 6


def block_fingerprints(data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Fingerprints of a block of texts, the digests of all runs, and each text's first run."""
    if not len(data):
        return [_root(b"") + ":"] * (len(offsets) - 1), np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    hasher = RangeHasher(data)
    newline = data == ord("\n")
    starts = word_starts(data, offsets)
    following = np.append(starts[1:], len(data))
    cut_after = hasher(starts, following) % np.uint64(RUN_WORDS) == 0
    paragraph_at = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(newline[:-1]) + 1]))
    run_at = np.union1d(paragraph_at, following[cut_after & (following < len(data))])
    runs = hasher(run_at, np.append(run_at[1:], len(data)))

    first_run = np.append(np.searchsorted(run_at, paragraph_at), len(run_at))
    paragraphs = folded(runs, first_run)
    ends = np.append(paragraph_at[1:], len(data))
    blank = np.searchsorted(starts, paragraph_at) == np.searchsorted(starts, ends)
    closes = blank | (paragraphs % np.uint64(SECTION_PARAGRAPHS) == 0)
    text_first = np.searchsorted(paragraph_at, offsets)
    section_first = np.union1d(text_first[:-1][np.diff(text_first) > 0], np.flatnonzero(closes[:-1]) + 1)
    sections = folded(paragraphs, np.append(section_first, len(paragraphs)))

    run_hex = _hex(runs, _RUN_DIGITS)
    paragraph_hex, section_hex = _hex(paragraphs, 8), _hex(sections, 8)
    text_run = np.searchsorted(run_at, offsets)
    text_section = np.searchsorted(section_first, text_first)
    # A paragraph is led by the sign that separates it from what stands before it.
    opens = np.zeros(len(paragraphs), bool)
    opens[section_first] = True
    section_of = np.cumsum(opens) - 1
    pieces = [
        (f";{section_hex[8 * s:8 * s + 8]}/" if o else ",") + f"{paragraph_hex[8 * i:8 * i + 8]}.{run_hex[_RUN_DIGITS * a:_RUN_DIGITS * b]}"
        for i, (o, s, a, b) in enumerate(zip(opens.tolist(), section_of.tolist(), first_run[:-1].tolist(), first_run[1:].tolist()))
    ]
    out = [
        f"{_root(sections[s:t].tobytes() + data[b:e].tobytes())}:{''.join(pieces[p:q])[1:]}"
        for s, t, p, q, b, e in zip(text_section[:-1], text_section[1:], text_first[:-1], text_first[1:], offsets[:-1], offsets[1:])
    ]
    return out, runs >> np.uint64(64 - 4 * _RUN_DIGITS), text_run


def _root(children: bytes) -> str:
    return hashlib.blake2b(children, digest_size=16).hexdigest()


def _hex(digests: np.ndarray, digits: int) -> str:
    """The leading hexadecimal digits of all digests, one after the other."""
    return digests.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :digits // 2].tobytes().hex()


def runs_of(fingerprint: str) -> np.ndarray:
    """The run digests that a fingerprint lists."""
    parts = [p.rpartition(".")[2] for s in fingerprint.partition(":")[2].split(";") for p in s.split(",")]
    joined = "".join(parts)
    return np.array([int(joined[i:i + _RUN_DIGITS], 16) for i in range(0, len(joined), _RUN_DIGITS)], np.uint64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of the longer text's runs that both texts have, counting repeats; two
    empty texts are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    at = np.minimum(np.searchsorted(y, x), len(y) - 1)
    return float(np.minimum(n, m[at])[y[at] == x].sum() / max(len(a), len(b)))


def changed_paragraphs(before: str, after: str) -> list[int]:
    """Numbers of the paragraphs of ``after`` that ``before`` doesn't have, found by
    following only branches with new digests."""
    def tree(fingerprint: str) -> list[tuple[str, list[str]]]:
        sections = fingerprint.partition(":")[2].split(";")
        return [(s.partition("/")[0], s.partition("/")[2].split(",")) for s in sections if s]

    if before[:32] == after[:32]:
        return []
    old = tree(before)
    known_sections = {digest for digest, _ in old}
    known = {p for _, paragraphs in old for p in paragraphs}
    out, n = [], 0
    for digest, paragraphs in tree(after):
        if digest not in known_sections:
            out += [n + i for i, p in enumerate(paragraphs) if p not in known]
        n += len(paragraphs)
    return out


def fingerprint_versions(rows: DataFrame, versions: Mapping[str, str], base: str = "text") -> DataFrame:
    """Fingerprints of ``rows``' texts and their likeness to other versions in the same row.

    ``versions`` maps a name to a text column.  The result has the other columns of ``rows``
    first, then ``fingerprint`` (of ``base``) and, per version, ``<name>_fingerprint`` and
    ``near_<name>``.  Columns of these names are replaced; null texts count as empty;
    repeated rows repeat.
    """
    texts = [base, *versions.values()]
    made = ["fingerprint", *(f"{n}_fingerprint" for n in versions), *(f"near_{n}" for n in versions)]
    kept = [c for c in rows.columns if c not in texts and c not in made]
    schema = rows.select(*kept).schema
    for name in made:
        schema = schema.add(name, T.DoubleType() if name.startswith("near_") else T.StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                found = [_fingerprinted(part.column(len(kept) + i)) for i in range(len(texts))]
                near = [[likeness(a, b) for a, b in zip(found[0][1], other)] for _, other in found[1:]]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(kept)], *(pa.array(f, pa.string()) for f, _ in found), *(pa.array(n, pa.float64()) for n in near)],
                    names=schema.names,
                )

    return rows.select(*kept, *texts).mapInArrow(run, schema)


def _fingerprinted(texts: pa.Array) -> tuple[list[str], list[np.ndarray]]:
    prints: list[str] = []
    runs: list[np.ndarray] = []
    for _, data, offsets in blocks(texts):
        found, digests, first = block_fingerprints(data, offsets)
        prints += found
        runs += [digests[a:b] for a, b in zip(first[:-1], first[1:])]
    return prints, runs


def fingerprints(docs: DataFrame) -> DataFrame:
    """``docs`` with its text replaced by its ``fingerprint``."""
    return fingerprint_versions(docs, {})
