"""Removing every long byte string that occurs earlier in the corpus.

The order of suffixes is found by prefix doubling, as for a suffix array, but only as far as
the question asks: positions are ranked by a short prefix, positions with a rank of their own
leave, and the others are ranked again by longer prefixes until ``length`` bytes are equal.

Two things keep the sorted pairs few.  A rank is a 64-bit fingerprint of the prefix, so
longer ranks need no look-up of other positions.  And neighbouring positions travel together:
all windows of ``length`` bytes that have the same smallest 32-byte gram form one run, which
equal windows elsewhere share.  A run is ranked by what its windows have in common; runs that
are still tied are cut into runs of 16 windows and then into single ones, whose common part
grows from 32 to at least 85 and to 100 bytes.

A passage that very many documents share gives all its runs one rank.  Such ranks are known
from a sample of the documents; their runs are compared in parts first, and then only the
earliest of each part with each other.  The sample changes how work is dealt, never a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankfeat.llm.storage import read_table, saved
from rankfeat.llm.text_arrays import RangeHasher, blocks

LENGTH = 100
GRAM = 32
RUN = 16

SAMPLED = 16  # one document in so many tells which ranks are common
COMMON_RUNS = 64  # in the sample
MAX_COMMON_RANKS = 50_000

_DOCUMENT = ["doc_id", "text_hash"]
# rank: fingerprint of the windows' common part; whole: of all their bytes.
_RUNS = "doc_id bigint, text_hash bigint, start bigint, windows int, anchor bigint, rank bigint, whole bigint"


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one smallest gram: row, first window, number of windows, gram."""
    starts = len(data) - length + 1
    if starts < 1:
        return (np.zeros(0, np.int64),) * 4
    bits = np.uint64(len(data).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    best = RangeHasher(data).windows(GRAM) & ~low | np.arange(len(data) - GRAM + 1, dtype=np.uint64)
    grams, size = length - GRAM + 1, 1
    while 2 * size <= grams:
        best, size = np.minimum(best[:-size], best[size:]), 2 * size
    if size < grams:
        best = np.minimum(best[:size - grams], best[grams - size:])
    anchor = (best & low).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:starts]
    at = np.flatnonzero(np.arange(starts) + length <= offsets[row + 1])
    if not len(at):
        return (np.zeros(0, np.int64),) * 4
    new = np.append(True, (np.diff(anchor[at]) != 0) | (np.diff(row[at]) != 0))
    first = np.flatnonzero(new)
    return row[at[first]], at[first], np.diff(np.append(first, len(at))), anchor[at[first]]


def window_runs(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """All windows of ``docs`` (doc_id, text_hash, text) as runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in blocks(batch.column(2)):
                row, start, windows, anchor = _runs(data, offsets, length)
                hasher = RangeHasher(data)
                columns = [start - offsets[row], windows.astype(np.int32), anchor - offsets[row]]
                ranks = [hasher(anchor, anchor + GRAM).view(np.int64), hasher(start, start + windows - 1 + length).view(np.int64)]
                ids = [batch.column(i).take(pa.array(first + row)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, columns + ranks)], names=[c.split()[0] for c in _RUNS.split(", ")])

    return docs.mapInArrow(run, _RUNS)


def _sampled(rows: DataFrame) -> DataFrame:
    return rows.filter(F.pmod(F.xxhash64(*_DOCUMENT), F.lit(SAMPLED)) == 0)


def _common_ranks(sample: DataFrame) -> DataFrame:
    """(common, parts): the ranks of very many runs, and about the square root of their number.

    Each holds at least one in ``MAX_COMMON_RANKS`` of the sampled runs, which bounds the table.
    """
    counts = saved(sample.groupBy("rank").count(), "rank_counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.filter(F.col("count") >= max(COMMON_RUNS, total / MAX_COMMON_RANKS)).select(
        F.col("rank").alias("common"), F.ceil(F.sqrt(F.col("count") * SAMPLED)).alias("parts")
    )


def _tied(runs: DataFrame, sample: DataFrame) -> DataFrame:
    """Runs that aren't unique: ``repeats`` marks those equal to an earlier one; the others
    share their rank with different runs and need longer prefixes.

    ``sample`` holds the runs of the sampled documents.  The earliest run of a common rank always
    counts as in need of a longer prefix, which finds nothing if it has none to share it with.
    """
    own = F.struct(*_DOCUMENT, "start")
    rank = Window.partitionBy("rank", "part").orderBy("whole").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    part = F.pmod(F.xxhash64(*_DOCUMENT, "start"), F.col("parts"))
    found = saved(
        runs.join(F.broadcast(_common_ranks(sample)), F.col("rank") == F.col("common"), "left")
        .withColumn("part", F.coalesce(part, F.lit(-1))).drop("common", "parts")
        .withColumn("open", (F.col("part") >= 0) | (F.min("whole").over(rank) != F.max("whole").over(rank)))
        .withColumn("repeats", own != F.min(own).over(Window.partitionBy("rank", "part", "whole")))
        .filter("open or repeats").drop("open"),
        "tied_runs",
    )
    earliest = found.filter("part >= 0 and not repeats")
    return found.filter("part < 0 or repeats").unionByName(
        earliest.withColumn("repeats", own != F.min(own).over(Window.partitionBy("rank", "whole")))
    )


def _with_texts(docs: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return docs.join(lists.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"}), same, how).drop("_id", "_hash")


def _split_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of up to RUN windows from the open ones of each text, with every window's own rank.

    Cuts lie at multiples of RUN counted from the gram, so equal windows fall in equal runs.
    """
    names = ["doc_id", "text_hash", "start", "windows", "rank", "whole", "ranks"]
    for batch in batches:
        for i in range(len(batch)):
            data = np.frombuffer((batch.column(2)[i].as_py() or "").encode(), np.uint8)
            hasher = RangeHasher(data)
            open_runs = batch.column(3)[i].values
            start, windows, anchor = (open_runs.field(k).to_numpy() for k in range(3))
            at = np.repeat(start - np.append(0, np.cumsum(windows)[:-1]), windows) + np.arange(windows.sum())
            gram = np.repeat(anchor, windows)
            part = (gram - at) // RUN
            first = np.flatnonzero(np.append(True, (np.diff(part) != 0) | (np.diff(gram) != 0)))
            ends = np.append(first[1:], len(at))
            latest, earliest = gram[first] - part[first] * RUN, gram[first] - part[first] * RUN - RUN + 1
            # The part's own bytes are always inside its windows, even where it has only some.
            common = hasher(latest, np.maximum(earliest + length, latest)) ^ part[first].astype(np.uint64)
            whole = hasher(at[first], at[ends - 1] + length)
            ranks = pa.ListArray.from_arrays(pa.array(np.append(first, len(at)).astype(np.int32)), pa.array(hasher(at, at + length).view(np.int64)))
            ids = [pa.array([batch.column(k)[i].as_py()] * len(first), pa.int64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [*ids, pa.array(at[first]), pa.array((ends - first).astype(np.int32)), pa.array(common.view(np.int64)), pa.array(whole.view(np.int64)), ranks],
                names=names,
            )


def repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, text_hash, start, windows): runs of windows of ``length`` bytes that also
    start earlier, in a smaller document or before in the same one."""
    out = ["doc_id", "text_hash", "start", "windows"]
    tied = _tied(window_runs(docs, length), window_runs(_sampled(docs), length))
    lists = tied.filter("not repeats").groupBy(*_DOCUMENT).agg(F.sort_array(F.collect_set(F.struct("start", "windows", "anchor"))).alias("runs"))

    def parts(docs: DataFrame, lists: DataFrame) -> DataFrame:
        return _with_texts(docs, lists, "inner").select("doc_id", "text_hash", "text", "runs").mapInArrow(
            lambda batches: _split_runs(batches, length),
            "doc_id bigint, text_hash bigint, start bigint, windows int, rank bigint, whole bigint, ranks array<bigint>",
        )

    tied_parts = _tied(parts(docs, lists), parts(_sampled(docs), _sampled(lists)))
    single = tied_parts.filter("not repeats").select(*_DOCUMENT, "start", F.posexplode("ranks").alias("pos", "rank")).select(
        *_DOCUMENT, (F.col("start") + F.col("pos")).alias("start"), F.lit(1).alias("windows"), "rank", F.col("rank").alias("whole")
    )
    found = [t.filter("repeats").select(*out) for t in (tied, tied_parts, _tied(single, _sampled(single)))]
    return found[0].unionByName(found[1]).unionByName(found[2])


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed stretches) and ``kept``, the bytes that no earlier string of ``length`` covers.

    Strings are judged on the input and never span documents.  A null text counts as empty, a
    null doc_id as the smallest; rows equal in doc_id and text are one document.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    lists = repeated_windows(texts, length).groupBy(*_DOCUMENT).agg(F.collect_list(F.struct("start", "windows")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if runs.is_valid:
                    start, windows = (runs.values.field(k).to_numpy() for k in range(2))
                    np.add.at(change, start, 1)
                    np.add.at(change, start + windows - 1 + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(len(gone) and gone[0])
                rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            kinds = [pa.int64()] * 3 + [pa.binary()]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return _with_texts(texts, lists, "left").select("doc_id", "text", "runs").mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and the digest of what is left."""
    found = without_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
