"""Removing repeated passages of lines across documents.

Every three consecutive lines form a window, and so do all lines of a shorter text.  The lines
that later occurrences of a window cover are removed; the first one is that with the smallest
document id, then position.  Overlapping windows merge, so a repeated passage of any length goes
as a whole, and so does a copy of a short text, while single common lines within longer texts
stay.  Where a window overlaps its own repetition, as in a run of equal lines, only the lines
before the repetition stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankfeat.llm.columns import free_names, map_batches, quoted
from rankfeat.llm.storage import read_table, saved

WINDOW_LINES = 3


def line_windows(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """One row per window of lines that aren't all blank: ``hash`` and ``at``, its place
    (doc_id, text hash, first line).  A text with fewer lines is one window."""
    hashes = ", ".join(f"get(lines, i + {k})" for k in range(window))
    blank = " and ".join(f"coalesce(trim(get(lines, i + {k})), '') = ''" for k in range(window))
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.split("text", "\n").alias("lines"))
        .filter("lines is not null")
        .select("doc_id", "text_hash", F.posexplode(F.expr(f"transform(sequence(0, greatest(size(lines) - {window}, 0)), i -> if({blank}, null, xxhash64({hashes})))")))
        .filter("col is not null")
        .select(F.col("col").alias("hash"), F.struct("doc_id", "text_hash", "pos").alias("at"))
    )


def without_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``n_lines`` and
    ``n_removed_lines`` (columns of these names are replaced; others may have any name).

    Texts are compared as they are.  A null text stays null and has no lines.  Rows equal in
    doc_id and text are one document: they are treated alike, not as copies of each other.
    A null doc_id counts as the smallest.  A text can lose all its lines and is then empty.
    """
    kept = [c for c in docs.columns if c.lower() not in ("n_lines", "n_removed_lines")]
    cut_id, cut_hash, starts = free_names(kept, "cut_id", "cut_hash", "starts")
    windows = saved(line_windows(docs.select("doc_id", "text"), window), "line_windows")
    firsts = windows.groupBy("hash").agg(F.min("at").alias("first"), F.max("at").alias("last")).filter("first != last").drop("last")
    later = (
        windows.join(firsts, "hash").filter("at != first")
        .groupBy(F.col("at.doc_id").alias(cut_id), F.col("at.text_hash").alias(cut_hash))
        .agg(F.collect_list("at.pos").alias(starts))
    )
    same = F.col("doc_id").eqNullSafe(F.col(cut_id)) & (F.xxhash64("text") == F.col(cut_hash))
    rows = docs.select(*map(quoted, kept))
    schema = T.StructType([*rows.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_removed_lines", T.LongType())])
    joined = rows.join(later, same, "left").select(*map(quoted, kept), starts)
    return map_batches(joined, _cutter(kept.index("text"), window), schema)


def _cutter(text_column: int, window: int):
    def cut(text: str | None, starts: list[int] | None) -> tuple[str | None, int, int]:
        if text is None:
            return None, 0, 0
        if not starts:
            return text, text.count("\n") + 1, 0
        lines = text.split("\n")
        keep = np.ones(len(lines), bool)
        for k in range(min(window, len(lines))):
            keep[np.asarray(starts) + k] = False
        return "\n".join(lines[i] for i in np.flatnonzero(keep)), len(lines), int(len(lines) - keep.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            *columns, starts = batch.columns
            texts, n_lines, n_removed = zip(*(cut(t.as_py(), s.as_py()) for t, s in zip(columns[text_column], starts)))
            columns[text_column] = pa.array(texts, columns[text_column].type)
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(n_lines, pa.int64()), pa.array(n_removed, pa.int64())],
                names=[*batch.schema.names[:-1], "n_lines", "n_removed_lines"],
            )

    return run


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of three or more lines that occur earlier; a later copy
    of a shorter text is left empty."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "n_lines", "n_removed_lines", "text")
