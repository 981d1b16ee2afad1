"""Seeded, partition-independent sampling without replacement.

Rows are ordered by a seeded hash of their own content, so the choice depends only on the
seed and the data, never on how the data is split.  Identical rows hash alike and are
interchangeable, so ties among them do not change the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_hash(df: DataFrame, seed: int, cols: Sequence[str] | None = None):
    cols = list(cols) if cols is not None else df.columns
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def sample_rows(df: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """``min(n, rows)`` rows without replacement.

    The hashes' leading 16 bits are counted first, which gives a cut-off that ``n`` rows lie
    below; only rows below it are sorted and merged.
    """
    hashed = df.withColumn("__h", row_hash(df, seed))
    lead = F.shiftright("__h", 48)
    running = F.sum("count").over(Window.orderBy("lead"))  # at most 65,536 rows
    cut = hashed.groupBy(lead.alias("lead")).count().withColumn("upto", running).where(
        F.col("upto") >= n).agg(F.min("lead")).first()[0]
    return (
        (hashed if cut is None else hashed.where(lead <= cut))
        .orderBy(F.col("__h"), *[F.col(c).asc_nulls_first() for c in df.columns])
        .limit(n)
        .drop("__h")
    )


def sample_per_group(long: DataFrame, group: str, n: int, order_cols: Sequence[str]) -> DataFrame:
    """Up to ``n`` rows per group, the first by ``order_cols``.

    ``row_number() <= n`` over a group is planned with a partial group limit before the
    exchange, so each task ships at most ``n`` rows per group, however large the group.
    """
    w = Window.partitionBy(group).orderBy(*order_cols)
    return long.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")


def _threshold(keep_fraction: float) -> int:
    """The signed 64-bit hash below which a row is kept with probability ``keep_fraction``."""
    span = 2 ** 64
    return int(-(2 ** 63) + min(span - 1, math.ceil(keep_fraction * span)))


def sample_per_feature(labelled: DataFrame, cols: Sequence[str], n: int = 100, seed: int = 42,
                       key_cols: Sequence[str] | None = None) -> DataFrame:
    """For every column, ``min(n, non-null count)`` seeded ``(value, target_label)`` rows:
    the non-null rows with the smallest seeded hash of their key columns (ties by value and
    label).

    A row is kept for a column only when its hash falls below that column's threshold, so
    the map stage drops almost every row before anything is built or shuffled.  The
    threshold is set from the column's non-null count so that at least ``n`` rows survive
    except with negligible probability (ten standard deviations); a column that still
    falls short is drawn again without a threshold.  The result equals ranking every row.
    """
    keys = list(key_cols) if key_cols is not None else [c for c in labelled.columns if c != "target_label"]
    counts = labelled.agg(*[F.count(c).alias(c) for c in cols]).first().asDict()
    fractions = {c: (n + 10 * math.sqrt(n) + 50) / counts[c] if counts[c] else 1.0 for c in cols}
    limits = {c: _threshold(f) if f < 1 else None for c, f in fractions.items()}
    picked = _draw(labelled, cols, limits, n, seed, keys)
    got = {r["feature"]: r["count"] for r in picked.groupBy("feature").count().collect()}
    short = [c for c in cols if counts[c] and got.get(c, 0) < min(n, counts[c])]
    if short:
        retry = _draw(labelled, short, {c: None for c in short}, n, seed, keys)
        picked = picked.where(~F.col("feature").isin(short)).unionByName(retry)
    return picked


def _draw(labelled: DataFrame, cols: Sequence[str], limits: dict, n: int, seed: int, keys: Sequence[str]) -> DataFrame:
    h = F.col("__h")
    base = labelled.select("target_label", row_hash(labelled, seed, keys).alias("__h"), *cols)
    finite = [v for v in limits.values() if v is not None]
    unlimited = [c for c, v in limits.items() if v is None]
    prefilter = [h < F.lit(max(finite))] if finite else []
    prefilter += [F.col(c).isNotNull() for c in unlimited]
    if prefilter:
        base = base.where(reduce(or_, prefilter))
    entries = []
    for c in cols:
        keep = F.col(c).isNotNull() if limits[c] is None else F.col(c).isNotNull() & (h < F.lit(limits[c]))
        entries.append(F.when(keep, F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"),
                                             F.col("target_label").alias("target_label"), h.alias("h"))))
    survivors = base.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e")).select("e.*")
    picked = sample_per_group(survivors, "feature", n, [F.col("h"), F.col("value"), F.col("target_label")])
    return picked.select("feature", "value", "target_label")
