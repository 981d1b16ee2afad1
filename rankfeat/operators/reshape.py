"""Stacking, pivoting and unpivoting for before/after and variant comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORIGINAL = "Original (with outliers)"
CLEANED = "Cleaned (without outliers)"

# Affixes that mark a transformed variant of a base column.
VARIANT_PREFIXES: tuple[str, ...] = ("log_", "sqrt_", "zscore_", "bin_")
VARIANT_SUFFIXES: tuple[str, ...] = ("_norm", "_mad_filtered", "_bin", "_zscore")


def stack_before_after(df: DataFrame, col: str, limit: float = 100.0) -> DataFrame:
    """Non-null values tagged as original, followed by the values below ``limit`` tagged as
    cleaned, in one long table (UNION ALL)."""
    x = F.col(col).cast("double")
    original = df.where(x.isNotNull()).select(x.alias("value"), F.lit(ORIGINAL).alias("dataset_type"))
    cleaned = df.where(x < F.lit(float(limit))).select(x.alias("value"), F.lit(CLEANED).alias("dataset_type"))
    return original.unionByName(cleaned)


def pivot_before_after(stacked: DataFrame) -> DataFrame:
    """One row per distinct value with its count in each dataset (null when absent)."""
    wide = stacked.groupBy("value").pivot("dataset_type", [ORIGINAL, CLEANED]).count()
    return wide.select(
        "value", F.col(f"`{ORIGINAL}`").alias("original_count"), F.col(f"`{CLEANED}`").alias("cleaned_count")
    )


def unpivot_metrics(daily: DataFrame, id_col: str = "date", metrics: Sequence[str] = ("click_count", "book_count"),
                    keep: str | None = None) -> DataFrame:
    """Wide daily counts to long ``(date, metric, count)``; ``keep`` selects one metric."""
    long = daily.unpivot([id_col], list(metrics), "metric", "count")
    if keep is not None:
        long = long.where(F.col("metric") == keep)
    return long


def variant_base(name: str) -> str:
    """The base column of a variant name: at most one known prefix and one known suffix removed."""
    for p in VARIANT_PREFIXES:
        if name.startswith(p):
            name = name[len(p):]
            break
    for s in VARIANT_SUFFIXES:
        if name.endswith(s):
            name = name[: -len(s)]
            break
    return name


def find_variants(columns: Sequence[str], base: str) -> list[str]:
    """Columns whose base name is ``base``, in table order."""
    return [c for c in columns if variant_base(c) == base]


def group_variants(columns: Sequence[str]) -> dict[str, list[str]]:
    """Column names grouped by their base name."""
    groups: dict[str, list[str]] = {}
    for c in columns:
        groups.setdefault(variant_base(c), []).append(c)
    return groups


def unpivot_variants(df: DataFrame, base: str, label_col: str = "target_label") -> DataFrame:
    """One row per input row and variant of ``base``: ``(target_label, variant, value)``."""
    variants = find_variants([c for c in df.columns if c != label_col], base)
    casted = df.select(label_col, *[F.col(c).cast("double").alias(c) for c in variants])
    return casted.unpivot([label_col], variants, "variant", "value")

