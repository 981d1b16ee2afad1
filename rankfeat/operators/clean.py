"""Cleaning and scaling: outlier masks, imputation and whole-table scaling.

Every operator keeps all rows.  Whole-table statistics are computed as one aggregate row
and broadcast (:mod:`rankfeat.operators.stats`); per-group statistics are aggregated with
map-side combining and joined back, so a hot group never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rankfeat.functions.binning import bin_index
from rankfeat.operators.stats import attach, join_group_stats, median, medians


def _dbl(c: str) -> Column:
    return F.col(c).cast("double")


def _replace_first(df: DataFrame, replaced: dict[str, Column]) -> DataFrame:
    """Replace columns in place; replaced columns lead, the others keep their order."""
    rest = [c for c in df.columns if c not in replaced]
    return df.select(*[v.alias(k) for k, v in replaced.items()], *rest)


def threshold_outliers(df: DataFrame, col: str, limit: float = 100.0, drop: bool = False,
                       flag_col: str = "is_outlier") -> DataFrame:
    """Flag values above a fixed limit; with ``drop`` keep only rows not flagged true."""
    out = df.withColumn(flag_col, _dbl(col) > F.lit(float(limit)))
    if drop:
        out = out.where(~F.coalesce(F.col(flag_col), F.lit(False)))
    return out


def mad_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row holding the exact median ``<c>__m`` and MAD ``<c>__mad`` of each column.

    Two aggregate passes: medians first, then the median absolute deviation around them.
    """
    middle = medians(df, {f"{c}__m": _dbl(c) for c in cols})
    with_m = attach(df.select(*cols), middle)
    return attach(middle, medians(with_m, {f"{c}__mad": F.abs(_dbl(c) - F.col(f"{c}__m")) for c in cols}))


def _mad_keep(x: Column, m: Column, mad: Column, z: float) -> Column:
    return F.when(F.abs(x - m) <= F.lit(float(z)) * mad, x)


def mad_filter(df: DataFrame, col: str, z_thresh: float = 3.5,
               output_suffix: str = "_mad_filtered") -> DataFrame:
    """Add ``<col><suffix>``: the value where ``|x - median| <= z * MAD``, else null.

    No 0.6745 factor; with MAD 0 every value other than the median becomes null.
    """
    stats = mad_stats(df, [col])
    out = attach(df, stats).withColumn(
        f"{col}{output_suffix}", _mad_keep(_dbl(col), F.col(f"{col}__m"), F.col(f"{col}__mad"), z_thresh)
    )
    return out.drop(f"{col}__m", f"{col}__mad")


def mad_filter_multi(df: DataFrame, cols: Sequence[str], threshold: float = 3.0) -> DataFrame:
    """The MAD mask on several columns at once, replacing them in place as double.

    The statistics of all columns share the same two aggregate passes.
    """
    stats = mad_stats(df, cols)
    joined = attach(df, stats)
    replaced = {c: _mad_keep(_dbl(c), F.col(f"{c}__m"), F.col(f"{c}__mad"), threshold) for c in cols}
    out = _replace_first(joined, replaced)
    return out.drop(*[f"{c}__m" for c in cols], *[f"{c}__mad" for c in cols])


def approx_mad_filter(df: DataFrame, col: str, z_thresh: float = 3.5, accuracy: int = 10000,
                      output_suffix: str = "_mad_filtered", median_col: str = "price_median",
                      mad_col: str = "price_mad") -> DataFrame:
    """The MAD mask with approximate median and MAD (rank error at most ``n / accuracy``).

    Approximate percentiles keep a bounded sketch per partition, so memory does not grow
    with the number of distinct values.  The two statistics are returned on every row.
    """
    x = _dbl(col)
    m = df.agg(F.percentile_approx(x, 0.5, accuracy).alias(median_col))
    mad = attach(df.select(col), m).agg(
        F.first(median_col).alias(median_col),
        F.percentile_approx(F.abs(x - F.col(median_col)), 0.5, accuracy).alias(mad_col),
    )
    return attach(df, mad).withColumn(
        f"{col}{output_suffix}", _mad_keep(x, F.col(median_col), F.col(mad_col), z_thresh)
    )


def modified_zscore_filter(df: DataFrame, col: str, threshold: float = 3.5,
                           observation: Observation | None = None) -> DataFrame:
    """Mask values whose modified z-score ``0.6745 * (x - med) / median(|x|)`` exceeds the
    threshold, and flag them in ``<col>_is_outlier``.

    The test is multiplied out (``0.6745 * |x - med| > threshold * d``) so a zero divisor
    still flags every value other than the median.  When an ``Observation`` is given, the
    outlier count is reported through it as ``outlier_count`` when the result is computed.
    """
    x = _dbl(col)
    stats = medians(df, {"__med": x, "__d": F.abs(x)})
    flag = F.lit(0.6745) * F.abs(x - F.col("__med")) > F.lit(float(threshold)) * F.col("__d")
    out = (
        attach(df, stats)
        .withColumn(f"{col}_is_outlier", flag)
        .withColumn(f"{col}_mad_filtered", F.when(~F.col(f"{col}_is_outlier"), x))
        .drop("__med", "__d")
    )
    if observation is not None:
        out = out.observe(observation, F.count_if(F.col(f"{col}_is_outlier")).alias("outlier_count"))
    return out


def count_outliers(flagged: DataFrame, flag_col: str) -> DataFrame:
    """One row with the number of rows flagged true."""
    return flagged.agg(F.count_if(F.col(flag_col)).alias("outlier_count"))


def impute_group_mean(df: DataFrame, group_cols: Sequence[str], col: str,
                      output_suffix: str = "_mean_imputed") -> DataFrame:
    """Add ``<col><suffix>``: nulls take the mean of their group (a null key is a group)."""
    stats = df.groupBy(*group_cols).agg(F.avg(_dbl(col)).alias("__g"))
    out = _join_where_null(df, stats, list(group_cols), [col])
    return out.withColumn(f"{col}{output_suffix}", F.coalesce(_dbl(col), F.col("__g"))).drop("__g")


def _join_where_null(df: DataFrame, stats: DataFrame, keys: list[str], cols: Sequence[str]) -> DataFrame:
    """``df`` with its group's statistics on the rows that have a null in ``cols``.  The others need
    none, so they aren't shuffled."""
    complete = reduce(and_, [F.col(c).isNotNull() for c in cols])
    return join_group_stats(df.where(~complete), stats, keys).unionByName(df.where(complete), allowMissingColumns=True)


def impute_group_median(df: DataFrame, group_cols: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Replace nulls of each column, in place as double, by the group's exact median."""
    stats = df.groupBy(*group_cols).agg(*[median(_dbl(c)).alias(f"__g_{c}") for c in cols])
    joined = _join_where_null(df, stats, list(group_cols), cols)
    out = _replace_first(joined, {c: F.coalesce(_dbl(c), F.col(f"__g_{c}")) for c in cols})
    return out.drop(*[f"__g_{c}" for c in cols])


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace nulls, in place as double, by the column's mean over the table."""
    stats = df.agg(*[F.avg(_dbl(c)).alias(f"__g_{c}") for c in cols])
    out = _replace_first(attach(df, stats), {c: F.coalesce(_dbl(c), F.col(f"__g_{c}")) for c in cols})
    return out.drop(*[f"__g_{c}" for c in cols])


def impute_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace nulls, in place as double, by the column's exact median over the table."""
    stats = medians(df, {f"__g_{c}": _dbl(c) for c in cols})
    out = _replace_first(attach(df, stats), {c: F.coalesce(_dbl(c), F.col(f"__g_{c}")) for c in cols})
    return out.drop(*[f"__g_{c}" for c in cols])


def zscore(df: DataFrame, col: str) -> DataFrame:
    """``<col>_zscore = (x - mean) / sample deviation``; null when the deviation is 0 or undefined."""
    stats = df.agg(F.avg(_dbl(col)).alias("__mean"), F.stddev_samp(_dbl(col)).alias("__sd"))
    out = attach(df, stats).withColumn(
        f"{col}_zscore", F.try_divide(_dbl(col) - F.col("__mean"), F.col("__sd"))
    )
    return out.drop("__mean", "__sd")


def minmax(df: DataFrame, col: str) -> DataFrame:
    """``<col>_norm = (x - min) / (max - min)``; null when max equals min."""
    stats = df.agg(F.min(_dbl(col)).alias("__lo"), F.max(_dbl(col)).alias("__hi"))
    out = attach(df, stats).withColumn(
        f"{col}_norm", F.try_divide(_dbl(col) - F.col("__lo"), F.col("__hi") - F.col("__lo"))
    )
    return out.drop("__lo", "__hi")


LOCATION_SCORE_COLUMNS = (
    "location_score_primary_norm", "location_score_secondary_norm",
    "location_score_primary_zscore", "location_score_secondary_zscore",
    "location_score_mean_norm", "location_score_mean_std", "location_score_diff",
)


def location_score_stats(df: DataFrame, primary: str, secondary: str) -> DataFrame:
    """The eight whole-table statistics the location features need, as one row."""
    aggs = []
    for tag, c in (("a", primary), ("b", secondary)):
        x = _dbl(c)
        aggs += [F.min(x).alias(f"__{tag}_lo"), F.max(x).alias(f"__{tag}_hi"),
                 F.avg(x).alias(f"__{tag}_mean"), F.stddev_samp(x).alias(f"__{tag}_sd")]
    return df.agg(*aggs)


def location_score_columns(primary: str, secondary: str) -> dict[str, Column]:
    """Expressions over a frame carrying :func:`location_score_stats`."""
    a, b = _dbl(primary), _dbl(secondary)
    a_norm = F.try_divide(a - F.col("__a_lo"), F.col("__a_hi") - F.col("__a_lo"))
    b_norm = F.try_divide(b - F.col("__b_lo"), F.col("__b_hi") - F.col("__b_lo"))
    a_z = F.try_divide(a - F.col("__a_mean"), F.col("__a_sd"))
    b_z = F.try_divide(b - F.col("__b_mean"), F.col("__b_sd"))
    both = a.isNotNull() & b.isNotNull()
    return {
        "location_score_primary_norm": a_norm,
        "location_score_secondary_norm": b_norm,
        "location_score_primary_zscore": a_z,
        "location_score_secondary_zscore": b_z,
        "location_score_mean_norm": F.when(both, (a_norm + b_norm) / 2.0),
        "location_score_mean_std": F.when(both, (a_z + b_z) / 2.0),
        "location_score_diff": a - b,
    }


LOCATION_STAT_COLUMNS = [f"__{t}_{s}" for t in ("a", "b") for s in ("lo", "hi", "mean", "sd")]


def location_scores(df: DataFrame, primary: str, secondary: str) -> DataFrame:
    """Scaled and standardized location scores, their means and their difference."""
    out = attach(df, location_score_stats(df, primary, secondary))
    return out.withColumns(location_score_columns(primary, secondary)).drop(*LOCATION_STAT_COLUMNS)


def feature_variants(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """``log_<col>`` (ln(1 + x)), ``sqrt_<col>`` and ``<col>_bin`` (equal-width bin index)."""
    x = _dbl(col)
    stats = df.agg(F.min(x).alias("__lo"), F.max(x).alias("__hi"))
    out = attach(df, stats).withColumns(
        {
            f"log_{col}": F.log1p(x),
            f"sqrt_{col}": F.sqrt(x),
            f"{col}_bin": bin_index(x, F.col("__lo"), F.col("__hi"), F.lit(bins)),
        }
    )
    return out.drop("__lo", "__hi")
