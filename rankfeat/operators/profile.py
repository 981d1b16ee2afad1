"""Column profiling: summaries, descriptions, classification, counts and histograms.

Profiles cover many columns at once.  Rather than one pass per column, the columns are
unpivoted once into a long ``(feature, value)`` frame and aggregated by feature; partial
aggregation keeps one small state per feature in every task.  Per-feature statistics
that rows need again (medians, bin ranges) hold one row per profiled column and are
broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankfeat.functions.binning import (
    bin_center,
    bin_index,
    bin_right_edge,
    round_step,
    sturges_bins,
)
from rankfeat.functions.columns import outcome_label_columns
from rankfeat.operators.stats import attach, series_medians, values_at_ranks


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Every column of a numeric type, in table order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def integral_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.IntegralType)]


def to_long(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (), value_type: str = "double",
            feature_col: str = "feature", value_col: str = "value") -> DataFrame:
    """Unpivot ``cols`` (cast to one type) into ``(ids..., feature, value)`` rows."""
    casted = df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in cols])
    return casted.unpivot(list(ids), list(cols), feature_col, value_col)


def with_labels(df: DataFrame, click: str, booking: str) -> DataFrame:
    labels = outcome_label_columns(click, booking)
    return df.withColumn("target_label", labels["target_label"])


# --- summaries ---------------------------------------------------------------------------

def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(feature, value, n)``: rows per distinct value of every column, null included.

    This is the one pass over the rows that summaries, descriptions and classification
    share.  Partial aggregation collapses each task's rows to its distinct values before
    the shuffle, so what moves grows with distinct values, not with rows.
    """
    return to_long(df, cols).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))


def _two_medians(counts: DataFrame) -> DataFrame:
    """Exact medians per feature of the values (``__med``) and of their sizes without sign (``__d``),
    found together."""
    both = counts.select("feature", "n", F.explode(F.array(
        F.struct(F.lit(False).alias("size"), "value"), F.struct(F.lit(True).alias("size"), F.abs("value").alias("value")))).alias("v"))
    merged = both.select("feature", "v.*", "n").groupBy("feature", "size", "value").agg(F.sum("n").alias("n"))
    found = series_medians(merged, ["feature", "size"])
    return found.groupBy("feature").agg(
        F.max(F.when(~F.col("size"), F.col("median"))).alias("__med"), F.max(F.when(F.col("size"), F.col("median"))).alias("__d"))


def _moments(counts: DataFrame) -> DataFrame:
    """Per feature: row and value counts, range, mean and central moment sums (over the
    distinct values, weighted by their counts, around the exact mean)."""
    v, n = F.col("value"), F.col("n")
    basic = counts.groupBy("feature").agg(
        F.sum(n).alias("__rows"),
        F.coalesce(F.sum(F.when(v.isNotNull(), n)), F.lit(0)).alias("__nn"),
        F.coalesce(F.sum(F.when(v.isNull(), n)), F.lit(0)).alias("__nulls"),
        F.coalesce(F.sum(F.when(v == 0, n)), F.lit(0)).alias("__zeros"),
        F.count(v).alias("__distinct"),
        F.max(v.isNull().cast("int")).alias("__has_null"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.sum(n * v).alias("__s1"),
    ).withColumn("mean", F.try_divide(F.col("__s1"), F.col("__nn").cast("double")))
    d = v - F.col("mean")
    central = counts.join(F.broadcast(basic.select("feature", "mean")), "feature").groupBy("feature").agg(
        F.sum(n * d * d).alias("__c2"), F.sum(n * d * d * d).alias("__c3"), F.sum(n * d * d * d * d).alias("__c4"))
    return basic.join(central, "feature", "left")


def summary(df: DataFrame, cols: Sequence[str], moments: str = "population", digits: int | None = 3) -> DataFrame:
    """One row per column: mean, sample deviation, range, null and zero shares, outlier
    count, distinct count (a null counts as a value) and skew and kurtosis.

    ``moments="population"`` gives ``m3 / m2^1.5`` and excess ``m4 / m2^2 - 3``;
    ``moments="sample"`` gives ``m3 / s^3`` and ``m4 / s^4`` with ``s`` the sample deviation
    (``mk`` are central moments over ``n``).  Outliers are rows with
    ``|0.6745 * (x - med) / (d + 1e-6)| > 3``, ``med`` the median of ``x`` and ``d`` the
    median of ``|x|``.  ``digits`` rounds every double.

    Everything is derived from :func:`value_counts`: the rows are read and shuffled once.
    """
    return summary_from_counts(value_counts(df, cols), moments, digits)


def summary_from_counts(counts: DataFrame, moments: str = "population", digits: int | None = 3) -> DataFrame:
    """:func:`summary` over a ``(feature, value, n)`` counts table."""
    stats = _moments(counts)
    meds = _two_medians(counts)
    v = F.col("value")
    outlier = F.abs(F.lit(0.6745) * (v - F.col("__med")) / (F.col("__d") + F.lit(1e-6))) > 3
    outliers = counts.join(F.broadcast(meds), "feature").groupBy("feature").agg(
        F.coalesce(F.sum(F.when(outlier, F.col("n"))), F.lit(0)).alias("outlier_count"))
    nn = F.col("__nn").cast("double")
    m2, m3, m4 = F.col("__c2") / nn, F.col("__c3") / nn, F.col("__c4") / nn
    var = F.try_divide(F.col("__c2"), nn - 1)
    sd = F.when(F.col("__nn") > 1, F.sqrt(var))
    if moments == "population":
        skew = F.when(m2 > 0, m3 / F.pow(m2, 1.5))
        kurt = F.when(m2 > 0, m4 / (m2 * m2) - 3)
    else:
        skew = F.when(sd > 0, m3 / F.pow(sd, 3))
        kurt = F.when(sd > 0, m4 / F.pow(sd, 4))
    out = stats.join(outliers, "feature", "left").select(
        "feature", "mean", sd.alias("std"), "min", "max",
        (F.col("__nulls") / F.col("__rows")).alias("null_pct"),
        (F.col("__zeros") / F.col("__rows")).alias("zero_pct"),
        F.coalesce("outlier_count", F.lit(0)).cast("long").alias("outlier_count"),
        (F.col("__distinct") + F.col("__has_null")).cast("long").alias("n_unique"),
        skew.alias("skew"), kurt.alias("kurt"),
    )
    if digits is not None:
        out = out.select(*[F.round(F.col(c), digits).alias(c) if t == "double" else F.col(c)
                           for c, t in out.dtypes])
    return out


def alert_rules() -> dict[str, Column]:
    """Data-quality warnings over a summary row."""
    return {
        "high_null": F.col("null_pct") > 0.1,
        "right_skew": F.col("skew") > 1,
        "left_skew": F.col("skew") < -1,
        "heavy_tail": F.col("kurt") > 5,
        "many_outliers": F.col("outlier_count") > 10,
    }


def summary_alerts(summary_df: DataFrame) -> DataFrame:
    """Data-quality flags over a summary; a null statistic gives false."""
    flags = {k: F.coalesce(v, F.lit(False)) for k, v in alert_rules().items()}
    out = summary_df.select("feature", *[v.alias(k) for k, v in flags.items()])
    return out.withColumn("any_alert", F.greatest(*[F.col(k) for k in flags]))


def _nearest_rank_quantiles(counts: DataFrame, qs: dict[str, float]) -> DataFrame:
    """Exact quantiles ``v[round(q * (n - 1))]`` (halves away from zero) per feature, from a
    counts table."""
    return values_at_ranks(counts, ["feature"], {
        name: lambda n, q=q: F.round(F.lit(q) * (n - 1)) for name, q in qs.items()}).drop("total")


QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


DESCRIBED = ("column_name", "count", "null_count", "mean", "std", "min", "q25", "median", "q75", "max")


def describe(df: DataFrame, cols: Sequence[str], approx: bool = False, accuracy: int = 1000) -> DataFrame:
    """Count, nulls, mean, deviation, min, quartiles and max of each column.

    Exact quartiles are nearest-rank, found on the distinct-value counts; with ``approx``
    they come from bounded sketches (rank error at most ``n / accuracy``), whose memory
    does not grow with distinct values.  The other statistics are exact either way.
    """
    if not approx:
        return describe_from_counts(value_counts(df, cols))
    long = to_long(df, cols)
    v = F.col("value")
    stats = long.groupBy(F.col("feature").alias("column_name")).agg(
        F.count(v).alias("count"), F.count_if(v.isNull()).alias("null_count"), F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"),
        F.percentile_approx(v, list(QUARTILES.values()), accuracy).alias("__q"),
    )
    return stats.select("*", *[F.col("__q")[i].alias(k) for i, k in enumerate(QUARTILES)]).select(*DESCRIBED)


def describe_from_counts(counts: DataFrame) -> DataFrame:
    """The exact :func:`describe` over a ``(feature, value, n)`` counts table."""
    m = _moments(counts).select(
        F.col("feature").alias("column_name"), "feature", F.col("__nn").cast("long").alias("count"),
        F.col("__nulls").cast("long").alias("null_count"), "mean",
        F.when(F.col("__nn") > 1, F.sqrt(F.col("__c2") / (F.col("__nn") - 1))).alias("std"), "min", "max")
    return m.join(_nearest_rank_quantiles(counts, QUARTILES), "feature", "left").select(*DESCRIBED)


def classify(df: DataFrame, cols: Sequence[str], max_discrete: int = 10) -> DataFrame:
    """``n_unique`` (distinct non-null values, plus 1 with a null) and ``kind`` per column:
    ``discrete`` for an integral column with at most ``max_discrete`` values."""
    return classify_from_counts(value_counts(df, cols), integral_columns(df), max_discrete)


def classify_from_counts(counts: DataFrame, integral: Sequence[str], max_discrete: int = 10) -> DataFrame:
    """:func:`classify` over a ``(feature, value, n)`` counts table."""
    v = F.col("value")
    counted = counts.groupBy("feature").agg(
        (F.count(v) + F.max(v.isNull().cast("int"))).cast("long").alias("n_unique"))
    integral = list(integral)
    is_int = F.col("feature").isin(integral) if integral else F.lit(False)
    return counted.withColumn(
        "kind", F.when(is_int & (F.col("n_unique") <= max_discrete), "discrete").otherwise("continuous")
    )


def discrete_columns(df: DataFrame, cols: Sequence[str], max_discrete: int = 10) -> list[str]:
    """The columns that :func:`classify` calls discrete, found without a shuffle: a sketch of a few
    thousand hashes per column counts small numbers of values exactly."""
    integral = [c for c in integral_columns(df) if c in cols]
    if not integral:
        return []
    found = {r["feature"] for r in approx_distinct(df, integral, log_entries=12).where(
        F.col("approx_distinct") + F.col("has_null").cast("int") <= max_discrete).collect()}
    return [c for c in cols if c in found]


def discrete_counts(labelled: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per (feature, value, target_label) for the given integral columns; a null value
    is its own group."""
    if not cols:
        return labelled.sparkSession.createDataFrame(
            [], "feature string, value bigint, target_label string, count_rows bigint")
    long = to_long(labelled, cols, ids=["target_label"], value_type="bigint")
    return long.groupBy("feature", "value", "target_label").agg(F.count(F.lit(1)).alias("count_rows")).select(
        "feature", "value", "target_label", "count_rows")


def labelled_value_counts(labelled: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(feature, value, target_label, n)``: rows per distinct value and label of every
    column, null included.  A profile derives all its per-column tables from this one pass."""
    long = to_long(labelled, cols, ids=["target_label"])
    return long.groupBy("feature", "value", "target_label").agg(F.count(F.lit(1)).alias("n"))


def histogram_from_counts(counts: DataFrame, bins: int = 50, edge: str = "right") -> DataFrame:
    """Per-feature histograms split by label from a ``(feature, value, target_label, n)``
    table, each feature over its own range; distinct values are binned once and their
    counts summed.  ``edge="right"`` labels bins by their right edge, otherwise by centre."""
    rows = counts.where(F.col("value").isNotNull())
    stats = rows.groupBy("feature").agg(
        F.min("value").alias("__lo"), F.max("value").alias("__hi"), F.sum("n").alias("__n"))
    stats = stats.withColumn("__bins", F.lit(bins))
    b = rows.join(F.broadcast(stats), "feature").withColumn(
        "bin_index", bin_index(F.col("value"), F.col("__lo"), F.col("__hi"), F.col("__bins")))
    out = b.groupBy("feature", "bin_index", "target_label", "__lo", "__hi", "__bins", "__n").agg(
        F.sum("n").alias("count"))
    label = bin_right_edge if edge == "right" else bin_center
    return out.select(
        "feature", "bin_index",
        label(F.col("bin_index"), F.col("__lo"), F.col("__hi"), F.col("__bins")).alias("bin_center"),
        "target_label", F.col("count").cast("long"), (F.col("count") / F.col("__n")).alias("rel_freq"),
    )


def approx_distinct(df: DataFrame, cols: Sequence[str], log_entries: int = 14) -> DataFrame:
    """Estimated distinct non-null values per column and whether it has a null.

    One pass keeps a theta sketch of ``2 ** log_entries`` hashes per column: counts up to that
    number are exact, and larger ones have a standard error below 1%.
    """
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.theta_sketch_agg(F.col(c).cast("double"), log_entries).alias(f"s{i}"),
                 (F.count(F.lit(1)) > F.count(c)).alias(f"n{i}")]
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.theta_sketch_estimate(f"s{i}").cast("long").alias("approx_distinct"),
                 F.col(f"n{i}").alias("has_null")) for i, c in enumerate(cols)])
    return df.agg(*aggs).select(F.inline(rows))


# --- histograms --------------------------------------------------------------------------

def _range_stats(long: DataFrame, by: Sequence[str]) -> DataFrame:
    v = F.col("value")
    return long.where(v.isNotNull()).groupBy(*by).agg(
        F.min(v).alias("__lo"), F.max(v).alias("__hi"), F.count(v).alias("__n")
    )


def binned(long: DataFrame, by: Sequence[str], bins: int | None) -> DataFrame:
    """Non-null rows of a long frame with ``bin_index`` under the right-closed rule and the
    range statistics of their group (``bins=None`` takes Sturges' rule)."""
    stats = _range_stats(long, by)
    nb = F.lit(bins) if bins is not None else sturges_bins(F.col("__n"))
    stats = stats.withColumn("__bins", nb)
    rows = long.where(F.col("value").isNotNull())
    rows = rows.join(F.broadcast(stats), on=list(by), how="inner") if by else attach(rows, stats)
    return rows.withColumn("bin_index", bin_index(F.col("value"), F.col("__lo"), F.col("__hi"), F.col("__bins")))


def histogram(df: DataFrame, col: str, bins: int | None = None, normalize: bool = True) -> DataFrame:
    """Equal-width histogram of one column: ``bin_index``, centre, count, relative frequency."""
    long = df.select(F.col(col).cast("double").alias("value"))
    b = binned(long, [], bins)
    out = b.groupBy("bin_index", "__lo", "__hi", "__bins", "__n").agg(F.count(F.lit(1)).alias("count"))
    cols = [
        "bin_index",
        bin_center(F.col("bin_index"), F.col("__lo"), F.col("__hi"), F.col("__bins")).alias("bin_center"),
        "count",
    ]
    if normalize:
        cols.append((F.col("count") / F.col("__n")).alias("rel_freq"))
    return out.select(*cols)


def histogram_by_target(labelled: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Histogram split by ``target_label`` with right-edge bin labels; ``rel_freq`` divides by
    the non-null count over all labels."""
    long = labelled.select("target_label", F.col(col).cast("double").alias("value"))
    b = binned(long, [], bins)
    out = b.groupBy("bin_index", "target_label", "__lo", "__hi", "__bins", "__n").agg(
        F.count(F.lit(1)).alias("count"))
    return out.select(
        F.lit(col).alias("column"), "bin_index",
        bin_right_edge(F.col("bin_index"), F.col("__lo"), F.col("__hi"), F.col("__bins")).alias("bin_center"),
        "target_label", "count", (F.col("count") / F.col("__n")).alias("rel_freq"),
    )


def histogram_long_by_target(labelled_long: DataFrame, bins: int = 50) -> DataFrame:
    """Per-feature histograms split by label over a long ``(feature, value, target_label)``
    frame, each feature over its own range, with right-edge bin labels."""
    b = binned(labelled_long, ["feature"], bins)
    out = b.groupBy("feature", "bin_index", "target_label", "__lo", "__hi", "__bins", "__n").agg(
        F.count(F.lit(1)).alias("count"))
    return out.select(
        "feature", "bin_index",
        bin_right_edge(F.col("bin_index"), F.col("__lo"), F.col("__hi"), F.col("__bins")).alias("bin_center"),
        "target_label", "count", (F.col("count") / F.col("__n")).alias("rel_freq"),
    )


def histogram_percent(labelled: DataFrame, col: str, bins: int = 50, series: str = "target_label") -> DataFrame:
    """Histogram over shared edges where each series' bars sum to 100 percent."""
    long = labelled.select(series, F.col(col).cast("double").alias("value"))
    b = binned(long, [], bins)
    out = b.groupBy("bin_index", series, "__lo", "__hi", "__bins").agg(F.count(F.lit(1)).alias("count"))
    # The aggregated table holds at most (bins + 1) rows per series.
    total = F.sum("count").over(Window.partitionBy(series))
    return out.select(
        "bin_index",
        bin_center(F.col("bin_index"), F.col("__lo"), F.col("__hi"), F.col("__bins")).alias("bin_center"),
        series, "count", (F.lit(100.0) * F.col("count") / total).alias("percent"),
    )


def histogram_multi(df: DataFrame, cols: Sequence[str], bins: int = 30, normalize: bool = True) -> DataFrame:
    """Histograms of several columns stacked long, each over its own range."""
    long = to_long(df, cols, feature_col="column")
    long = long.withColumnRenamed("column", "feature")
    b = binned(long, ["feature"], bins)
    out = b.groupBy("feature", "bin_index", "__lo", "__hi", "__bins", "__n").agg(F.count(F.lit(1)).alias("count"))
    cols_out = [
        F.col("feature").alias("column"), "bin_index",
        bin_center(F.col("bin_index"), F.col("__lo"), F.col("__hi"), F.col("__bins")).alias("bin_center"),
        "count",
    ]
    if normalize:
        cols_out.append((F.col("count") / F.col("__n")).alias("rel_freq"))
    return out.select(*cols_out)


def histogram_by_flag(df: DataFrame, col: str, flag: Column | None, bins: int = 30) -> DataFrame:
    """Counts in round-numbered left-closed bins ``[j * step, (j + 1) * step)``, split by an
    optional boolean flag column expression (evaluated on ``df``)."""
    x = F.col(col).cast("double")
    rows = df.where(x.isNotNull()).select(x.alias("value"), (flag if flag is not None else F.lit(None)).alias("is_outlier"))
    stats = rows.agg(F.min("value").alias("__lo"), F.max("value").alias("__hi"))
    stats = stats.withColumn("__step", round_step(F.col("__lo"), F.col("__hi"), bins))
    j = F.floor(F.col("value") / F.col("__step"))
    counted = attach(rows, stats).groupBy(j.alias("__j"), "__step", "is_outlier").agg(
        F.count(F.lit(1)).alias("count"))
    return counted.select(
        (F.col("__j") * F.col("__step")).alias("bin_start"),
        ((F.col("__j") + 1) * F.col("__step")).alias("bin_end"),
        "is_outlier", "count",
    )


def grouped_counts(labelled: DataFrame, by: Sequence[str], group: str = "target_label",
                   all_label: str = "All") -> DataFrame:
    """``(*by, group, value, n)``: rows per distinct value of a ``(*by, <group>, value)`` table,
    for all rows together (``all_label``) and per group; nulls are left out."""
    counts = labelled.where(F.col("value").isNotNull()).groupBy(
        *by, F.col(group).cast("string").alias("__group"), "value").agg(F.count(F.lit(1)).alias("n"))
    both = counts.withColumn("group", F.explode(F.array("__group", F.lit(all_label))))
    return both.groupBy(*by, "group", "value").agg(F.sum("n").alias("n"))


def box_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Quartiles (linear interpolation), whiskers at the last values within 1.5 IQR and the
    outlier count of every series of a ``(*by, value, n)`` counts table."""
    by, quartiles = list(by), {"q1": 0.25, "median": 0.5, "q3": 0.75}
    ranks = {}
    for name, q in quartiles.items():
        ranks[f"__{name}_low"] = lambda n, q=q: F.floor(F.lit(q) * (n - 1))
        ranks[f"__{name}_high"] = lambda n, q=q: F.ceil(F.lit(q) * (n - 1))
    found = values_at_ranks(counts, by, ranks)

    def quartile(name: str, q: float) -> Column:
        low, high, pos = F.col(f"__{name}_low"), F.col(f"__{name}_high"), F.lit(q) * (F.col("total") - 1)
        return low + (high - low) * (pos - F.floor(pos))

    box = found.select(*by, *[quartile(name, q).alias(name) for name, q in quartiles.items()]).withColumn(
        "iqr", F.col("q3") - F.col("q1"))
    lo, hi = F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr")
    v, n = F.col("value"), F.col("n")
    # One statistics row per series, broadcast back to its distinct values.
    return counts.join(F.broadcast(box), by).groupBy(*by, "q1", "median", "q3", "iqr").agg(
        F.sum(n).alias("__n"),
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((v < lo) | (v > hi), n)), F.lit(0)).alias("outlier_count"),
    ).select(*by, F.col("__n").alias("n"), "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outlier_count")


def box_stats(labelled: DataFrame, col: str, group: str = "target_label", all_label: str = "All") -> DataFrame:
    """Box-plot statistics of one column, for all rows and per group."""
    rows = labelled.select(group, F.col(col).cast("double").alias("value"))
    return box_from_counts(grouped_counts(rows, [], group, all_label), ["group"])


def histogram_by_variant(counts: DataFrame, bins: int = 50) -> DataFrame:
    """Percentage histograms of a ``(variant, group, value, n)`` counts table; the groups of a
    variant share bins over the variant's own range."""
    ranges = counts.groupBy("variant").agg(F.min("value").alias("__lo"), F.max("value").alias("__hi"))
    lo, hi, nb = F.col("__lo"), F.col("__hi"), F.lit(bins)
    filled = counts.join(F.broadcast(ranges), "variant").groupBy(
        "variant", "group", bin_index(F.col("value"), lo, hi, nb).alias("bin_index"), "__lo", "__hi").agg(
        F.sum("n").alias("count"))
    # The aggregated table holds at most (bins + 1) rows per variant and group.
    total = F.sum("count").over(Window.partitionBy("variant", "group"))
    return filled.select("variant", "group", "bin_index", bin_center(F.col("bin_index"), lo, hi, nb).alias("bin_center"),
                         "count", (F.lit(100.0) * F.col("count") / total).alias("percent"))


# --- shares and time series --------------------------------------------------------------

def outcome_share(df: DataFrame, category: str, click: str, booking: str) -> DataFrame:
    """Rows per (category, click, booking) and their percentage of all rows, largest first."""
    counts = df.groupBy(category, click, booking).agg(F.count(F.lit(1)).alias("count_rows"))
    total = df.agg(F.count(F.lit(1)).alias("__total"))
    out = attach(counts, total).withColumn("proportion", F.lit(100.0) * F.col("count_rows") / F.col("__total"))
    return out.drop("__total").orderBy(F.col("count_rows").desc())


def share_by_booking(share: DataFrame, category: str, booking: str) -> DataFrame:
    """The proportions of :func:`outcome_share` summed per (category, booking)."""
    return share.groupBy(category, booking).agg(F.sum("proportion").alias("proportion"))


def share_given_click(df: DataFrame, category: str, click: str, booking: str,
                      mode: str = "Given Clicked") -> DataFrame:
    """Outcome shares divided by the share of rows with the same click status."""
    share = outcome_share(df, category, click, booking)
    by_click = df.groupBy(click).agg(F.count(F.lit(1)).alias("__c"))
    total = df.agg(F.count(F.lit(1)).alias("__total"))
    # At most three click statuses: a tiny table, broadcast.
    click_share = attach(by_click, total).select(
        click, (F.lit(100.0) * F.col("__c") / F.col("__total")).alias("click_proportion"))
    out = share.join(F.broadcast(click_share), on=[share[click].eqNullSafe(click_share[click])], how="left").drop(
        click_share[click])
    if mode == "Given Clicked":
        adjusted = F.when(F.col("click_proportion") > 0, F.col("proportion") / F.col("click_proportion")).otherwise(
            F.col("proportion"))
    else:
        adjusted = F.col("proportion")
    return out.select(category, click, booking, "count_rows", "proportion", "click_proportion",
                      adjusted.alias("adjusted_proportion"))


def daily_outcomes(df: DataFrame, time_col: str, click: str, booking: str, date_col: str = "date") -> DataFrame:
    """Clicks and bookings per calendar day, in date order; empty days are absent."""
    out = df.groupBy(F.to_date(F.col(time_col)).alias(date_col)).agg(
        F.coalesce(F.sum(F.col(click).cast("long")), F.lit(0)).alias("click_count"),
        F.coalesce(F.sum(F.col(booking).cast("long")), F.lit(0)).alias("book_count"),
    )
    return out.orderBy(date_col)
