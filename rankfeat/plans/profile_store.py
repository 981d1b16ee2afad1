"""The profile store a dashboard reads: counts or histograms per column, per-column
samples, the column summary and a row sample.

The per-column tables have a folder per feature, so loading one feature reads only its files.
The log is read a fixed number of times whatever the number of columns: these tables are derived
from one table of row counts per (column, value, label), which is not part of the store.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rankfeat.operators import profile, sample
from rankfeat.session import run_dir
from rankfeat.sources import tables
from rankfeat.sources.vocabulary import RAW, RAW_COLUMNS

COUNTS, HISTOGRAMS, SAMPLES, SUMMARY, ROW_SAMPLE = "counts", "histograms", "samples", "summary", "row_sample"


def _write_by_feature(table: DataFrame, path: str) -> None:
    """One folder per feature; a feature's rows are few, so they go to one file."""
    table.repartition("feature").write.mode("overwrite").partitionBy("feature").parquet(path)


def build(df: DataFrame, output_dir: str, click: str = RAW.click, booking: str = RAW.booking,
          exclude: tuple[str, ...] = (RAW.time,), bins: int = 50, sample_n: int = 100, rows_n: int = 1000,
          seed: int = 42, key_cols: list[str] | None = None) -> DataFrame:
    """Write the profile tables under ``output_dir`` (replacing an earlier profile) and
    return one row per profiled column: kind, distinct count, store, rows written to that
    store and sample rows.

    One pass counts rows per (column, value, label); the counts, histograms, summary and
    classification are all derived from it, so the log is read a fixed number of times however
    many columns it has.
    """
    cols = profile.numeric_columns(df, exclude=list(exclude))
    labelled = profile.with_labels(df, click, booking)

    def path(name: str) -> str:
        return os.path.join(output_dir, name)

    spark = df.sparkSession
    counted = os.path.join(run_dir(spark, "value_counts"), "table")
    profile.labelled_value_counts(labelled, cols).write.parquet(counted)
    lv = spark.read.parquet(counted)
    counts = lv.groupBy("feature", "value").agg(F.sum("n").alias("n"))
    kinds = profile.classify_from_counts(counts, profile.integral_columns(df))
    # One row per column: the classification decides which store each column feeds.
    decided = {r["feature"]: r["kind"] for r in kinds.collect()}
    discrete = [c for c in cols if decided[c] == "discrete"]

    is_discrete = F.col("feature").isin(discrete) if discrete else F.lit(False)
    _write_by_feature(lv.where(is_discrete).select(
        "feature", F.col("value").cast("long").alias("value"), "target_label", F.col("n").cast("long").alias("count_rows")), path(COUNTS))
    _write_by_feature(profile.histogram_from_counts(lv.where(~is_discrete), bins), path(HISTOGRAMS))
    _write_by_feature(sample.sample_per_feature(labelled, cols, sample_n, seed, key_cols=key_cols), path(SAMPLES))
    profile.summary_from_counts(counts, moments="sample", digits=None).write.mode("overwrite").parquet(path(SUMMARY))
    sample.sample_rows(df, rows_n, seed).write.mode("overwrite").parquet(path(ROW_SAMPLE))

    written = {
        name: spark.read.parquet(path(name)).groupBy("feature").agg(F.count(F.lit(1)).alias(alias))
        for name, alias in ((COUNTS, "__c"), (HISTOGRAMS, "__h"), (SAMPLES, "sample_rows"))
    }
    out = kinds
    for table in written.values():
        out = out.join(table, "feature", "left")
    return out.select(
        "feature", "kind", "n_unique",
        F.when(F.col("kind") == "discrete", "counts").otherwise("histogram").alias("store"),
        F.coalesce(F.when(F.col("kind") == "discrete", F.col("__c")).otherwise(F.col("__h")),
                   F.lit(0)).cast("long").alias("table_rows"),
        F.coalesce(F.col("sample_rows"), F.lit(0)).cast("long").alias("sample_rows"),
    )


def build_profile(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Profile every numeric column of the log into the store; one row per column."""
    out = output_dir or run_dir(spark, "profile")
    return build(tables.impressions(spark, data_dir), out, key_cols=list(RAW_COLUMNS))


# --- reading ---------------------------------------------------------------------------


def _read(spark: SparkSession, profile_dir: str, name: str) -> DataFrame | None:
    try:
        return spark.read.parquet(os.path.join(profile_dir, name))
    except AnalysisException:
        return None


def list_features(spark: SparkSession, profile_dir: str, with_histogram: bool = False) -> list[str]:
    """Profiled features (those with a histogram only, when asked), sorted by name."""
    table = _read(spark, profile_dir, HISTOGRAMS if with_histogram else SUMMARY)
    if table is None:
        return []
    return sorted(r["feature"] for r in table.select("feature").distinct().collect())


def load_summary(spark: SparkSession, profile_dir: str) -> DataFrame | None:
    return _read(spark, profile_dir, SUMMARY)


def load_histogram(spark: SparkSession, profile_dir: str, feature: str) -> DataFrame | None:
    """One feature's histogram (or its value counts, for a discrete feature)."""
    for name in (HISTOGRAMS, COUNTS):
        table = _read(spark, profile_dir, name)
        if table is not None:
            rows = table.where(F.col("feature") == feature)
            if rows.limit(1).count():
                return rows
    return None


def load_sample(spark: SparkSession, profile_dir: str, feature: str) -> DataFrame | None:
    table = _read(spark, profile_dir, SAMPLES)
    return None if table is None else table.where(F.col("feature") == feature)


def read_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the log, then read the store back as a dashboard does: the summary of every
    profiled feature, with whether it has a histogram and how many sample values."""
    out = run_dir(spark, "profile")
    build(tables.impressions(spark, data_dir), out, key_cols=list(RAW_COLUMNS))
    summary = load_summary(spark, out)
    with_hist = spark.createDataFrame([(f,) for f in list_features(spark, out, with_histogram=True)],
                                      "feature string")
    samples = _read(spark, out, SAMPLES).groupBy("feature").agg(F.count(F.lit(1)).alias("sample_values"))
    return (
        summary.join(with_hist.withColumn("has_histogram", F.lit(True)), "feature", "left")
        .join(samples, "feature", "left")
        .withColumn("has_histogram", F.coalesce("has_histogram", F.lit(False)))
    )
