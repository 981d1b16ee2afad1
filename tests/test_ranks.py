"""Ranks, medians and cut-offs that are found without bringing all values together."""

from __future__ import annotations

import statistics

from pyspark.sql import functions as F

from rankfeat.operators import profile, sample
from rankfeat.operators.stats import medians, values_at_ranks


def test_medians_equal_a_sorted_reading(spark):
    x = [((i * 7919) % 1009) / 8 for i in range(4000)] + [5.0] * 3000
    df = spark.createDataFrame([(v, -v if i % 3 else None) for i, v in enumerate(x)], "x double, y double")
    row = medians(df, {"x": F.col("x"), "y": F.col("y"), "none": F.lit(None)}).first()
    assert row["x"] == statistics.median(x) and row["none"] is None
    assert row["y"] == statistics.median(-v for i, v in enumerate(x) if i % 3)
    assert medians(df.limit(0), {"x": F.col("x")}).first()["x"] is None


def test_medians_narrow_large_ranges_until_few_rows_are_left(spark):
    # Two frequent values around the middle, and many others between and around them.
    x = [10.0] * 30_000 + [20.0] * 30_000 + [10 + i / 1000 for i in range(1, 9000)] + [float(i) for i in range(100, 140)]
    df = spark.createDataFrame([(v,) for v in x], "x double")
    for few in (0, 5, 20_000):
        row = medians(df, {"x": F.col("x"), "far": F.when(F.col("x") > 99, F.col("x"))}, few=few).first()
        assert (row["x"], row["far"]) == (statistics.median(x), 119.5)


def test_sample_takes_the_smallest_hashes(spark):
    df = spark.range(5000)
    every = [r.id for r in df.orderBy(sample.row_hash(df, 3)).collect()]
    assert [r.id for r in sample.sample_rows(df, 70, seed=3).collect()] == every[:70]
    assert sample.sample_rows(df, 6000, seed=3).count() == 5000


def test_distinct_counts_are_exact_while_they_fit(spark):
    df = spark.range(300_000).select((F.col("id") % 9000).alias("a"), F.when(F.col("id") > 5, F.col("id")).alias("b"))
    got = {r.feature: (r.approx_distinct, r.has_null) for r in profile.approx_distinct(df, ["a", "b"]).collect()}
    assert got["a"] == (9000, False)
    assert abs(got["b"][0] - 299_994) < 0.05 * 299_994 and got["b"][1]


def test_variant_histogram_and_boxes_on_made_up_values(spark):
    rows = [("Clicked", "price", float(v)) for v in range(1, 10)] + [("Ignored", "price", 100.0), ("Ignored", "price", None)]
    df = spark.createDataFrame(rows, "target_label string, variant string, value double")
    bins = profile.histogram_by_variant(profile.grouped_counts(df, ["variant"]), bins=9).collect()
    assert {(r.group, r.bin_index): (r["count"], r.percent) for r in bins} == {
        ("Clicked", 0): (1, 100 / 9), ("Clicked", 1): (8, 800 / 9), ("Ignored", 9): (1, 100.0),
        ("All", 0): (1, 10.0), ("All", 1): (8, 80.0), ("All", 9): (1, 10.0)}
    box = {r.group: r for r in profile.box_from_counts(profile.grouped_counts(df, ["variant"]), ["variant", "group"]).collect()}
    assert (box["All"].n, box["All"].q1, box["All"]["median"], box["All"].q3) == (10, 3.25, 5.5, 7.75)
    assert (box["All"].lower_whisker, box["All"].upper_whisker, box["All"].outlier_count) == (1.0, 9.0, 1)


def test_ranks_of_small_and_large_tables_agree(spark):
    rows = [(g, None if i % 50 == 0 else float(i * 37 % 701), 1 + i % 4) for g in "ab" for i in range(701)]
    counts = spark.createDataFrame(rows, "feature string, value double, n long").groupBy("feature", "value").agg(F.sum("n").alias("n"))
    ranks = {"first": lambda n: n * 0, "middle": lambda n: F.floor(n / 2), "last": lambda n: n - 1}
    expected = {}
    for g in "ab":
        values = sorted(v for f, v, n in rows if f == g and v is not None for _ in range(n))
        expected[g] = (len(values), values[0], values[len(values) // 2], values[-1])
    for few in (0, 10_000):
        got = {r["feature"]: tuple(r)[1:] for r in values_at_ranks(counts, ["feature"], ranks, few=few).collect()}
        assert got == expected


def test_medians_with_and_without_signs(spark):
    x = [-5.0, -4.0, 1.0, 2.0, 30.0, None]
    df = spark.createDataFrame([(v,) for v in x], "x double")
    row = profile.summary(df, ["x"], digits=None).first()
    # median 1, median size 4: only 30 lies more than 3 scaled sizes away
    assert row["outlier_count"] == 1 and row["n_unique"] == 6 and row["null_pct"] == 1 / 6
