"""Hand-computed cases for the operators, including null, constant and boundary inputs."""

from __future__ import annotations

import datetime as dt
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankfeat.functions import calendar, columns
from rankfeat.operators import clean, hotel, profile, reshape, sample
from rankfeat.plans import jobs
from rankfeat.sources.vocabulary import RAW


def _values(df, col):
    return [r[col] for r in df.collect()]


def test_rolling_week_frame_is_open_on_the_left(spark):
    day = dt.datetime(2013, 1, 1)
    rows = [(1, day + dt.timedelta(days=d), float(p), 1) for d, p in [(0, 10), (1, 20), (1, 30), (7, 40), (8, 50)]]
    df = spark.createDataFrame(rows, "h int, t timestamp_ntz, p double, c int")
    out = hotel.hotel_rolling(df, "h", "t", "p", "c").orderBy("t", "p").collect()
    assert [r["rolling_mean_price"] for r in out] == pytest.approx([10, 20, 20, 30, 45])
    stds = [r["rolling_std_price"] for r in out]
    assert stds[0] is None
    assert stds[1:] == pytest.approx([10, 10, 10, 7.0710678])


def test_rolling_handles_null_price_and_key(spark):
    t = dt.datetime(2013, 1, 1)
    rows = [(1, t, None, 1), (1, t + dt.timedelta(hours=1), 5.0, 0), (None, t, 3.0, 1), (2, None, 3.0, 1)]
    df = spark.createDataFrame(rows, "h int, t timestamp_ntz, p double, c int")
    out = {(r["h"], r["t"]): r for r in hotel.hotel_rolling(df, "h", "t", "p", "c").collect()}
    first = out[(1, t)]
    assert first["rolling_mean_price"] is None and first["rolling_click_rate"] == 1.0
    second = out[(1, t + dt.timedelta(hours=1))]
    assert second["rolling_mean_price"] == 5.0 and second["rolling_click_rate"] == 0.5
    assert out[(None, t)]["rolling_mean_price"] is None
    assert out[(2, None)]["rolling_click_rate"] is None


def test_mad_filter_masks_only_far_values(spark):
    df = spark.createDataFrame([(v,) for v in [100.0, 101.0, 102.0, 103.0, 120.0, None]], "x double")
    out = clean.mad_filter(df, "x").orderBy(F.col("x").asc_nulls_last())
    assert _values(out, "x_mad_filtered") == [100.0, 101.0, 102.0, 103.0, None, None]


def test_mad_filter_with_zero_mad_keeps_only_the_median(spark):
    df = spark.createDataFrame([(v,) for v in [5.0, 5.0, 5.0, 7.0]], "x double")
    out = clean.mad_filter(df, "x").orderBy("x")
    assert _values(out, "x_mad_filtered") == [5.0, 5.0, 5.0, None]


def test_modified_zscore_divides_by_median_of_absolute_values(spark):
    df = spark.createDataFrame([(v,) for v in [100.0, 101.0, 102.0, 103.0, 120.0]], "x double")
    out = clean.modified_zscore_filter(df, "x")
    assert _values(out, "x_is_outlier") == [False] * 5
    zero = spark.createDataFrame([(v,) for v in [0.0, 0.0, 0.0, 4.0]], "x double")
    flagged = clean.modified_zscore_filter(zero, "x").orderBy("x")
    assert _values(flagged, "x_is_outlier") == [False, False, False, True]
    assert clean.count_outliers(flagged, "x_is_outlier").first()[0] == 1


def test_impute_group_mean_keeps_all_null_groups_null(spark):
    rows = [("a", 10.0), ("a", None), ("a", 20.0), ("b", None), (None, None), (None, 4.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    out = {(r["g"], r["x"]): r["x_mean_imputed"] for r in clean.impute_group_mean(df, ["g"], "x").collect()}
    assert out[("a", None)] == 15.0 and out[("b", None)] is None and out[(None, None)] == 4.0


def test_group_median_uses_mean_of_middle_values(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("a", None), ("b", 0.0), ("b", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    out = clean.impute_group_median(df, ["g"], ["x"])
    assert out.columns[0] == "x"
    filled = sorted((r["g"], r["x"]) for r in out.collect())
    assert ("a", 2.5) in filled and filled.count(("b", 0.0)) == 2


def test_scaling_a_constant_column_gives_null(spark):
    df = spark.createDataFrame([(3.0,), (3.0,), (None,)], "x double")
    assert set(_values(clean.zscore(df, "x"), "x_zscore")) == {None}
    assert set(_values(clean.minmax(df, "x"), "x_norm")) == {None}


def test_price_tier_boundaries_and_null(spark):
    df = spark.createDataFrame([(99.99,), (100.0,), (300.0,), (None,)], "p float")
    out = df.withColumn("tier", columns.price_tier("p"))
    assert _values(out, "tier") == ["budget", "mid", "luxury", "luxury"]


def test_click_entropy_examples(spark):
    # Hotel 1 clicks: one budget, one mid.  Hotel 2: three budget.  Hotel 3: no clicks.
    rows = [(1, 50.0, 1), (1, 150.0, 1), (1, 400.0, 0), (2, 10.0, 1), (2, 20.0, 1), (2, 30.0, 1),
            (3, 50.0, 0), (None, 50.0, 1)]
    df = spark.createDataFrame(rows, "h int, p double, c int")
    out = {r["h"]: r["click_entropy_price_tier"] for r in hotel.click_entropy(df, "h", "p", "c").collect()}
    assert out[1] == pytest.approx(1.0) and out[2] == 0.0 and out[3] is None and out[None] is None
    shares = hotel.click_tier_share(df, "h", "p", "c")
    sums = shares.groupBy("h").agg(F.sum("p").alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in sums)


def test_search_time_weekday_weekend_and_iso_week(spark):
    rows = [(dt.datetime(2012, 11, 9, 3),), (dt.datetime(2012, 11, 11, 12),), (dt.datetime(2012, 12, 31, 20),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz").withColumns(calendar.search_time_columns("t"))
    r = df.collect()
    assert (r[0]["search_day_of_week"], r[0]["is_weekend_search"], r[0]["search_time_of_day"]) == (5, 1, "night")
    assert (r[1]["search_day_of_week"], r[1]["is_weekend_search"], r[1]["search_timestamp_is_holiday"]) == (7, 0, 1)
    assert (r[2]["search_week"], r[2]["search_year"], r[2]["search_time_of_day"]) == (1, 2012, "evening")
    assert (r[3]["search_time_of_day"], r[3]["is_weekend_search"], r[3]["search_hour"]) == ("evening", 0, None)


def test_holidays_include_observed_days_and_only_known_years():
    days = set(calendar.us_federal_holidays())
    assert dt.date(2012, 11, 11) in days and dt.date(2012, 11, 12) in days
    assert dt.date(2015, 7, 3) in days and dt.date(2013, 11, 28) in days
    assert dt.date(2016, 1, 1) not in days and dt.date(2012, 1, 2) in days
    assert len([d for d in days if d.year == 2013]) == 10


def test_search_context_clips_guests_and_keeps_nulls(spark):
    rows = [(0, 0, 1, 1, 1), (None, 0, 1, 3, 20), (2, 1, 2, 7, 5)]
    df = spark.createDataFrame(rows, "a int, c int, r int, s int, w int")
    roles = RAW.__class__(**{**RAW.__dict__, "adults": "a", "children": "c", "rooms": "r", "stay": "s",
                             "booking_window": "w"})
    out = df.withColumns(columns.search_context_columns(roles)).collect()
    assert out[0]["room_to_guest_ratio"] == 1.0 and out[0]["total_guests"] == 0
    assert out[1]["room_to_guest_ratio"] is None and out[1]["stay_duration_bucket"] == "medium"
    assert out[1]["days_until_checkin_bucket"] == "long_term" and out[2]["stay_duration_bucket"] == "long"


def test_competitor_counts(spark):
    schema = ", ".join(f"r{i} tinyint" for i in range(8))
    df = spark.createDataFrame([(1, 0, -1, 1, None, None, None, None), (None,) * 8], schema)
    out = df.withColumns(columns.competitor_rate_columns([f"r{i}" for i in range(8)])).collect()
    assert [out[0][c] for c in ("num_comp_cheaper", "num_comp_same_price", "num_comp_more_expensive",
                                "num_valid_comp_rate")] == [2, 1, 1, 4]
    assert [out[1][c] for c in ("num_comp_cheaper", "num_valid_comp_rate")] == [0, 0]


def test_summary_moments(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]], "x double")
    pop = profile.summary(df, ["x"], moments="population", digits=3).first()
    assert (pop["std"], pop["skew"], pop["kurt"], pop["outlier_count"]) == (43.618, 1.498, 0.247, 1)
    samp = profile.summary(df, ["x"], moments="sample", digits=None).first()
    assert samp["skew"] == pytest.approx(1.071550, abs=1e-6) and samp["kurt"] == pytest.approx(2.077899, abs=1e-6)


def test_histogram_minimum_gets_its_own_bin(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 2.0, 3.0, 10.0]], "x double")
    out = profile.histogram(df, "x", bins=5).orderBy("bin_index").collect()
    assert [r["bin_center"] for r in out] == pytest.approx([-1, 1, 3, 9])
    assert [r["count"] for r in out] == [1, 1, 1, 1]
    const = spark.createDataFrame([(7.0,), (7.0,)], "x double")
    one = profile.histogram(const, "x").collect()
    assert len(one) == 1 and one[0]["bin_center"] == 7.0 and one[0]["count"] == 2


def test_golden_histogram(spark):
    rng = np.random.RandomState(42)
    price = rng.normal(100, 20, 1000)
    window = rng.randint(1, 30, 1000)
    adults = rng.randint(1, 5, 1000)
    df = spark.createDataFrame([(float(a), int(b), int(c)) for a, b, c in zip(price, window, adults)],
                               "price_usd double, srch_booking_window bigint, srch_adults_count bigint")
    out = profile.histogram_multi(df, ["price_usd", "srch_booking_window", "srch_adults_count"], bins=20)
    got = {}
    for r in out.orderBy("column", "bin_center").collect():
        got.setdefault(r["column"], []).append((r["bin_center"], r["count"]))
    assert [c for _, c in got["price_usd"]] == [1, 3, 5, 17, 34, 62, 94, 134, 118, 154, 134, 92, 60, 44, 27, 11,
                                                 8, 1, 1]
    assert got["price_usd"][0][0] == pytest.approx(31.627654, abs=1e-6)
    assert [c for _, c in got["srch_booking_window"]] == [32, 41, 36, 78, 34, 71, 37, 36, 67, 35, 70, 28, 32, 69,
                                                           33, 73, 41, 25, 64, 21, 77]
    assert got["srch_booking_window"][0][0] == pytest.approx(0.3)
    assert [c for _, c in got["srch_adults_count"]] == [252, 242, 238, 268]
    assert got["srch_adults_count"][0][0] == pytest.approx(0.925)


def test_round_step_histogram(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 5.0, 29.0, 61.0]], "x double")
    out = profile.histogram_by_flag(df, "x", None, bins=30).orderBy("bin_start").collect()
    assert [(r["bin_start"], r["bin_end"]) for r in out] == [(0, 5), (5, 10), (25, 30), (60, 65)]


def test_samples_are_seeded_and_partition_independent(spark):
    df = spark.range(5000).select((F.col("id") % 997).alias("a"), (F.col("id") * 7 % 13).alias("b"))
    one = sorted(tuple(r) for r in sample.sample_rows(df.repartition(3), 100, seed=7).collect())
    two = sorted(tuple(r) for r in sample.sample_rows(df.repartition(11), 100, seed=7).collect())
    assert one == two and len(one) == 100
    labelled = df.withColumn("target_label", F.lit("x"))
    per = sample.sample_per_feature(labelled, ["a", "b"], n=50, seed=3)
    counts = {r["feature"]: r["count"] for r in per.groupBy("feature").count().collect()}
    assert counts == {"a": 50, "b": 50}


def test_approx_statistics_stay_within_their_bounds(spark):
    vals = [float(v) for v in np.random.RandomState(1).lognormal(3, 1, 20000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    row = clean.approx_mad_filter(df, "x").select("price_median", "price_mad").first()
    s = np.sort(vals)
    n = len(s)
    rank = np.searchsorted(s, row["price_median"])
    assert abs(rank - n / 2) <= 0.001 * n
    dev = np.sort(np.abs(np.array(vals) - row["price_median"]))
    assert abs(np.searchsorted(dev, row["price_mad"]) - n / 2) <= 0.001 * n + 1
    distinct = profile.approx_distinct(df.withColumn("k", (F.col("x") * 10).cast("int") % 57), ["x", "k"])
    got = {r["feature"]: r["approx_distinct"] for r in distinct.collect()}
    assert got["k"] == 57 and abs(got["x"] - len(set(vals))) <= 0.05 * len(set(vals))


def test_pivot_counts_are_null_when_absent(spark):
    df = spark.createDataFrame([(50.0,), (50.0,), (150.0,), (None,)], "price double")
    stacked = reshape.stack_before_after(df, "price", 100.0)
    out = {r["value"]: (r["original_count"], r["cleaned_count"]) for r in reshape.pivot_before_after(stacked).collect()}
    assert out == {50.0: (2, 2), 150.0: (1, None)}


def test_variant_names():
    cols = ["price_usd", "log_price_usd", "sqrt_price_usd", "price_usd_bin", "price_usd_norm", "price_usd_zscore",
            "price_usd_mad_filtered", "zscore_price_usd_norm", "prop_id", "target_label"]
    assert reshape.find_variants(cols, "price_usd") == cols[:8]


def test_describe_uses_nearest_rank(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]] + [(None,)], "x double")
    r = profile.describe(df, ["x"]).first()
    # Positions round(0.25 * 3) = 1, round(1.5) = 2 (away from zero), round(2.25) = 2.
    assert (r["count"], r["null_count"], r["q25"], r["median"], r["q75"]) == (4, 1, 2.0, 3.0, 3.0)


def test_box_stats_whiskers(spark):
    df = spark.createDataFrame([(float(v), "a") for v in [1, 2, 3, 4, 100]], "x double, target_label string")
    r = {x["group"]: x for x in profile.box_stats(df, "x").collect()}
    assert (r["All"]["q1"], r["All"]["median"], r["All"]["q3"]) == (2.0, 3.0, 4.0)
    assert (r["All"]["lower_whisker"], r["All"]["upper_whisker"], r["All"]["outlier_count"]) == (1.0, 4.0, 1)
    assert math.isclose(r["a"]["iqr"], 2.0)


def test_second_forms_over_the_log(spark, sf_tiny):
    log = jobs._log(spark, sf_tiny)
    grades = [jobs.filter_target(spark, sf_tiny, g).count() for g in (0, 1, 5)]
    assert sum(grades) == log.count() and grades[2] == log.where("booking_bool = 1").count()
    numeric = jobs.select_numeric(spark, sf_tiny)
    assert numeric.columns == [c for c in log.columns if c != "date_time"]
    shares = jobs.share_by_booking(spark, sf_tiny).collect()
    assert abs(sum(r.proportion for r in shares) - 100) < 1e-9
    booked = 100 * grades[2] / log.count()
    assert abs(sum(r.proportion for r in shares if r.booking_bool == 1) - booked) < 1e-9


def test_summary_of_a_column_without_values(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, b double")
    counts = {r.feature: r.outlier_count for r in profile.summary(df, ["a", "b"]).collect()}
    assert counts == {"a": 0, "b": 0}


@pytest.fixture
def without_broadcasts(spark):
    """Joins and shuffles as for large tables."""
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_rows_with_a_value_stay_where_they_are(spark, without_broadcasts):
    rows = spark.range(0, 300, 1, 3).select(
        F.floor(F.col("id") / 100).alias("part"), (F.col("id") % 50).alias("hotel"),
        F.when(F.col("id") % 7 > 0, F.col("id").cast("double")).alias("price"))
    for out, filled in ((clean.impute_group_mean(rows, ["hotel"], "price"), "price_mean_imputed"),
                        (clean.impute_group_median(rows, ["hotel"], ["price"]), "price")):
        assert out.count() == 300 and out.where(F.col(filled).isNull()).count() == 0
    kept = clean.impute_group_mean(rows, ["hotel"], "price").where("price is not null").select("part", F.spark_partition_id().alias("now"))
    assert [r.n for r in kept.groupBy("part").agg(F.countDistinct("now").alias("n")).collect()] == [1, 1, 1]
