"""Profiles of a small table whose values are known by heart, and the profile store."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rankfeat.operators import profile
from rankfeat.plans import jobs, profile_store
from rankfeat.sources import tables


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows: a flag with a gap, an id, and a skewed measure.
    data = [(i % 2 if i else None, i, float(i == 11) * 1000 + i, ["Clicked", "Ignored", "Ignored"][i % 3]) for i in range(12)]
    return spark.createDataFrame(data, "flag int, id long, price double, target_label string")


def test_discrete_and_continuous_columns(rows):
    cols = ["flag", "id", "price"]
    kinds = {r.feature: (r.n_unique, r.kind) for r in profile.classify(rows, cols).collect()}
    assert kinds == {"flag": (3, "discrete"), "id": (12, "continuous"), "price": (12, "continuous")}
    assert profile.discrete_columns(rows, cols) == ["flag"]
    assert profile.discrete_columns(rows, cols, max_discrete=12) == ["flag", "id"]
    counts = {(r.value, r.target_label): r.count_rows for r in profile.discrete_counts(rows, ["flag"]).collect()}
    assert counts == {(None, "Clicked"): 1, (0, "Clicked"): 1, (1, "Clicked"): 2, (0, "Ignored"): 4, (1, "Ignored"): 4}


def test_alerts(rows):
    got = {r.feature: r for r in profile.summary_alerts(profile.summary(rows, ["flag", "price"], "sample", None)).collect()}
    assert (got["price"].right_skew, got["price"].heavy_tail, got["price"].left_skew) == (True, True, False)
    assert not got["flag"].high_null and not got["flag"].any_alert and got["price"].any_alert


def test_histograms_of_labels(rows):
    got = profile.histogram_by_target(rows, "id", bins=2).toPandas()
    assert got["count"].sum() == 12 and got.rel_freq.sum() == pytest.approx(1)
    percent = profile.histogram_percent(rows, "id", bins=2).toPandas().groupby("target_label").percent.sum()
    assert percent.to_dict() == pytest.approx({"Clicked": 100, "Ignored": 100})
    flagged = profile.histogram_by_flag(rows, "price", F.col("price") > 500, bins=4).toPandas()
    assert flagged.groupby("is_outlier")["count"].sum().to_dict() == {False: 11, True: 1}
    assert ((flagged.bin_end - flagged.bin_start) > 0).all()


def test_store_has_a_folder_per_feature(spark, sf_tiny, tmp_path):
    out = str(tmp_path / "store")
    built = profile_store.build_profile(spark, sf_tiny, out).toPandas().set_index("feature")
    assert set(os.listdir(out)) == {"counts", "histograms", "samples", "summary", "row_sample"}
    log = tables.impressions(spark, sf_tiny).toPandas()
    price = profile_store.load_histogram(spark, out, "price_usd")
    assert len(price.inputFiles()) >= 1 and price.toPandas()["count"].sum() == log.price_usd.notna().sum()
    clicks = profile_store.load_histogram(spark, out, "click_bool").toPandas().groupby("value").count_rows.sum()
    assert clicks.to_dict() == log.click_bool.value_counts().to_dict()
    assert built.loc["click_bool", "kind"] == "discrete" and built.loc["price_usd", "store"] == "histogram"
    sample = profile_store.load_sample(spark, out, "price_usd").toPandas()
    assert len(sample) == built.loc["price_usd", "sample_rows"] == 100
    assert profile_store.load_histogram(spark, out, "no_such") is None
    assert "price_usd" in profile_store.list_features(spark, out, with_histogram=True)


def test_shares_given_click(spark, sf_tiny):
    log = tables.impressions(spark, sf_tiny).toPandas()
    got = jobs.share_given_click(spark, sf_tiny).toPandas()
    shares = log.groupby("click_bool").size() / len(log) * 100
    for r in got.itertuples():
        n = ((log.prop_starrating == r.prop_starrating) & (log.click_bool == r.click_bool) & (log.booking_bool == r.booking_bool)).sum()
        assert r.count_rows == n
        assert r.adjusted_proportion == pytest.approx(100 * n / len(log) / shares[r.click_bool])
