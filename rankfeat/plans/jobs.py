"""Table jobs: each function reads the tables of a data folder and returns one result.

Every job has the signature ``(spark, data_dir) -> DataFrame`` and runs over the whole
tables.  Parameters that a team would vary are keyword arguments with the documented
defaults.  Jobs that write tables put them under the session's shared checkpoint folder.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rankfeat.functions import calendar, columns
from rankfeat.operators import clean, hotel, profile, ranking, reshape, sample, search, select
from rankfeat.operators.stats import attach
from rankfeat.plans import features as feature_plans
from rankfeat.session import run_dir
from rankfeat.sources import tables
from rankfeat.sources.vocabulary import FEATURE, RAW, RAW_COLUMNS, load_column_map

log = logging.getLogger(__name__)

MONEY_COLUMNS = ("price_usd", "visitor_hist_adr_usd", "gross_bookings_usd", "prop_log_historical_price")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.impressions(spark, data_dir)


# --- projections and filters -------------------------------------------------------------

def filter_outcome(spark: SparkSession, data_dir: str, click: int | str = 1,
                   booking: int | str = 0) -> DataFrame:
    """Impressions with a given click and booking status (default: clicked, not booked)."""
    return select.filter_outcome(_log(spark, data_dir), RAW.click, RAW.booking, click, booking)


def filter_target(spark: SparkSession, data_dir: str, grade: int = 5) -> DataFrame:
    """Impressions of one relevance grade: 5 booked (the default), 1 clicked only, 0 neither."""
    return select.filter_target(_log(spark, data_dir), RAW.click, RAW.booking, grade)


def threshold_outliers(spark: SparkSession, data_dir: str, limit: float = 100.0,
                       drop: bool = False) -> DataFrame:
    """Every impression with ``is_outlier = price_usd > limit``."""
    return clean.threshold_outliers(_log(spark, data_dir), RAW.price, limit, drop)


def select_columns(spark: SparkSession, data_dir: str, pattern: str = "usd") -> DataFrame:
    """The money columns: names containing ``usd``."""
    return select.select_columns(_log(spark, data_dir), pattern)


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric column of the log, flags and ids included, in table order."""
    return select.select_columns(_log(spark, data_dir), numeric=True)


def limit_rows(spark: SparkSession, data_dir: str, n: int = 100_000) -> DataFrame:
    """A repeatable development subset: the first ``n`` rows ordered by all columns."""
    df = select.limit_rows(_log(spark, data_dir), n, order_cols=RAW_COLUMNS)
    lead = ["srch_id", "prop_id", "position"]
    return df.select(*lead, *[c for c in RAW_COLUMNS if c not in lead])


# Identifying and outcome columns lead the conformed log; the rest keep file order.
CONFORMED_LEAD = ("search_id", "search_timestamp", "site_id", "hotel_id", "display_price", "display_position",
                  "was_clicked", "was_booked", "booking_cost")


def conform_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log renamed to the feature vocabulary and cast to its narrow types."""
    entries = load_column_map(tables.column_map(spark, data_dir))
    df = select.conform_vocabulary(_log(spark, data_dir), entries)
    lead = [c for c in CONFORMED_LEAD if c in df.columns]
    return df.select(*lead, *[c for c in df.columns if c not in lead])


# --- cleaning and scaling ----------------------------------------------------------------

def mad_filter(spark: SparkSession, data_dir: str, z_thresh: float = 3.5) -> DataFrame:
    """Prices farther than ``z`` MADs from the median masked to null."""
    return clean.mad_filter(_log(spark, data_dir), RAW.price, z_thresh)


def mad_filter_multi(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """The MAD mask on the four money columns, in place."""
    return clean.mad_filter_multi(_log(spark, data_dir), list(MONEY_COLUMNS), threshold)


def approx_mad_filter(spark: SparkSession, data_dir: str, z_thresh: float = 3.5) -> DataFrame:
    """The price MAD mask with approximate median and MAD."""
    return clean.approx_mad_filter(_log(spark, data_dir), RAW.price, z_thresh)


def modified_zscore_filter(spark: SparkSession, data_dir: str, threshold: float = 3.5) -> DataFrame:
    """Prices masked and flagged by the modified z-score; the outlier count is reported
    through the ``price_usd_outliers`` observation when the result is computed."""
    return clean.modified_zscore_filter(
        _log(spark, data_dir), RAW.price, threshold, observation=Observation("price_usd_outliers")
    )


def impute_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing prices filled with the hotel's mean price."""
    return clean.impute_group_mean(_log(spark, data_dir), [RAW.hotel], RAW.price)


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing review scores and historical prices filled with the hotel's median."""
    return clean.impute_group_median(_log(spark, data_dir), [RAW.hotel], [RAW.review_score, RAW.log_hist_price])


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing visitor history prices filled with the table mean."""
    return clean.impute_mean(_log(spark, data_dir), [RAW.user_price])


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing origin-destination distances filled with the table median."""
    return clean.impute_median(_log(spark, data_dir), [RAW.distance])


def zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price standardized over the whole table."""
    return clean.zscore(_log(spark, data_dir), RAW.price)


def minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price scaled to [0, 1] over the whole table."""
    return clean.minmax(_log(spark, data_dir), RAW.price)


def location_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled and standardized location scores with their means and difference."""
    df = _log(spark, data_dir).select(RAW.search, RAW.hotel, RAW.position, RAW.location1, RAW.location2)
    return clean.location_scores(df, RAW.location1, RAW.location2)


def feature_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log, square-root and 50-bin variants of the price."""
    return clean.feature_variants(_log(spark, data_dir), RAW.price, bins=50)


# --- row features ------------------------------------------------------------------------

def competitor_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log(spark, data_dir).withColumns(columns.competitor_rate_columns(RAW.comp_rates))


def competitor_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log(spark, data_dir).withColumns(columns.competitor_availability_columns(RAW.comp_invs))


def competitor_price_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log(spark, data_dir).withColumns(columns.competitor_price_diff_columns(RAW.comp_diffs))


def relevance_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log(spark, data_dir).withColumn("target", columns.relevance(RAW.click, RAW.booking))


def outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log(spark, data_dir).withColumns(columns.outcome_label_columns(RAW.click, RAW.booking))


def search_time(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _log(spark, data_dir).select(RAW.search, RAW.hotel, RAW.position, RAW.time)
    return df.withColumns(calendar.search_time_columns(RAW.time))


def holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log(spark, data_dir).withColumns(calendar.holiday_flag_column(RAW.time))


def checkin_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log(spark, data_dir).withColumns(calendar.checkin_columns(RAW.time, RAW.booking_window))


def search_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log(spark, data_dir).withColumns(columns.search_context_columns(RAW))


def price_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log(spark, data_dir).withColumn("price_tier", columns.price_tier(RAW.price))


def user_history_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log(spark, data_dir).withColumns(columns.user_history_flag_columns(RAW))


def user_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log(spark, data_dir).withColumns(columns.user_history_gap_columns(RAW))


# --- group and window features -----------------------------------------------------------

def hotel_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _log(spark, data_dir)
    out = hotel.hotel_engagement(df, RAW.hotel, RAW.click, RAW.booking, RAW.position)
    return out.select(*df.columns, "click_prob", "booking_prob", "hotel_avg_position", "hotel_position_std")


def query_missing_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.query_missing_position(_log(spark, data_dir), RAW.search, RAW.position)


def relative_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.relative_price(_log(spark, data_dir), RAW.search, RAW.price, RAW.adults, RAW.children)


def hotel_rolling(spark: SparkSession, data_dir: str, window_days: int = 7) -> DataFrame:
    df = _log(spark, data_dir)
    out = hotel.hotel_rolling(df, RAW.hotel, RAW.time, RAW.price, RAW.click, window_days)
    return out.select(*df.columns, "rolling_mean_price", "rolling_std_price", "rolling_click_rate")


def click_tier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotel.click_tier_share(_log(spark, data_dir), RAW.hotel, RAW.price, RAW.click)


def click_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _log(spark, data_dir)
    out = hotel.click_entropy(df, RAW.hotel, RAW.price, RAW.click)
    return out.select(*df.columns, "price_tier", "click_entropy_price_tier")


# --- feature jobs ------------------------------------------------------------------------

def _write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row identifiers and the 48 ranking features, as a plan that nothing is written for."""
    feats = feature_plans.build_features(conform_vocabulary(spark, data_dir), FEATURE)
    return feats.select(FEATURE.search, FEATURE.hotel, FEATURE.position, *feature_plans.FEATURE_COLUMNS)


def _written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh run folder and read back, for steps that read it repeatedly."""
    path = run_dir(df.sparkSession, job)
    _write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def build_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The 48 ranking features on the conformed log, written as Parquet (54 + 48 columns).

    Returns the written table projected onto the row identifiers and the features.
    """
    conformed = conform_vocabulary(spark, data_dir)
    feats = feature_plans.build_features(conformed, FEATURE)
    path = output_dir or run_dir(spark, "build_features")
    _write_parquet(feats, path)
    written = spark.read.parquet(path)
    return written.select(FEATURE.search, FEATURE.hotel, FEATURE.position, *feature_plans.FEATURE_COLUMNS)


def clean_and_build(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                    z_thresh: float = 3.5, limit: int | None = None) -> DataFrame:
    """Conform, mask outlier prices, fill gaps with the hotel mean, then add the features
    (which read the uncleaned price).  Writes all 104 columns as Parquet."""
    conformed = conform_vocabulary(spark, data_dir)
    masked = clean.mad_filter(conformed, FEATURE.price, z_thresh)
    imputed = clean.impute_group_mean(masked, [FEATURE.hotel], f"{FEATURE.price}_mad_filtered")
    if limit is not None:
        imputed = select.limit_rows(imputed, limit)
    feats = feature_plans.build_features(_written(imputed, "cleaned_log"), FEATURE)
    path = output_dir or run_dir(spark, "clean_and_build")
    _write_parquet(feats, path)
    written = spark.read.parquet(path)
    cleaned = [f"{FEATURE.price}_mad_filtered", f"{FEATURE.price}_mad_filtered_mean_imputed"]
    return written.select(FEATURE.search, FEATURE.hotel, FEATURE.position, FEATURE.price, *cleaned,
                          *feature_plans.FEATURE_COLUMNS)


def impute_and_build(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                     filter_outliers: bool = True) -> DataFrame:
    """Mask outliers in four money columns, fill gaps by hotel median, table mean and table
    median, then add the features over the cleaned raw columns.  Writes Parquet."""
    df = _log(spark, data_dir)
    if filter_outliers:
        df = clean.mad_filter_multi(df, [RAW.price, RAW.user_price, RAW.log_hist_price, RAW.booking_cost], 3.0)
        df = _written(df, "masked_log")
    df = clean.impute_group_median(df, [RAW.hotel], [RAW.review_score, RAW.log_hist_price])
    df = clean.impute_mean(df, [RAW.user_price])
    df = clean.impute_median(df, [RAW.distance])
    feats = feature_plans.build_features(_written(df, "cleaned_log"), RAW)
    path = output_dir or run_dir(spark, "impute_and_build")
    _write_parquet(feats, path)
    written = spark.read.parquet(path)
    cleaned = [RAW.price, RAW.user_price, RAW.log_hist_price, RAW.booking_cost, RAW.review_score, RAW.distance]
    return written.select(RAW.search, RAW.hotel, RAW.position,
                          *[F.col(c).cast("double").alias(c) for c in cleaned],
                          *feature_plans.FEATURE_COLUMNS)


# --- profiling ---------------------------------------------------------------------------

def _numeric(df: DataFrame) -> list[str]:
    return profile.numeric_columns(df, exclude=[RAW.time])


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.with_labels(_log(spark, data_dir), RAW.click, RAW.booking)


def _value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per value of every numeric column, written once since statistics read them repeatedly."""
    df = _log(spark, data_dir)
    return _written(profile.value_counts(df, _numeric(df)), "value_counts")


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric column summarised in one row, rounded to 3 places."""
    return profile.summary_from_counts(_value_counts(spark, data_dir), moments="population", digits=3)


def feature_summary_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unrounded summary with skew and kurtosis over the sample deviation."""
    return profile.summary_from_counts(_value_counts(spark, data_dir), moments="sample", digits=None)


def summary_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality flags over the unrounded summary."""
    return profile.summary_alerts(feature_summary_moments(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, nulls, mean, deviation, min, nearest-rank quartiles and max of each numeric column."""
    return profile.describe_from_counts(_value_counts(spark, data_dir))


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column description with sketched quartiles."""
    df = _log(spark, data_dir)
    return profile.describe(df, _numeric(df), approx=True)


def classify_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discrete or continuous, per numeric column."""
    df = _log(spark, data_dir)
    return profile.classify(df, _numeric(df))


def discrete_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per value and outcome label of every discrete column."""
    df = _labelled(spark, data_dir)
    return profile.discrete_counts(df, profile.discrete_columns(df, _numeric(df)))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched distinct counts of every numeric column."""
    df = _log(spark, data_dir)
    return profile.approx_distinct(df, _numeric(df))


def histogram(spark: SparkSession, data_dir: str, bins: int | None = None) -> DataFrame:
    """Equal-width price histogram (Sturges' bin count by default)."""
    return profile.histogram(_log(spark, data_dir), RAW.price, bins)


def histogram_by_target(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    return profile.histogram_by_target(_labelled(spark, data_dir), RAW.price, bins)


def histogram_percent(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    return profile.histogram_percent(_labelled(spark, data_dir), RAW.price, bins)


def histogram_by_flag(spark: SparkSession, data_dir: str, bins: int = 30, z_thresh: float = 3.5) -> DataFrame:
    """Price counts in round bins, split by the MAD outlier test."""
    df = _log(spark, data_dir).select(RAW.price)
    stats = clean.mad_stats(df, [RAW.price])
    x = F.col(RAW.price).cast("double")
    flagged = attach(df, stats).withColumn(
        "__flag", F.abs(x - F.col(f"{RAW.price}__m")) > F.lit(z_thresh) * F.col(f"{RAW.price}__mad"))
    return profile.histogram_by_flag(flagged, RAW.price, F.col("__flag"), bins)


def histogram_multi(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    cols = [RAW.price, RAW.booking_window, RAW.adults]
    return profile.histogram_multi(_log(spark, data_dir), cols, bins, normalize=True)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _labelled(spark, data_dir).select("target_label", F.col(RAW.price).cast("double").alias("value"))
    return profile.box_from_counts(_written(profile.grouped_counts(rows, []), "price_counts"), ["group"])


def outcome_share(spark: SparkSession, data_dir: str, category: str = "prop_starrating") -> DataFrame:
    return profile.outcome_share(_log(spark, data_dir), category, RAW.click, RAW.booking)


def share_by_booking(spark: SparkSession, data_dir: str, category: str = "prop_starrating") -> DataFrame:
    """Share of impressions per category and booking status, whatever the click status."""
    return profile.share_by_booking(outcome_share(spark, data_dir, category), category, RAW.booking)


def share_given_click(spark: SparkSession, data_dir: str, category: str = "prop_starrating",
                      mode: str = "Given Clicked") -> DataFrame:
    return profile.share_given_click(_log(spark, data_dir), category, RAW.click, RAW.booking, mode)


def daily_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.daily_outcomes(_log(spark, data_dir), RAW.time, RAW.click, RAW.booking)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    return sample.sample_rows(_log(spark, data_dir), n, seed)


def sample_per_feature(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    df = _labelled(spark, data_dir)
    return sample.sample_per_feature(df, _numeric(df), n, seed, key_cols=list(RAW_COLUMNS))


def stack_before_after(spark: SparkSession, data_dir: str, limit: float = 100.0) -> DataFrame:
    return reshape.stack_before_after(_log(spark, data_dir), RAW.price, limit)


def pivot_before_after(spark: SparkSession, data_dir: str, limit: float = 100.0) -> DataFrame:
    return reshape.pivot_before_after(stack_before_after(spark, data_dir, limit))


def unpivot_metrics(spark: SparkSession, data_dir: str, metric: str | None = None) -> DataFrame:
    return reshape.unpivot_metrics(daily_outcomes(spark, data_dir), keep=metric)


def unpivot_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price and its six transformed variants, stacked with the outcome label."""
    df = _labelled(spark, data_dir).select("target_label", RAW.price)
    df = clean.feature_variants(df, RAW.price, bins=50)
    df = clean.minmax(df, RAW.price)
    df = clean.zscore(df, RAW.price)
    df = clean.mad_filter(df, RAW.price)
    return reshape.unpivot_variants(df, RAW.price)


def _variant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct value of every price variant, saved because comparisons read it often."""
    return _written(profile.grouped_counts(unpivot_variants(spark, data_dir), ["variant"]), "variant_counts")


def histogram_by_variant(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Percentage histogram per variant of the price, over all rows and per outcome label."""
    return profile.histogram_by_variant(_variant_counts(spark, data_dir), bins)


def box_stats_by_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics per variant of the price, over all rows and per outcome label."""
    return profile.box_from_counts(_variant_counts(spark, data_dir), ["variant", "group"])


# --- ranking -----------------------------------------------------------------------------

def _relevance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log(spark, data_dir).groupBy(RAW.search, RAW.hotel).agg(
        F.max(columns.relevance(RAW.click, RAW.booking)).alias("rel"))


def rank_results(spark: SparkSession, data_dir: str, run_id: str | None = None, top_k: int | None = None,
                 output_dir: str | None = None) -> DataFrame:
    """Hotels ranked per search by each run's score, written as one CSV per run."""
    scores = tables.model_scores(spark, data_dir)
    if run_id is not None:
        scores = scores.where(F.col("run_id") == run_id)
    ranked = ranking.rank_by_score(scores, ["run_id", RAW.search], RAW.hotel, "score", top_k)
    ranking.write_submissions(ranked, output_dir or run_dir(spark, "rank_results"))
    return ranked.select("run_id", RAW.search, RAW.hotel, "score", F.col("rank").cast("int"))


def ndcg_at_k(spark: SparkSession, data_dir: str, k: int = ranking.DEFAULT_K,
              output_dir: str | None = None) -> DataFrame:
    """NDCG@k per run and search; the mean per run over searches where it is defined is
    written beside it (``mean_per_run``) and logged."""
    scores = tables.model_scores(spark, data_dir)
    ranked = ranking.rank_by_score(scores, ["run_id", RAW.search], RAW.hotel, "score")
    out = ranking.ndcg_at_k(ranked, _relevance_table(spark, data_dir), [RAW.search, RAW.hotel], "run_id",
                            RAW.search, k)
    path = output_dir or run_dir(spark, "ndcg_at_k")
    out.write.mode("overwrite").parquet(os.path.join(path, "per_search"))
    per_search = spark.read.parquet(os.path.join(path, "per_search"))
    _report_means(ranking.mean_ndcg(per_search, ["run_id"]), os.path.join(path, "mean_per_run"))
    return per_search.select("run_id", RAW.search, "dcg", "idcg", "ndcg")


def _report_means(means: DataFrame, path: str) -> None:
    """Write a small table of mean NDCG and log each of its rows."""
    means.write.mode("overwrite").parquet(path)
    for row in means.sparkSession.read.parquet(path).collect():
        log.info("mean ndcg %s", row.asDict())


def displayed_order_ndcg(spark: SparkSession, data_dir: str, k: int = ranking.DEFAULT_K,
                         output_dir: str | None = None) -> DataFrame:
    """NDCG@k of the displayed order per search, with the search's randomisation flag; the
    mean for randomised and for ordered searches is written beside it and logged."""
    df = _log(spark, data_dir).withColumn("__rel", columns.relevance(RAW.click, RAW.booking))
    out = ranking.displayed_order_ndcg(df, RAW.search, RAW.position, RAW.hotel, "__rel", RAW.randomized, k)
    path = output_dir or run_dir(spark, "displayed_order_ndcg")
    out.write.mode("overwrite").parquet(os.path.join(path, "per_search"))
    per_search = spark.read.parquet(os.path.join(path, "per_search"))
    _report_means(ranking.mean_ndcg(per_search, [RAW.randomized]), os.path.join(path, "mean_by_randomised"))
    return per_search


def compare_runs(spark: SparkSession, data_dir: str, k: int = ranking.DEFAULT_K) -> DataFrame:
    """Every pair of model runs compared by NDCG@k on the searches that both ranked."""
    scores = tables.model_scores(spark, data_dir)
    ranked = ranking.rank_by_score(scores, ["run_id", RAW.search], RAW.hotel, "score")
    ndcg = _written(ranking.ndcg_at_k(ranked, _relevance_table(spark, data_dir), [RAW.search, RAW.hotel], "run_id",
                                      RAW.search, k), "compared_runs")
    searches = _log(spark, data_dir).groupBy(RAW.search).agg(F.max(RAW.randomized).alias(RAW.randomized))
    return ranking.compare_runs(ndcg, searches, scores.select("run_id").distinct(), "run_id", RAW.search, RAW.randomized)


def check_submission(spark: SparkSession, data_dir: str, modulus: int = 5) -> DataFrame:
    """Problems of each run's submission, which should rank exactly the hotels shown in held-out
    searches (their id is a multiple of ``modulus``)."""
    shown = _log(spark, data_dir).where(F.col(RAW.search) % modulus == 0)
    return ranking.submission_problems(tables.model_scores(spark, data_dir), shown, "run_id", RAW.search, RAW.hotel)
