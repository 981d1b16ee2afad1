"""Each job agrees with its DuckDB statement on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from rankfeat.plans import duckdb_sql as sql
from rankfeat.plans import jobs
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = {
    "filter_outcome": (jobs.filter_outcome, sql.CLICKED_NOT_BOOKED_SQL),
    "threshold_outliers": (jobs.threshold_outliers, sql.PRICE_ABOVE_LIMIT_SQL),
    "mad_filter": (jobs.mad_filter, sql.PRICE_MAD_MASK_SQL),
    "mad_filter_multi": (jobs.mad_filter_multi, sql.MONEY_MAD_MASK_SQL),
    "modified_zscore_filter": (jobs.modified_zscore_filter, sql.PRICE_MODIFIED_ZSCORE_SQL),
    "impute_group_mean": (jobs.impute_group_mean, sql.PRICE_HOTEL_MEAN_FILL_SQL),
    "impute_group_median": (jobs.impute_group_median, sql.HOTEL_MEDIAN_FILL_SQL),
    "impute_mean": (jobs.impute_mean, sql.USER_PRICE_MEAN_FILL_SQL),
    "impute_median": (jobs.impute_median, sql.DISTANCE_MEDIAN_FILL_SQL),
    "competitor_rates": (jobs.competitor_rates, sql.COMPETITOR_RATE_COUNTS_SQL),
    "competitor_availability": (jobs.competitor_availability, sql.COMPETITOR_AVAILABILITY_COUNTS_SQL),
    "competitor_price_diff": (jobs.competitor_price_diff, sql.COMPETITOR_PRICE_GAP_SQL),
    "location_scores": (jobs.location_scores, sql.LOCATION_SCORE_SCALING_SQL),
    "zscore": (jobs.zscore, sql.PRICE_ZSCORE_SQL),
    "minmax": (jobs.minmax, sql.PRICE_MINMAX_SQL),
    "relevance_label": (jobs.relevance_label, sql.RELEVANCE_GRADE_SQL),
    "outcome_labels": (jobs.outcome_labels, sql.OUTCOME_LABELS_SQL),
    "hotel_engagement": (jobs.hotel_engagement, sql.HOTEL_ENGAGEMENT_SQL),
    "query_missing_position": (jobs.query_missing_position, sql.SEARCH_MISSING_POSITION_SQL),
    "search_time": (jobs.search_time, sql.SEARCH_CALENDAR_SQL),
    "holiday_flag": (jobs.holiday_flag, sql.HOLIDAY_FLAG_SQL),
    "checkin_time": (jobs.checkin_time, sql.CHECKIN_CALENDAR_SQL),
    "search_context": (jobs.search_context, sql.SEARCH_CONTEXT_SQL),
    "price_tier": (jobs.price_tier, sql.PRICE_TIER_SQL),
    "user_history_flags": (jobs.user_history_flags, sql.USER_HISTORY_FLAGS_SQL),
    "user_history_gaps": (jobs.user_history_gaps, sql.USER_HISTORY_GAPS_SQL),
    "relative_price": (jobs.relative_price, sql.PRICE_WITHIN_SEARCH_SQL),
    "select_columns": (jobs.select_columns, sql.MONEY_COLUMNS_SQL),
    "hotel_rolling": (jobs.hotel_rolling, sql.HOTEL_WEEK_ROLLING_SQL),
    "click_tier_share": (jobs.click_tier_share, sql.CLICK_TIER_SHARE_SQL),
    "click_entropy": (jobs.click_entropy, sql.CLICK_TIER_ENTROPY_SQL),
    "rank_results": (jobs.rank_results, sql.RANKED_SCORES_SQL),
    "ndcg_at_k": (jobs.ndcg_at_k, sql.RUN_NDCG_SQL),
    "describe_columns": (jobs.describe_columns, sql.PRICE_DESCRIBE_SQL),
    "histogram": (jobs.histogram, sql.PRICE_HISTOGRAM_SQL),
    "outcome_share": (jobs.outcome_share, sql.STAR_OUTCOME_SHARE_SQL),
    "daily_outcomes": (jobs.daily_outcomes, sql.DAILY_OUTCOMES_SQL),
    "unpivot_metrics": (jobs.unpivot_metrics, sql.DAILY_OUTCOMES_LONG_SQL),
    "stack_before_after": (jobs.stack_before_after, sql.PRICE_BEFORE_AFTER_SQL),
    "pivot_before_after": (jobs.pivot_before_after, sql.PRICE_BEFORE_AFTER_COUNTS_SQL),
    "box_stats": (jobs.box_stats, sql.PRICE_BOX_STATS_SQL),
    "displayed_order_ndcg": (jobs.displayed_order_ndcg, sql.DISPLAYED_ORDER_NDCG_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    from tests.conftest import data_root
    import os

    data_dir = os.path.join(data_root(), folder)
    job, statement = CASES[name]
    actual = job(spark, data_dir).toPandas()
    expected = duck_for(data_dir).execute(statement).df()
    assert_same_rows(actual, expected)
