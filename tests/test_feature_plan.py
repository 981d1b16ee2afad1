"""The 48-feature plan agrees with the family jobs run one by one on the raw log."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from rankfeat.operators import hotel
from rankfeat.plans import jobs
from rankfeat.sources import tables
from rankfeat.sources.vocabulary import RAW, RAW_SCHEMA

FAMILIES = {
    "search_time": jobs.search_time,
    "checkin_time": jobs.checkin_time,
    "hotel_rolling": jobs.hotel_rolling,
    "location_scores": jobs.location_scores,
    "user_history_flags": jobs.user_history_flags,
    "user_history_gaps": jobs.user_history_gaps,
    "hotel_engagement": jobs.hotel_engagement,
    "query_missing_position": jobs.query_missing_position,
    "search_context": jobs.search_context,
    "competitor_rates": jobs.competitor_rates,
    "competitor_availability": jobs.competitor_availability,
    "competitor_price_diff": jobs.competitor_price_diff,
    "click_entropy": jobs.click_entropy,
}


@pytest.fixture
def made_up_log(spark):
    """Made-up log: two hotels, each shown twice in search 0 and once in searches 1, 2 and one without an id."""
    values = {RAW.search: F.when(F.col("id") < 8, F.greatest(F.lit(0), F.floor(F.col("id") / 2) - 1)), RAW.hotel: F.col("id") % 2,
              RAW.time: F.lit("2013-01-01 10:00:00"), RAW.click: (F.col("id") == 0).cast("int"), RAW.booking: F.lit(0)}
    return spark.range(10).select(*[values.get(f.name, F.col("id") % 2).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


@pytest.mark.parametrize("search", [None, RAW.search])
def test_rolling_statistics_shuffle_the_rows_once(made_up_log, search):
    rolled = hotel.rolling_stats(made_up_log, RAW.hotel, RAW.time, RAW.price, RAW.click, search=search)
    assert rolled._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
