"""The same results as the table jobs, stated in DuckDB SQL over views named after the
tables.  They are independent statements of what each job returns, used to check the
Spark plans on small data; several are deliberately brute force (bin edges by enumeration,
quantiles by sorted lists)."""

from __future__ import annotations

from rankfeat.functions.calendar import us_federal_holidays
from rankfeat.sources.vocabulary import RAW_COLUMNS, RAW_TYPES

_HOLIDAYS = ", ".join(f"DATE '{d.isoformat()}'" for d in us_federal_holidays())
_NUMERIC = [c for c in RAW_COLUMNS if c != "date_time"]
_INTEGRAL = {c for c in _NUMERIC if RAW_TYPES[c].typeName() in ("byte", "short", "integer", "long")}

CLICKED_NOT_BOOKED_SQL = """
SELECT * FROM search_impressions WHERE click_bool = 1 AND booking_bool = 0
"""

PRICE_ABOVE_LIMIT_SQL = """
SELECT *, CAST(price_usd AS DOUBLE) > 100 AS is_outlier FROM search_impressions
"""

PRICE_MAD_MASK_SQL = """
WITH m AS (SELECT median(CAST(price_usd AS DOUBLE)) AS m FROM search_impressions),
     d AS (SELECT any_value(m.m) AS m, median(abs(CAST(price_usd AS DOUBLE) - m.m)) AS mad
           FROM search_impressions, m)
SELECT s.*,
       CASE WHEN abs(CAST(s.price_usd AS DOUBLE) - d.m) <= 3.5 * d.mad THEN CAST(s.price_usd AS DOUBLE) END
         AS price_usd_mad_filtered
FROM search_impressions s, d
"""


def _money_mad_sql() -> str:
    cols = ["price_usd", "visitor_hist_adr_usd", "gross_bookings_usd", "prop_log_historical_price"]
    meds = ", ".join(f"median(CAST({c} AS DOUBLE)) AS m_{c}" for c in cols)
    mads = ", ".join(f"any_value(m.m_{c}) AS m_{c}, median(abs(CAST({c} AS DOUBLE) - m.m_{c})) AS d_{c}" for c in cols)
    repl = ", ".join(
        f"CASE WHEN abs(CAST(s.{c} AS DOUBLE) - d.m_{c}) <= 3.0 * d.d_{c} THEN CAST(s.{c} AS DOUBLE) END AS {c}"
        for c in cols)
    return f"""
WITH m AS (SELECT {meds} FROM search_impressions),
     d AS (SELECT {mads} FROM search_impressions, m)
SELECT {repl}, s.* EXCLUDE ({", ".join(cols)})
FROM search_impressions s, d
"""


MONEY_MAD_MASK_SQL = _money_mad_sql()

PRICE_MODIFIED_ZSCORE_SQL = """
WITH st AS (SELECT median(CAST(price_usd AS DOUBLE)) AS med, median(abs(CAST(price_usd AS DOUBLE))) AS d
            FROM search_impressions)
SELECT s.*,
       0.6745 * abs(CAST(s.price_usd AS DOUBLE) - st.med) > 3.5 * st.d AS price_usd_is_outlier,
       CASE WHEN NOT (0.6745 * abs(CAST(s.price_usd AS DOUBLE) - st.med) > 3.5 * st.d)
            THEN CAST(s.price_usd AS DOUBLE) END AS price_usd_mad_filtered
FROM search_impressions s, st
"""

PRICE_HOTEL_MEAN_FILL_SQL = """
WITH g AS (SELECT prop_id, avg(CAST(price_usd AS DOUBLE)) AS g FROM search_impressions GROUP BY prop_id)
SELECT s.*, coalesce(CAST(s.price_usd AS DOUBLE), g.g) AS price_usd_mean_imputed
FROM search_impressions s LEFT JOIN g ON s.prop_id IS NOT DISTINCT FROM g.prop_id
"""

HOTEL_MEDIAN_FILL_SQL = """
WITH g AS (SELECT prop_id, median(CAST(prop_review_score AS DOUBLE)) AS r,
                  median(CAST(prop_log_historical_price AS DOUBLE)) AS h
           FROM search_impressions GROUP BY prop_id)
SELECT coalesce(CAST(s.prop_review_score AS DOUBLE), g.r) AS prop_review_score,
       coalesce(CAST(s.prop_log_historical_price AS DOUBLE), g.h) AS prop_log_historical_price,
       s.* EXCLUDE (prop_review_score, prop_log_historical_price)
FROM search_impressions s LEFT JOIN g ON s.prop_id IS NOT DISTINCT FROM g.prop_id
"""

USER_PRICE_MEAN_FILL_SQL = """
WITH g AS (SELECT avg(CAST(visitor_hist_adr_usd AS DOUBLE)) AS g FROM search_impressions)
SELECT coalesce(CAST(s.visitor_hist_adr_usd AS DOUBLE), g.g) AS visitor_hist_adr_usd,
       s.* EXCLUDE (visitor_hist_adr_usd)
FROM search_impressions s, g
"""

DISTANCE_MEDIAN_FILL_SQL = """
WITH g AS (SELECT median(CAST(orig_destination_distance AS DOUBLE)) AS g FROM search_impressions)
SELECT coalesce(CAST(s.orig_destination_distance AS DOUBLE), g.g) AS orig_destination_distance,
       s.* EXCLUDE (orig_destination_distance)
FROM search_impressions s, g
"""


def _count_sql(template: str) -> str:
    return "CAST(" + " + ".join(f"coalesce(CAST({template.format(i=i)} AS INT), 0)" for i in range(1, 9)) + " AS INT)"


COMPETITOR_RATE_COUNTS_SQL = f"""
SELECT *,
       {_count_sql("comp{i}_rate = 1")} AS num_comp_cheaper,
       {_count_sql("comp{i}_rate = 0")} AS num_comp_same_price,
       {_count_sql("comp{i}_rate = -1")} AS num_comp_more_expensive,
       {_count_sql("comp{i}_rate IS NOT NULL")} AS num_valid_comp_rate
FROM search_impressions
"""

COMPETITOR_AVAILABILITY_COUNTS_SQL = f"""
SELECT *,
       {_count_sql("comp{i}_inv = 1")} AS num_competitor_unavailable,
       {_count_sql("comp{i}_inv IS NOT NULL")} AS num_valid_comp_inv
FROM search_impressions
"""

_DIFFS = "[" + ", ".join(f"CAST(comp{i}_rate_percent_diff AS DOUBLE)" for i in range(1, 9)) + "]"

COMPETITOR_PRICE_GAP_SQL = f"""
SELECT *, list_avg({_DIFFS}) AS mean_comp_price_diff_pct, list_max({_DIFFS}) AS max_comp_price_diff_pct
FROM search_impressions
"""

LOCATION_SCORE_SCALING_SQL = """
WITH v AS (SELECT srch_id, prop_id, position, prop_location_score1, prop_location_score2,
                  CAST(prop_location_score1 AS DOUBLE) AS a, CAST(prop_location_score2 AS DOUBLE) AS b
           FROM search_impressions),
     st AS (SELECT min(a) AS alo, max(a) AS ahi, avg(a) AS am, stddev_samp(a) AS asd,
                   min(b) AS blo, max(b) AS bhi, avg(b) AS bm, stddev_samp(b) AS bsd FROM v),
     z AS (SELECT v.*, (a - alo) / nullif(ahi - alo, 0) AS an, (b - blo) / nullif(bhi - blo, 0) AS bn,
                  (a - am) / nullif(asd, 0) AS az, (b - bm) / nullif(bsd, 0) AS bz FROM v, st)
SELECT srch_id, prop_id, position, prop_location_score1, prop_location_score2,
       an AS location_score_primary_norm, bn AS location_score_secondary_norm,
       az AS location_score_primary_zscore, bz AS location_score_secondary_zscore,
       CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN (an + bn) / 2 END AS location_score_mean_norm,
       CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN (az + bz) / 2 END AS location_score_mean_std,
       a - b AS location_score_diff
FROM z
"""

PRICE_ZSCORE_SQL = """
WITH st AS (SELECT avg(CAST(price_usd AS DOUBLE)) AS m, stddev_samp(CAST(price_usd AS DOUBLE)) AS sd
            FROM search_impressions)
SELECT s.*, (CAST(s.price_usd AS DOUBLE) - st.m) / nullif(st.sd, 0) AS price_usd_zscore
FROM search_impressions s, st
"""

PRICE_MINMAX_SQL = """
WITH st AS (SELECT min(CAST(price_usd AS DOUBLE)) AS lo, max(CAST(price_usd AS DOUBLE)) AS hi
            FROM search_impressions)
SELECT s.*, (CAST(s.price_usd AS DOUBLE) - st.lo) / nullif(st.hi - st.lo, 0) AS price_usd_norm
FROM search_impressions s, st
"""

_GRADE = "CAST(CASE WHEN booking_bool = 1 THEN 5 WHEN click_bool = 1 THEN 1 ELSE 0 END AS INT)"
_LABEL = (f"CASE {_GRADE} WHEN 0 THEN 'Not Clicked' WHEN 1 THEN 'Clicked' WHEN 5 THEN 'Booked' "
          "ELSE 'Unknown' END")

RELEVANCE_GRADE_SQL = f"""
SELECT *, {_GRADE} AS target FROM search_impressions
"""

OUTCOME_LABELS_SQL = f"""
SELECT *, {_GRADE} AS target, {_LABEL} AS target_label,
       CASE WHEN click_bool = 1 THEN 'Clicked' ELSE 'Not Clicked' END AS click_label,
       CASE WHEN booking_bool = 1 THEN 'Booked' ELSE 'Not Booked' END AS book_label
FROM search_impressions
"""

HOTEL_ENGAGEMENT_SQL = """
WITH g AS (SELECT prop_id,
                  coalesce(sum(click_bool), 0) / count(*) AS click_prob,
                  coalesce(sum(booking_bool), 0) / count(*) AS booking_prob,
                  avg(CAST(position AS DOUBLE)) AS hotel_avg_position,
                  stddev_samp(CAST(position AS DOUBLE)) AS hotel_position_std
           FROM search_impressions GROUP BY prop_id)
SELECT s.*, g.click_prob, g.booking_prob, g.hotel_avg_position, g.hotel_position_std
FROM search_impressions s LEFT JOIN g ON s.prop_id IS NOT DISTINCT FROM g.prop_id
"""

SEARCH_MISSING_POSITION_SQL = """
SELECT *, CAST(max(CASE WHEN position IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY srch_id) AS TINYINT)
            AS query_contains_missing_position
FROM search_impressions
"""

SEARCH_CALENDAR_SQL = f"""
SELECT srch_id, prop_id, position, date_time,
       CAST(hour(date_time) AS INT) AS search_hour,
       CAST(isodow(date_time) AS INT) AS search_day_of_week,
       CAST(weekofyear(date_time) AS INT) AS search_week,
       CAST(month(date_time) AS INT) AS search_month,
       CAST(year(date_time) AS INT) AS search_year,
       CAST(date_time AS DATE) AS search_date,
       CAST(coalesce(isodow(date_time) IN (5, 6), false) AS TINYINT) AS is_weekend_search,
       CAST(coalesce(CAST(date_time AS DATE) IN ({_HOLIDAYS}), false) AS TINYINT) AS search_timestamp_is_holiday,
       CASE WHEN hour(date_time) <= 5 THEN 'night' WHEN hour(date_time) <= 11 THEN 'morning'
            WHEN hour(date_time) <= 17 THEN 'afternoon' ELSE 'evening' END AS search_time_of_day
FROM search_impressions
"""

HOLIDAY_FLAG_SQL = f"""
SELECT *, CAST(coalesce(CAST(date_time AS DATE) IN ({_HOLIDAYS}), false) AS TINYINT) AS date_time_is_holiday
FROM search_impressions
"""

CHECKIN_CALENDAR_SQL = f"""
WITH c AS (SELECT *, CAST(date_time AS DATE) + CAST(srch_booking_window AS INT) AS ci FROM search_impressions)
SELECT c.* EXCLUDE (ci), ci AS expected_checkin_date,
       CAST(isodow(ci) AS INT) AS checkin_day_of_week, CAST(day(ci) AS INT) AS checkin_day_of_month,
       CAST(month(ci) AS INT) AS checkin_month,
       CAST(coalesce(isodow(ci) IN (5, 6), false) AS TINYINT) AS checkin_is_weekend,
       CAST(coalesce(ci IN ({_HOLIDAYS}), false) AS TINYINT) AS expected_checkin_date_is_holiday
FROM c
"""

SEARCH_CONTEXT_SQL = """
WITH g AS (SELECT *, CAST(srch_adults_count AS INT) + CAST(srch_children_count AS INT) AS tg
           FROM search_impressions)
SELECT g.* EXCLUDE (tg), tg AS total_guests,
       CASE WHEN srch_length_of_stay < 2 THEN 'short' WHEN srch_length_of_stay < 5 THEN 'medium' ELSE 'long' END
         AS stay_duration_bucket,
       CASE WHEN srch_booking_window < 3 THEN 'last_minute' WHEN srch_booking_window < 14 THEN 'short_term'
            ELSE 'long_term' END AS days_until_checkin_bucket,
       CAST(srch_room_count AS DOUBLE) / CAST(CASE WHEN tg < 1 THEN 1 ELSE tg END AS DOUBLE) AS room_to_guest_ratio
FROM g
"""

PRICE_TIER_SQL = """
SELECT *, CASE WHEN price_usd < 100 THEN 'budget' WHEN price_usd < 300 THEN 'mid' ELSE 'luxury' END AS price_tier
FROM search_impressions
"""

USER_HISTORY_FLAGS_SQL = """
SELECT *, CAST(visitor_hist_adr_usd IS NOT NULL AS TINYINT) AS has_user_price_history,
       CAST(visitor_hist_starrating IS NOT NULL AS TINYINT) AS has_user_rating_history
FROM search_impressions
"""

USER_HISTORY_GAPS_SQL = """
SELECT *, CAST(price_usd AS DOUBLE) - CAST(visitor_hist_adr_usd AS DOUBLE) AS price_diff_vs_user_history,
       CAST(prop_starrating AS DOUBLE) - CAST(visitor_hist_starrating AS DOUBLE) AS star_diff_vs_user_history
FROM search_impressions
"""

PRICE_WITHIN_SEARCH_SQL = """
WITH w AS (
  SELECT *, CAST(price_usd AS DOUBLE) AS p,
         min(CAST(price_usd AS DOUBLE)) OVER s AS lo, max(CAST(price_usd AS DOUBLE)) OVER s AS hi,
         avg(CAST(price_usd AS DOUBLE)) OVER s AS mu, stddev_samp(CAST(price_usd AS DOUBLE)) OVER s AS sd,
         count(price_usd) OVER s AS n,
         rank() OVER (PARTITION BY srch_id ORDER BY CAST(price_usd AS DOUBLE) ASC NULLS LAST) AS r
  FROM search_impressions WINDOW s AS (PARTITION BY srch_id)),
  q AS (
  SELECT *, CASE WHEN p IS NULL THEN NULL WHEN n = 1 THEN 0.0 ELSE (r - 1) / (n - 1) END AS pct FROM w)
SELECT q.* EXCLUDE (p, lo, hi, mu, sd, n, r, pct),
       CASE WHEN p IS NOT NULL THEN (p - lo) / nullif(hi - lo, 0) END AS price_scaled,
       CASE WHEN p IS NOT NULL THEN (p - mu) / nullif(sd, 0) END AS price_zscore,
       pct AS price_percentile,
       CASE WHEN pct IS NOT NULL THEN CAST(least(1 + floor(4 * pct), 4) AS INT) END AS price_bucket,
       p - lo AS price_above_min,
       p / nullif(CAST(srch_adults_count AS INT) + CAST(srch_children_count AS INT), 0) AS price_per_guest
FROM q
"""

MONEY_COLUMNS_SQL = """
SELECT visitor_hist_adr_usd, price_usd, gross_bookings_usd FROM search_impressions
"""

HOTEL_WEEK_ROLLING_SQL = """
SELECT *,
  avg(CAST(price_usd AS DOUBLE)) OVER w AS rolling_mean_price,
  stddev_samp(CAST(price_usd AS DOUBLE)) OVER w AS rolling_std_price,
  avg(CAST(click_bool AS DOUBLE)) OVER w AS rolling_click_rate
FROM search_impressions
WINDOW w AS (PARTITION BY prop_id ORDER BY epoch_us(date_time)
             RANGE BETWEEN 604799999999 PRECEDING AND CURRENT ROW)
"""

_TIER = "CASE WHEN price_usd < 100 THEN 'budget' WHEN price_usd < 300 THEN 'mid' ELSE 'luxury' END"

CLICK_TIER_SHARE_SQL = f"""
WITH c AS (SELECT prop_id, {_TIER} AS price_tier, count(*) AS tier_click_count
           FROM search_impressions WHERE click_bool = 1 AND prop_id IS NOT NULL GROUP BY 1, 2),
     t AS (SELECT prop_id, sum(tier_click_count) AS total_clicks FROM c GROUP BY 1)
SELECT c.prop_id, c.price_tier, c.tier_click_count, CAST(t.total_clicks AS BIGINT) AS total_clicks,
       c.tier_click_count / t.total_clicks AS p
FROM c JOIN t USING (prop_id)
"""

CLICK_TIER_ENTROPY_SQL = f"""
WITH share AS ({CLICK_TIER_SHARE_SQL}),
     e AS (SELECT prop_id, sum(p * log2(1 / p)) AS click_entropy_price_tier FROM share GROUP BY 1)
SELECT s.*, {_TIER} AS price_tier, e.click_entropy_price_tier
FROM search_impressions s LEFT JOIN e ON s.prop_id = e.prop_id
"""

RANKED_SCORES_SQL = """
WITH b AS (SELECT run_id, srch_id, prop_id, max(score) AS score FROM model_scores GROUP BY 1, 2, 3)
SELECT run_id, srch_id, prop_id, score,
       CAST(row_number() OVER (PARTITION BY run_id, srch_id ORDER BY score DESC NULLS LAST, prop_id) AS INT) AS rank
FROM b
"""

RUN_NDCG_SQL = f"""
WITH ranked AS ({RANKED_SCORES_SQL}),
     rel AS (SELECT srch_id, prop_id, max({_GRADE}) AS rel FROM search_impressions GROUP BY 1, 2),
     j AS (SELECT r.run_id, r.srch_id, r.rank, coalesce(rel.rel, 0) AS rel
           FROM ranked r LEFT JOIN rel ON r.srch_id = rel.srch_id AND r.prop_id = rel.prop_id),
     i AS (SELECT *, row_number() OVER (PARTITION BY run_id, srch_id ORDER BY rel DESC) AS irank FROM j),
     g AS (SELECT run_id, srch_id,
                  coalesce(sum(CASE WHEN rank <= 38 THEN (pow(2, rel) - 1) / log2(rank + 1) END), 0) AS dcg,
                  coalesce(sum(CASE WHEN irank <= 38 THEN (pow(2, rel) - 1) / log2(irank + 1) END), 0) AS idcg
           FROM i GROUP BY 1, 2)
SELECT run_id, srch_id, dcg, idcg, CASE WHEN idcg > 0 THEN dcg / idcg END AS ndcg FROM g
"""


def _describe_sql() -> str:
    parts = []
    for c in _NUMERIC:
        x = f"CAST({c} AS DOUBLE)"
        sorted_list = f"list_sort(list({x}) FILTER (WHERE {c} IS NOT NULL))"
        quart = []
        for name, q in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
            quart.append(f"CASE WHEN count({c}) > 0 THEN "
                         f"{sorted_list}[CAST(round({q} * (count({c}) - 1)) AS BIGINT) + 1] END AS {name}")
        parts.append(
            f"SELECT '{c}' AS column_name, count({c}) AS count, count(*) - count({c}) AS null_count, "
            f"avg({x}) AS mean, stddev_samp({x}) AS std, min({x}) AS min, {', '.join(quart)}, max({x}) AS max "
            f"FROM search_impressions")
    return "\nUNION ALL\n".join(parts)


PRICE_DESCRIBE_SQL = _describe_sql()

# Bin indexes by enumeration: the least i whose edge is at or above the value.
PRICE_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(price_usd AS DOUBLE) AS x FROM search_impressions WHERE price_usd IS NOT NULL),
     st AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n,
                   CASE WHEN count(*) <= 1 THEN 1 ELSE CAST(trunc(1 + 3.322 * log10(count(*))) AS INT) END AS b
            FROM v),
     e AS (SELECT i, CASE WHEN i = b THEN hi ELSE lo + i * ((hi - lo) / b) END AS edge
           FROM st, range(0, (SELECT b FROM st) + 1) t(i)),
     idx AS (SELECT v.x, CASE WHEN (SELECT hi = lo FROM st) THEN 0 ELSE
                   (SELECT min(i) FROM e WHERE v.x <= e.edge) END AS i FROM v)
SELECT CAST(i AS INT) AS bin_index, lo + (i - 0.5) * ((hi - lo) / b) AS bin_center,
       count(*) AS count, count(*) / any_value(n) AS rel_freq
FROM idx, st GROUP BY i, lo, hi, b
"""

STAR_OUTCOME_SHARE_SQL = """
SELECT prop_starrating, click_bool, booking_bool, count(*) AS count_rows,
       100.0 * count(*) / (SELECT count(*) FROM search_impressions) AS proportion
FROM search_impressions GROUP BY 1, 2, 3 ORDER BY count_rows DESC
"""

DAILY_OUTCOMES_SQL = """
SELECT CAST(date_time AS DATE) AS date, CAST(coalesce(sum(click_bool), 0) AS BIGINT) AS click_count,
       CAST(coalesce(sum(booking_bool), 0) AS BIGINT) AS book_count
FROM search_impressions GROUP BY 1 ORDER BY 1
"""

DAILY_OUTCOMES_LONG_SQL = f"""
WITH d AS ({DAILY_OUTCOMES_SQL})
SELECT date, 'click_count' AS metric, click_count AS count FROM d
UNION ALL
SELECT date, 'book_count' AS metric, book_count AS count FROM d
"""

PRICE_BEFORE_AFTER_SQL = """
SELECT CAST(price_usd AS DOUBLE) AS value, 'Original (with outliers)' AS dataset_type
FROM search_impressions WHERE price_usd IS NOT NULL
UNION ALL
SELECT CAST(price_usd AS DOUBLE) AS value, 'Cleaned (without outliers)' AS dataset_type
FROM search_impressions WHERE CAST(price_usd AS DOUBLE) < 100
"""

PRICE_BEFORE_AFTER_COUNTS_SQL = f"""
WITH s AS ({PRICE_BEFORE_AFTER_SQL})
SELECT value,
       nullif(count(*) FILTER (WHERE dataset_type = 'Original (with outliers)'), 0) AS original_count,
       nullif(count(*) FILTER (WHERE dataset_type = 'Cleaned (without outliers)'), 0) AS cleaned_count
FROM s GROUP BY value
"""

PRICE_BOX_STATS_SQL = f"""
WITH v AS (SELECT CAST(price_usd AS DOUBLE) AS x, {_LABEL} AS g FROM search_impressions WHERE price_usd IS NOT NULL),
     r AS (SELECT x, g AS grp FROM v UNION ALL SELECT x, 'All' AS grp FROM v),
     q AS (SELECT grp, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
           FROM r GROUP BY grp)
SELECT r.grp AS "group", count(*) AS n, any_value(q.q1) AS q1, any_value(q.median) AS median,
       any_value(q.q3) AS q3, any_value(q.q3 - q.q1) AS iqr,
       min(x) FILTER (WHERE x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(x) FILTER (WHERE x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE x < q.q1 - 1.5 * (q.q3 - q.q1) OR x > q.q3 + 1.5 * (q.q3 - q.q1)) AS outlier_count
FROM r JOIN q USING (grp) GROUP BY r.grp
"""

DISPLAYED_ORDER_NDCG_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM search_impressions),
     r AS (SELECT srch_id, random_bool, {_GRADE} AS rel,
                  row_number() OVER (PARTITION BY srch_id ORDER BY position ASC NULLS LAST, prop_id ASC,
                                     {_GRADE} DESC) AS rank FROM d),
     i AS (SELECT *, row_number() OVER (PARTITION BY srch_id ORDER BY rel DESC) AS irank FROM r),
     g AS (SELECT srch_id, max(random_bool) AS random_bool,
                  coalesce(sum(CASE WHEN rank <= 38 THEN (pow(2, rel) - 1) / log2(rank + 1) END), 0) AS dcg,
                  coalesce(sum(CASE WHEN irank <= 38 THEN (pow(2, rel) - 1) / log2(irank + 1) END), 0) AS idcg
           FROM i GROUP BY srch_id)
SELECT srch_id, random_bool, dcg, idcg, CASE WHEN idcg > 0 THEN dcg / idcg END AS ndcg FROM g
"""
