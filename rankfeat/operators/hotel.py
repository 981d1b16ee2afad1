"""Per-hotel features: engagement rates, seven-day rolling statistics and click entropy.

Hotels are heavily skewed (one hotel can be a large share of all rows), so nothing here
is a window partitioned by hotel alone: per-hotel values are aggregated with map-side
combining and joined back, and the rolling window runs over week-long blocks, within which
rows are aggregated per time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfeat.functions.columns import price_tier
from rankfeat.operators.stats import join_group_stats

MICROS_PER_DAY = 86_400_000_000
_EPOCH = dt.datetime(1970, 1, 1)


def engagement_stats(df: DataFrame, hotel: str, click: str, booking: str, position: str) -> DataFrame:
    """One row per hotel (a null hotel is a group): click and booking rates over all rows,
    and the mean and sample deviation of the display position."""
    n = F.count(F.lit(1))
    return df.groupBy(hotel).agg(
        (F.coalesce(F.sum(F.col(click).cast("long")), F.lit(0)) / n).alias("click_prob"),
        (F.coalesce(F.sum(F.col(booking).cast("long")), F.lit(0)) / n).alias("booking_prob"),
        F.avg(F.col(position).cast("double")).alias("hotel_avg_position"),
        F.stddev_samp(F.col(position).cast("double")).alias("hotel_position_std"),
    )


def hotel_engagement(df: DataFrame, hotel: str, click: str, booking: str, position: str) -> DataFrame:
    """Every row with its hotel's click and booking rates and position statistics."""
    return join_group_stats(df, engagement_stats(df, hotel, click, booking, position), [hotel])


def with_price_tier(df: DataFrame, price: str) -> DataFrame:
    return df.withColumn("price_tier", price_tier(price))


def click_tier_share(df: DataFrame, hotel: str, price: str, click: str) -> DataFrame:
    """Clicked rows per (hotel, price tier), the hotel's total clicks and the share ``p``.

    The per-tier counts hold at most three rows per hotel, so the per-hotel total is a
    window over that small table, not over the rows.
    """
    counts = (
        df.where((F.col(click) == 1) & F.col(hotel).isNotNull())
        .select(hotel, price_tier(price).alias("price_tier"))
        .groupBy(hotel, "price_tier")
        .agg(F.count(F.lit(1)).alias("tier_click_count"))
    )
    total = F.sum("tier_click_count").over(Window.partitionBy(hotel))
    return counts.withColumn("total_clicks", total).withColumn(
        "p", F.col("tier_click_count") / F.col("total_clicks")
    )


def entropy_stats(df: DataFrame, hotel: str, price: str, click: str) -> DataFrame:
    """Per hotel with clicks: entropy in bits of its clicks across price tiers."""
    shares = click_tier_share(df, hotel, price, click)
    # p * log2(1 / p) rather than -p * log2(p), which gives -0.0 for a single tier.
    return shares.groupBy(hotel).agg(
        F.sum(F.col("p") * F.log2(F.lit(1.0) / F.col("p"))).alias("click_entropy_price_tier")
    )


def click_entropy(df: DataFrame, hotel: str, price: str, click: str) -> DataFrame:
    """Every row with ``price_tier`` and its hotel's click entropy across tiers; null for a
    hotel without clicks and for a null hotel."""
    stats = entropy_stats(df, hotel, price, click)
    out = with_price_tier(df, price)
    return out.join(stats, on=hotel, how="left")


def micros_since_epoch(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less time, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts)


def rolling_stats(df: DataFrame, hotel: str, time: str, price: str, click: str,
                  window_days: int = 7, search: str | None = None) -> DataFrame:
    """Per (hotel, time): mean and sample deviation of price and mean click over the
    hotel's rows with time in ``(t - window, t]``, with the prices, clicks and rows behind them.

    1. Time is cut into blocks one window long.  A row's frame lies in its own block and the
       previous one, so every row is sent to its block and, as context, to the next.  This is the
       only shuffle; a task gets a hotel-week, never a whole hotel.
    2. There the rows are aggregated per time into count, mean and squared deviation of price and
       click sums.  Rows at the same time share a frame, so nothing is lost.
    3. Over each block, a range frame sums the aggregates.  The deviation combines
       groups around a per-block reference mean, which keeps the sums well conditioned.

    With ``search``, there is a row per (search, hotel, time) instead, also for rows without a hotel
    or time, whose statistics are null.  So rows needn't be joined to find theirs.
    """
    width = window_days * MICROS_PER_DAY
    known = F.col(hotel).isNotNull() & F.col(time).isNotNull()
    rows = df.select(hotel, time, F.col(price).cast("double").alias("__x"), F.col(click).alias("__c"),
                     *([search] if search else []))
    if not search:
        rows = rows.where(known)
    block = F.floor(micros_since_epoch(F.col(time)) / F.lit(width))
    own = rows.withColumns({"__block": block, "__own": F.lit(True)})
    context = rows.where(known).withColumns({"__block": block + 1, "__own": F.lit(False)})
    if search:
        context = context.withColumn(search, F.lit(None).cast(df.schema[search].dataType))
    x = F.col("__x")
    searches = [F.collect_set(F.when(F.col("__own"), F.struct(search))).alias("__searches")] if search else []
    blocks = (
        own.unionByName(context).repartition(hotel, "__block")
        .groupBy(hotel, "__block", time, "__own")
        .agg(
            F.count(x).alias("__n"),
            F.avg(x).alias("__mean"),
            (F.var_pop(x) * F.count(x)).alias("__m2"),
            F.count("__c").alias("__cn"),
            F.sum(F.col("__c").cast("double")).alias("__cs"),
            *searches,
        )
        .withColumn("__t", micros_since_epoch(F.col(time)))
    )

    part = Window.partitionBy(hotel, "__block")
    ref = F.first(F.col("__mean"), ignorenulls=True).over(
        part.orderBy("__t").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    blocks = blocks.withColumn("__ref", ref)
    d = F.col("__mean") - F.col("__ref")
    frame = part.orderBy("__t").rangeBetween(-(width - 1), 0)
    n = F.sum("__n").over(frame)
    s1 = F.sum(F.when(F.col("__n") > 0, F.col("__n") * d)).over(frame)
    s2 = F.sum(F.when(F.col("__n") > 0, F.col("__m2") + F.col("__n") * d * d)).over(frame)
    cn = F.sum("__cn").over(frame)
    cs = F.sum("__cs").over(frame)
    rolled = (
        blocks.withColumns({"__fn": n, "__fs1": s1, "__fs2": s2, "__fcn": cn, "__fcs": cs})
        .where(F.col("__own"))
    )
    var = (F.col("__fs2") - F.col("__fs1") * F.col("__fs1") / F.col("__fn")) / (F.col("__fn") - 1)
    stats = {
        "rolling_mean_price": F.when(F.col("__fn") > 0, F.col("__ref") + F.col("__fs1") / F.col("__fn")),
        "rolling_std_price": F.when(F.col("__fn") > 1, F.sqrt(F.greatest(var, F.lit(0.0)))),
        "rolling_click_rate": F.try_divide(F.col("__fcs"), F.col("__fcn").cast("double")),
        "rolling_prices": F.col("__fn"),
        "rolling_clicks": F.col("__fcs"),
        "rolling_clicked_rows": F.col("__fcn"),
    }
    if not search:
        return rolled.select(hotel, time, *[v.alias(k) for k, v in stats.items()])
    found = rolled.select(hotel, time, "__searches", *[F.when(known, v).alias(k) for k, v in stats.items()])
    return found.select(F.explode_outer("__searches").alias("__one"), hotel, time, *stats).select("__one.*", hotel, time, *stats)


def hotel_rolling(df: DataFrame, hotel: str, time: str, price: str, click: str,
                  window_days: int = 7) -> DataFrame:
    """Every row with its hotel's rolling price mean and deviation and click rate over the
    preceding ``window_days`` (open on the left, closed on the right)."""
    stats = rolling_stats(df, hotel, time, price, click, window_days)
    return df.join(stats, on=[hotel, time], how="left")
