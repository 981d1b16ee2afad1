"""Whole-table statistics attached to rows.

A whole-table statistic inside a row expression must not become an unpartitioned window,
which would move every row into one task.  Instead the statistics are one aggregate row,
and that single row is broadcast to every partition with a cross join: the broadcast is
one row by construction, so its size never grows with the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_stats(df: DataFrame, *aggs: Column) -> DataFrame:
    """``df`` with the one-row aggregate ``aggs`` (over all of ``df``) appended to every row."""
    return df.crossJoin(F.broadcast(df.agg(*aggs)))


def attach(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Append a one-row statistics frame to every row of ``df``."""
    return df.crossJoin(F.broadcast(stats))


def median(col: Column) -> Column:
    """Exact median within a group: the mean of the two middle values for an even count.

    A group's distinct values meet in one task, which suits groups such as hotels; medians
    over a whole table come from :func:`medians`.
    """
    return F.percentile(col, F.lit(0.5))


def values_at_ranks(counts: DataFrame, by: Sequence[str], ranks: dict[str, Callable[[Column], Column]],
                    ranges: int = 32, few: int = 5_000_000) -> DataFrame:
    """The values at given ranks of every series of a ``(*by, value, n)`` counts table.

    ``ranks`` maps an output column to the 0-based rank as a function of the series' row
    count, which is returned as ``total``.  Each distinct value occurs once per series; nulls
    don't count.

    Series of a table of up to ``few`` rows are simply put in order.  In a larger one a sketch
    cuts every series into ranges of about equally many distinct values.  Counting the rows per
    range tells exactly which ranges hold the wanted ranks, and only their values are put in
    order, so no task ever sees all values of a large series.  ``counts`` is read several times
    and is best a written table.
    """
    by = list(by)
    value = F.col("value")
    present = counts.where(value.isNotNull())
    if counts.count() <= few:
        series = Window.partitionBy(*by)
        ordered = present.withColumns({"__end": F.sum("n").over(series.orderBy("value")), "total": F.sum("n").over(series)})
        return _at_ranks(ordered, by, {name: rank(F.col("total")) for name, rank in ranks.items()})
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    # One row per series, that is per column or label of a table.
    cuts = present.groupBy(*by).agg(F.percentile_approx(value, shares, F.lit(20 * ranges)).alias("__cuts"))
    placed = present.join(F.broadcast(cuts), by).withColumn(
        "__range", F.size(F.filter("__cuts", lambda cut: cut < value))).drop("__cuts")

    series = Window.partitionBy(*by)
    sizes = placed.groupBy(*by, "__range").agg(F.sum("n").alias("__in")).withColumns({
        "__before": F.sum("__in").over(series.orderBy("__range")) - F.col("__in"),
        "total": F.sum("__in").over(series)})
    positions = {name: rank(F.col("total")) for name, rank in ranks.items()}
    wanted = reduce(or_, [(p >= F.col("__before")) & (p < F.col("__before") + F.col("__in"))
                          for p in positions.values()])
    inside = placed.join(F.broadcast(sizes.where(wanted)), [*by, "__range"])
    ordered = inside.withColumn(
        "__end", F.col("__before") + F.sum("n").over(Window.partitionBy(*by, "__range").orderBy("value")))
    return _at_ranks(ordered, by, positions)


def _at_ranks(ordered: DataFrame, by: Sequence[str], positions: dict[str, Column]) -> DataFrame:
    """The values whose rows, ending before rank ``__end``, take in the wanted positions.  A series
    without any of them is left out."""
    here = {name: (p >= F.col("__end") - F.col("n")) & (p < F.col("__end")) for name, p in positions.items()}
    return ordered.where(reduce(or_, here.values())).groupBy(*by).agg(F.first("total").alias("total"), *[
        F.min(F.when(hit, F.col("value"))).alias(name) for name, hit in here.items()])


def series_medians(counts: DataFrame, by: Sequence[str], name: str = "median") -> DataFrame:
    """Exact median per series of a ``(*by, value, n)`` counts table."""
    middle = values_at_ranks(counts, by, {"__low": lambda n: F.floor((n - 1) / 2), "__high": lambda n: F.floor(n / 2)})
    return middle.select(*by, ((F.col("__low") + F.col("__high")) / 2).alias(name))


def medians(df: DataFrame, values: dict[str, Column], few: int = 20_000) -> DataFrame:
    """One row with the exact median over the whole table of every value, null for no values.

    The medians are computed at once and enter later plans as constants, so a plan that uses
    them several times doesn't read the table again.

    Each round reads the values twice.  A sketch brackets a wanted rank by two values with few
    rows between them; counting the rows around them then tells exactly whether the rank lies at
    one of the two or strictly between, in a range thousands of times smaller.  Only a range
    of at most ``few`` rows is gathered, whatever the size of the table.
    """
    table = df.select(*[v.cast("double").alias(name) for name, v in values.items()])
    sizes = table.agg(*[F.count(name).alias(name) for name in values]).first().asDict()
    middle = {name: ((n - 1) // 2, n // 2) for name, n in sizes.items() if n}
    # (column, wanted rank) -> rank within the range, rows in the range, condition of the range
    ranges = {(name, rank): (rank, sizes[name], F.col(name).isNotNull()) for name in middle for rank in middle[name]}
    found = {}
    while ranges:
        ranges = _narrowed(table, ranges, found, few)
    result = {name: (found[name, low] + found[name, high]) / 2 for name, (low, high) in middle.items()}
    return df.sparkSession.range(1).select(*[F.lit(result.get(name)).cast("double").alias(name) for name in values])


def _narrowed(table: DataFrame, ranges: dict, found: dict, few: int) -> dict:
    """One round of :func:`medians`: adds the values it finds to ``found`` and returns the
    ranges that are still too large to gather."""
    accuracy, margin = 10_000, 1e-4
    # Rounded shares let the two middle ranks of a column use one sketch.
    shares = [round(rank / size, 5) for rank, size, _ in ranges.values()]
    brackets = table.agg(*[
        F.percentile_approx(F.when(inside, F.col(name)), [max(share - margin, 0.0), min(share + margin, 1.0)], accuracy)
        for share, ((name, _), (_, _, inside)) in zip(shares, ranges.items())]).first()
    parts = []
    for (low, high), ((name, _), (_, size, inside)) in zip(brackets, ranges.items()):
        value = F.col(name)
        between = inside & (value > low) & (value < high)
        gathered = F.when(between, value) if size * 2 * (margin + 1 / accuracy) <= few else F.lit(None).cast("double")
        parts.append(F.struct(F.count_if(inside & (value < low)), F.count_if(inside & (value == low)), F.count_if(between),
                              F.count_if(inside & (value == high) & (value > low)), F.sort_array(F.collect_list(gathered))))
    left = {}
    for (low, high), counted, (key, (rank, size, inside)) in zip(brackets, table.agg(*parts).first(), ranges.items()):
        value = F.col(key[0])
        below, at_low, between, at_high, gathered = counted
        if rank < below:
            left[key] = rank, below, inside & (value < low)
        elif rank < below + at_low:
            found[key] = low
        elif rank < below + at_low + between:
            rank -= below + at_low
            if gathered:
                found[key] = gathered[rank]
            else:
                left[key] = rank, between, inside & (value > low) & (value < high)
        elif rank < below + at_low + between + at_high:
            found[key] = high
        else:
            above = below + at_low + between + at_high
            left[key] = rank - above, size - above, inside & (value > high)
    return left


def join_group_stats(df: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join per-group statistics back to the rows, a null key matching its own group.

    Group statistics hold one row per key, so the join never multiplies rows.  Adaptive
    execution broadcasts the statistics when their measured size is small and otherwise
    plans a sort-merge join whose skewed partitions it splits.
    """
    renamed = stats
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__key_{k}")
    cond = [F.col(k).eqNullSafe(F.col(f"__key_{k}")) for k in keys]
    joined = df.join(renamed, on=cond, how="left")
    return joined.drop(*[f"__key_{k}" for k in keys])
