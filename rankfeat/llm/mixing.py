"""Mixing sources to target weights by pivotal dependent rounding.

A source that should contribute 1.3 times its size takes every document once and 30% of them
again.  The fractional copies are rounded in pairs: of two documents one hands over as many
words' worth of probability as make one of them certain (taken or left out), with chances
that keep every document's expected copies.  The sum of words never changes, so a source
misses its target by less than one document.

The pairs form a reduction tree.  Leaves are bounded random groups of a source's documents;
each leaves at most one undecided document, and these are grouped again until one group per
source is left.  A source of any size is therefore spread over many tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankfeat.llm.columns import free_names, quoted
from rankfeat.llm.storage import read_table, saved

# Words are runs of characters other than space and the controls from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_COPIES = 2.0
LEAF_ROWS = 4096


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE, most: float = MOST_COPIES
) -> DataFrame:
    """``sizes`` (source, source_size; one row per source) with ``target``.

    Sources in code point order, null last, take the weights in turn and share
    ``total_share`` of all sizes.  A target stops at ``most`` times its source's size; what
    is above is shared again by weight.  That equals one common level, words per unit of
    weight, found from the order in which sources reach their limit.
    """
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("n"))
    weighted = sizes.withColumn("n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))).withColumns({
        "weight": F.element_at(F.array(*map(F.lit, weights)), (F.col("n") - 1) % len(weights) + 1),
        "limit": F.col("source_size") * F.lit(float(most)),
    })
    level = (
        F.sum(F.col("source_size") * F.lit(float(total_share))).over(everything)
        - F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ) / F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    found = weighted.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    )
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return found.select("source", "source_size", "documents", target.alias("target"))


def sampled_copies(documents: DataFrame, seed: int = 0, leaf_rows: int = LEAF_ROWS, **targets) -> DataFrame:
    """How often a mix takes each document: the distinct ``documents`` (doc_id, source, size) with
    ``rows``, ``source_size``, ``target`` and ``copies``.

    Rows equal in all three columns are interchangeable: ``rows`` counts them, and ``copies`` is
    for all of them together.  A document without words is taken as often as every document of
    its source surely is.  The same rows and seed give the same mix, whatever the partitioning.
    Null ids and sources are ordinary values.
    """
    units = saved(
        documents.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")), "mixing_documents"
    )
    sources = source_targets(
        units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("documents")),
        **targets,
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    # Of equal rows, all but a fraction of one row are certain.
    extra = F.when(F.col("size") > 0, F.col("rows") * (F.col("rate") - F.floor("rate"))).otherwise(F.lit(0.0))
    level = (
        units.join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
        .withColumn("rate", rate).withColumn("extra", extra)
        .withColumn("copies", (F.col("rows") * F.floor("rate") + F.floor("extra")).cast("bigint"))
        .withColumn("chance", F.col("extra") - F.floor("extra"))
        .drop("rate", "extra")
    )
    largest = sources.agg(F.max("documents")).first()[0] or 0
    decided, members = [], leaf_rows
    while True:
        groups = F.ceil(F.col("documents") / F.lit(members))
        level = saved(
            level.withColumn("leaf", F.pmod(F.xxhash64("doc_id", "size", F.lit(seed + members)), groups))
            .groupBy("source", "leaf")
            .applyInArrow(_rounder(seed), T.StructType([*level.schema.fields, T.StructField("leaf", T.LongType())]))
            .drop("leaf"),
            "mixing_level",
        )
        decided.append(level.filter("chance = 0"))
        level = level.filter("chance > 0")
        if members >= largest:
            break
        members *= leaf_rows
    # One document per source may be left undecided: it takes the nearer side.
    out = level.withColumn("copies", F.col("copies") + F.round("chance").cast("bigint"))
    for part in decided:
        out = out.unionByName(part)
    return out.select("doc_id", "source", "size", "rows", "source_size", "target", "copies")


def _rounder(seed: int):
    def rounded(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("size", "descending"), ("doc_id", "ascending")])
        key = zlib.crc32(f"{rows['source'][0].as_py()!r} {rows['leaf'][0].as_py()}".encode())
        number = lambda name: rows[name].to_numpy()
        chances, ups = pivot(number("chance"), number("size").astype(float), np.random.default_rng([seed, key]))
        for name, values in (("chance", chances), ("copies", number("copies") + ups)):
            rows = rows.set_column(rows.schema.get_field_index(name), name, pa.array(values))
        return rows

    return rounded


def pivot(chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Rounds all but one of ``chances`` to 0 or 1 and keeps ``sum(chances * sizes)``.

    Returns the chances that are left (0 for decided entries) and the extra copies (0 or 1).
    """
    left, extra = np.zeros(len(chances)), np.zeros(len(chances), np.int64)
    draws = rng.random(len(chances))
    carry, p = -1, 0.0
    for j in np.flatnonzero((chances > 0) & (chances < 1)):
        q = chances[j]
        if carry < 0:
            carry, p = j, q
            continue
        s, t = sizes[carry], sizes[j]
        to_carry, to_next = min((1 - p) * s, q * t), min(p * s, (1 - q) * t)
        if draws[j] * (to_carry + to_next) < to_next:
            fills = (1 - p) * s <= q * t
            p, q = (1.0 if fills else p + to_carry / s), (q - to_carry / t if fills else 0.0)
        else:
            fills = (1 - q) * t <= p * s
            p, q = (p - to_next / s if fills else 0.0), (1.0 if fills else q + to_next / t)
        for value, at in ((p, carry), (q, j)):
            extra[at] = value >= 1.0 - 1e-12
        carry, p = (j, q) if not 1e-12 < p < 1 - 1e-12 else (carry, p)
        if not 1e-12 < p < 1 - 1e-12:
            carry = -1
    if carry >= 0:
        left[carry] = p
    return left, extra


def mixed_documents(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it, with the
    columns of ``docs``, which may have any name.

    Null ids, sources and texts are ordinary values; a null text has no words.  Rows equal in
    doc_id, source and size each get the same whole number of copies, and what is left over goes
    to one of them.
    """
    names = ["size", "unit_id", "unit_source", "unit_size", "copies", "rest", "copy"]
    size, unit_id, unit_source, unit_size, copies, rest, copy = free_names(docs.columns, *names)
    taken = saved(sampled_copies(docs.select("doc_id", "source", word_count().alias("size")), seed, **targets), "mixing_copies").select(
        F.col("doc_id").alias(unit_id), F.col("source").alias(unit_source), F.col("size").alias(unit_size),
        F.expr("copies div rows").alias(copies), (F.col("copies") % F.col("rows")).alias(rest),
    )
    same = F.col("doc_id").eqNullSafe(F.col(unit_id)) & F.col("source").eqNullSafe(F.col(unit_source)) & (F.col(size) == F.col(unit_size))
    sized = docs.withColumn(size, word_count())
    columns = [F.col(quoted(c)) for c in docs.columns]
    each = sized.join(taken.filter(F.col(copies) > 0), same).select(*columns, F.explode(F.sequence(F.lit(1), F.col(copies).cast("int"))).alias(copy))
    # Only repeated rows leave a rest, so this table is small or empty.
    repeated = saved(taken.filter(F.col(rest) > 0), "mixing_rest")
    if repeated.isEmpty():
        return each.select(*columns)
    once = sized.join(repeated, same).dropDuplicates([unit_id, unit_source, unit_size])
    more = once.select(*columns, F.explode(F.sequence(F.lit(1), F.col(rest).cast("int"))).alias(copy))
    return each.unionAll(more).select(*columns)


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count().alias("size"))
    copies = F.expr("copies div rows") + (F.col("row") <= F.col("copies") % F.col("rows")).cast("bigint")
    return (
        sampled_copies(documents)
        .withColumn("row", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("rows"))))
        .select("doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), "source")
    )
