"""Folders of headed CSV files as text rows.

Every file names its columns in its first record, in any order, and may lack some of them.
No type is guessed: cells come out as landed, for the rules of
:mod:`rankfeat.sources.landing` to judge.

Large files are shared by many tasks, although a quoted cell may hold line breaks.  A file is
read as lines, in blocks.  An odd number of quotes before a line means that the line goes on a
cell, so counting the quotes of every block tells how the next one begins.  Only blocks with such
cells are put in order and their lines joined to records; all other lines are records as they are.
"""

from __future__ import annotations

import csv
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankfeat.session import run_dir
from rankfeat.sources.landing import NULL_TEXT
from rankfeat.sources.vocabulary import RAW_COLUMNS

BYTE_ORDER_MARK = "﻿"


def _odd_quotes(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit('"')))) % 2


def _lines(spark: SparkSession, folder: str, file_name: Column | None) -> DataFrame:
    """Every line with its file's name and hash, its block and its place in the block."""
    lines = spark.read.options(lineSep="\n").text(folder)
    at_start = F.col("__block") == 0
    return lines.select(
        F.col("_metadata.file_path").alias("__path"), F.xxhash64("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"), F.monotonically_increasing_id().alias("__at"),
        (F.col("_metadata.file_name") if file_name is None else file_name).alias("source_file"), "value",
    ).withColumn("value", F.when(at_start & F.startswith("value", F.lit(BYTE_ORDER_MARK)), F.substr("value", F.lit(2))).otherwise(F.col("value")))


def _blocks(lines: DataFrame) -> DataFrame:
    """One row per block: whether it begins within a record (``inside``), which earlier block that
    record begins in (``carried``), whether it has to be put in order (``touched``), and the first
    line of a file's first block."""
    odd, at = _odd_quotes(F.col("value")), F.col("__at")
    counted = lines.groupBy("__file", "__block").agg(
        F.first("__path").alias("__path"), F.sum(odd).alias("odd"), F.min(F.when(odd == 1, at)).alias("first_odd"),
        F.max(at).alias("last"), F.min_by(F.when(F.col("__block") == 0, F.col("value")), at).alias("first_line"))
    earlier = Window.partitionBy("__file").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn("inside", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
    # A record begins in a block unless all its lines go on a cell that an earlier one opened.
    begins = (F.col("inside") == 0) | (F.col("first_odd") < F.col("last"))
    return placed.select(
        "__file", "__block", "__path", "first_line", "inside", ((F.col("inside") + F.col("odd")) % 2).alias("open_end"),
        F.last(F.when(begins, F.col("__block")), ignorenulls=True).over(earlier).alias("carried"),
        ((F.col("inside") == 1) | F.col("first_odd").isNotNull()).alias("touched"))


def _joined_records(lines: DataFrame, touched: DataFrame) -> DataFrame:
    """The records of blocks with line breaks in cells; ``__block`` and ``__at`` say where each
    begins."""
    block = Window.partitionBy("__file", "__block")
    upto = block.orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
    rows = lines.join(F.broadcast(touched), ["__file", "__block"])  # a row per block at most
    before = F.col("inside") + F.coalesce(F.sum(_odd_quotes(F.col("value"))).over(upto), F.lit(0))
    rows = rows.withColumn("__begin", F.when(before % 2 == 0, F.col("__at")))
    rows = rows.withColumn("__begin", F.last("__begin", ignorenulls=True).over(block.orderBy("__at"))).withColumn(
        "__final", F.max("__begin").over(block))
    # The record that a block leaves open has no number, so its lines in later blocks find it.
    left_open = F.col("__begin").isNull() | ((F.col("open_end") == 1) & (F.col("__begin") == F.col("__final")))
    pieces = F.array_sort(F.collect_list(F.struct("__block", "__at", "value")))
    return rows.groupBy(
        "__file", F.when(F.col("__begin").isNull(), F.col("carried")).otherwise(F.col("__block")).alias("__from"),
        F.when(~left_open, F.col("__begin")).alias("__number"),
    ).agg(F.first("source_file").alias("source_file"), pieces.alias("__pieces")).select(
        "__file", "source_file", F.col("__pieces")[0]["__block"].alias("__block"), F.col("__pieces")[0]["__at"].alias("__at"),
        F.array_join(F.col("__pieces.value"), "\n").alias("value"))


def _cells(header: str) -> list[str]:
    return next(csv.reader([header.removesuffix("\r")], strict=False), [])


def scan_csv(spark: SparkSession, folder: str, columns: Sequence[str] = RAW_COLUMNS,
             file_name: Column | None = None) -> DataFrame:
    """One row per data record of the CSV files under ``folder``: ``source_file`` and
    ``columns`` as text.

    A cell that is ``NULL`` or empty and a column that its file lacks are null; other cells keep
    their spaces, quotes and line breaks.  ``file_name`` says how a file is called (default: its
    own name); it can use columns that folder names such as ``day=2013-02-14`` supply.

    The first record of a file is its header; columns that aren't wanted are left out.  A file
    whose first record names hardly any of ``columns`` fails the job, as its cells can't be told
    apart.  Lines end with a line feed, with or without a carriage return.  Cells that contain
    quotes must be quoted, with the quotes doubled.
    """
    lines = _lines(spark, folder, file_name)
    path = os.path.join(run_dir(spark, "scan_csv"), "blocks")
    _blocks(lines).write.parquet(path)
    blocks = spark.read.parquet(path)
    touched = blocks.where("touched").drop("first_line", "__path", "touched")
    plain = touched.isEmpty()
    records = lines.select("__file", "source_file", "value")
    first_lines = blocks.where("__block = 0").select("__file", "__path", F.col("first_line").alias("header"))
    if not plain:
        joined = _joined_records(lines, touched)
        records = lines.join(F.broadcast(touched), ["__file", "__block"], "left_anti").select(*records.columns).unionByName(
            joined.select(*records.columns))
        # A header with line breaks is only whole as a record.
        split = first_lines.where(_odd_quotes(F.col("header")) == 1).drop("header")
        if not split.isEmpty():
            whole = joined.where("__block = 0").groupBy("__file").agg(F.min_by("value", "__at").alias("header"))
            first_lines = first_lines.where(_odd_quotes(F.col("header")) == 0).unionByName(
                split.join(whole, "__file").select(*first_lines.columns))

    layouts: dict[str, list[str]] = {}
    for row in first_lines.groupBy("header").agg(F.min("__path").alias("path")).toLocalIterator():
        cells = _cells(row["header"])
        if 2 * len(set(cells) & set(columns)) <= min(len(cells), len(columns)):
            raise ValueError(f"no header in {row['path']}")
        layouts[row["header"]] = cells
    width = max(map(len, layouts.values()), default=1)
    places = F.lit(0)
    if len(layouts) > 1:  # a number per file, whatever its size
        numbered = first_lines.select("__file", (F.array_position(F.array(*map(F.lit, layouts)), F.col("header")) - 1).alias("__layout"))
        records = records.join(F.broadcast(numbered), "__file")
        places = F.col("__layout").cast("int")

    text = F.when(F.endswith("value", F.lit("\r")), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    schema = ", ".join(f"c{i} string" for i in range(width))
    options = {"multiLine": "true", "lineSep": "\n", "quote": '"', "escape": '"', "emptyValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    data = records.where(~F.col("value").isin("", "\r", *layouts)).select(
        "source_file", places.alias("__layout"), F.from_csv(text, schema, options).alias("__record"))

    def cell(column: str) -> Column:
        at = [cells.index(column) if column in cells else None for cells in layouts.values()]
        value = F.lit(None).cast("string")
        for place in {p for p in at if p is not None}:
            here = F.col("__layout").isin([i for i, p in enumerate(at) if p == place])
            value = F.when(here, F.col(f"__record.c{place}")).otherwise(value)
        return F.when((value != NULL_TEXT) & (value != ""), value).alias(column)

    return data.select("source_file", *map(cell, columns))
