"""Small tables written by tasks themselves read like those of Spark's partitioned writer."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rankfeat.sources.small_tables import write_tables


def test_tables_are_those_of_a_partitioned_write(spark, tmp_path):
    # Made-up names, one with rows for several record batches.
    names = ["large", "a b", "50%", "x=1/y:z", "é*?", "[q]^'\"#\\", "", None]
    large = spark.range(25_000).select(F.lit("large").alias("name"), "id")
    small = spark.createDataFrame([(n, i) for n in names for i in range(3)], "name string, id bigint")
    rows = large.unionByName(small).withColumns({
        "tiny": (F.col("id") % 100).cast("tinyint"), "flag": F.col("id") % 2 == 0, "part": (F.col("id") / 3).cast("float"),
        "at": F.when(F.col("id") % 5 > 0, F.timestamp_seconds("id").cast("timestamp_ntz")), "text": F.col("id").cast("string")})
    folder, plain, other = (str(tmp_path / "a folder" / n) for n in ("own", "plain", "other"))
    small.write.parquet(other)
    rows.write.partitionBy("name").parquet(plain)
    for table in (small, rows):  # the second replaces the first
        write_tables(table, "name", folder, beside=spark.read.parquet(other))
    got, expected = spark.read.parquet(folder), spark.read.parquet(plain)
    assert got.dtypes == expected.dtypes
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    assert {d for d in os.listdir(folder) if "=" in d} == {d for d in os.listdir(plain) if "=" in d}
    assert all(f.startswith("part-") for d in os.listdir(folder) if "=" in d for f in os.listdir(f"{folder}/{d}"))
