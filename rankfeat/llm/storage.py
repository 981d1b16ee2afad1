"""Intermediate tables in the cluster's shared folder.

An operator that reads an intermediate result more than once writes it as Parquet under the
session's ``spark.checkpoint.dir``: the written table cuts the lineage, survives lost
executors, and is far smaller than a cached or checkpointed row format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfeat.session import run_dir


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back."""
    path = run_dir(df.sparkSession, f"llm/{job}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def first_by_hash(rows: DataFrame, n: int, *key: str | Column) -> DataFrame:
    """``n`` rows with the smallest hash of ``key``, or all if there are fewer.

    Rows are counted first: only about ``n`` of them lie below a cut-off that ``n`` rows reach,
    so no task hands over ``n`` rows of its own.
    """
    place = F.pmod(F.xxhash64(*key), F.lit(1 << 40))
    total = rows.count()
    wanted = n + 6 * n**0.5 + 20
    chosen = rows if total <= wanted else rows.filter(place < int(wanted / total * (1 << 40)))
    return chosen.orderBy(place, *key).limit(n)


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
