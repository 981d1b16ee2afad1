"""Readers for the Parquet tables a job works on, with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rankfeat.sources.vocabulary import LANDED_SCHEMA, LANDED_STAYS_SCHEMA, RAW_SCHEMA

MODEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), True),
        T.StructField("srch_id", T.LongType(), True),
        T.StructField("prop_id", T.IntegerType(), True),
        T.StructField("score", T.DoubleType(), True),
    ]
)

COLUMN_MAP_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in ("raw_name", "name_a", "type_a", "name_b", "type_b")]
)

FEATURE_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("feature_name", T.StringType(), True),
        T.StructField("feature_group", T.StringType(), True),
        T.StructField("dtype", T.StringType(), True),
        T.StructField("required_columns", T.ArrayType(T.StringType()), True),
        T.StructField("tags", T.ArrayType(T.StringType()), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("in_base_set", T.BooleanType(), True),
        T.StructField("description", T.StringType(), True),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "search_impressions": RAW_SCHEMA,
    "raw_search_rows": LANDED_SCHEMA,
    "landed_stays": LANDED_STAYS_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "column_map": COLUMN_MAP_SCHEMA,
    "feature_catalog": FEATURE_CATALOG_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; known tables are read with their declared schema,
    so column pruning and filter push-down reach the scan and a drifted file fails loudly."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_impressions")


def landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_search_rows")


def landed_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_stays")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def column_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "column_map")


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_catalog")
