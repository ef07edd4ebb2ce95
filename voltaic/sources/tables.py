"""Readers for the Parquet tables, with declared schemas.

Reading with a declared schema keeps column types stable across files and lets
Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.functions.columns import nan_to_null
from voltaic.functions.schemas import TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads ``<root>/<name>.parquet`` with the table's declared schema."""
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def doubles_nan_to_null(df: DataFrame) -> DataFrame:
    """Turns NaN into NULL in every double column."""
    dbl = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    return df.withColumns({c: nan_to_null(c) for c in dbl}) if dbl else df


def tariff_action_log(spark: SparkSession, root: str) -> DataFrame:
    return doubles_nan_to_null(read_table(spark, root, "tariff_action_log"))


def tariff_reward_log(spark: SparkSession, root: str) -> DataFrame:
    return doubles_nan_to_null(read_table(spark, root, "tariff_reward_log"))


def tariff_logs(spark: SparkSession, root: str) -> DataFrame:
    """Both tariff logs as one frame with a ``log`` column ('action' or 'reward')."""
    a = tariff_action_log(spark, root).withColumn("log", F.lit("action"))
    r = tariff_reward_log(spark, root).withColumn("log", F.lit("reward"))
    return a.unionByName(r, allowMissingColumns=True)
