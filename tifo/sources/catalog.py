"""Catalog namespaces and tables under the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def ensure_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create the namespace if absent, with its tables under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def lower_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def replace_table(df: DataFrame, namespace: str, table: str) -> None:
    """Write ``df`` as ``namespace.table``, replacing an earlier copy."""
    df.write.mode("overwrite").format("parquet").saveAsTable(f"`{namespace}`.`{table}`")
