"""Generic readers: header CSV with date columns, catalog tables found in
either case, SQL extracts, JSON metric columns and manifest-driven loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .catalog import ensure_namespace, lower_columns, replace_table


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             dates: Sequence[str] = (), date_format: str | None = None) -> DataFrame:
    """A header CSV; with no schema the types are inferred. Named columns
    are parsed as dates."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.withColumns({c: F.to_date(F.col(c).cast("string"), date_format) if date_format
                           else F.to_date(F.col(c).cast("string")) for c in dates if c in df.columns})


def table_scan(spark: SparkSession, name: str, dates: Sequence[str] = (), namespace: str | None = None) -> DataFrame:
    """A catalog table found whatever the case of its name, with lower-case
    columns and the named date or timestamp columns parsed; date names not
    present are ignored. A missing table is an error."""
    wanted = name.lower()
    tables = spark.catalog.listTables(namespace) if namespace else spark.catalog.listTables()
    match = [t for t in tables if t.name.lower() == wanted]
    if not match:
        raise ValueError(f"no table named {name!r}")
    qualified = f"`{namespace}`.`{match[0].name}`" if namespace else f"`{match[0].name}`"
    df = lower_columns(spark.table(qualified))
    return df.withColumns({c.lower(): F.to_timestamp(F.col(c.lower())) for c in dates if c.lower() in df.columns})


def sql_extract(spark: SparkSession, query: str, args: dict | None = None) -> DataFrame:
    """Run SQL text with named parameters (``:name``) bound as literals."""
    return spark.sql(query, args=args or {})


def json_column_scan(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Parse a JSON column of ``{name: {metric: value}}`` documents (model
    metrics, weights) into one row per (name, metric, value), for all rows."""
    parsed = df.withColumn("_j", F.from_json(column, "map<string, map<string, double>>"))
    outer = parsed.select(*keys, F.explode("_j").alias("name", "_m"))
    return outer.select(*keys, "name", F.explode("_m").alias("metric", "value"))


def manifest_ingest(spark: SparkSession, directory: str, files: Sequence[str], namespace: str,
                    location: str) -> DataFrame:
    """Load a fixed list of CSV feature tables from ``directory`` into
    ``namespace`` (table = lower-case file stem) and report each as
    'loaded' with its row count, or 'not_found'."""
    ensure_namespace(spark, namespace, location)
    report = []
    for name in files:
        stem = name.rsplit(".", 1)[0].lower()
        try:
            df = lower_columns(csv_scan(spark, f"{directory.rstrip('/')}/{name}"))
            replace_table(df, namespace, stem)
            report.append((stem, spark.table(f"`{namespace}`.`{stem}`").count(), "loaded"))
        except Exception:  # a missing file is reported, the others still load
            report.append((stem, 0, "not_found"))
    return spark.createDataFrame(report, "table_name string, rows_loaded bigint, status string")
