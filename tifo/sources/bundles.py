"""Model bundles: a fitted ``PipelineModel`` with a JSON manifest of its
target, ordered feature list, encoder classes and metadata, stored on shared
storage; and a catalogue of stored bundles."""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import claim_output

MANIFEST_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("encoders", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
])


def save_bundle(spark: SparkSession, path: str, model: PipelineModel, name: str, target: str,
                features: list[str], encoders: dict[str, list[str]] | None = None,
                metadata: dict | None = None) -> None:
    claim_output(spark, path)
    model.write().overwrite().save(f"{path}/model")
    meta = {k: v if isinstance(v, str) else json.dumps(v) for k, v in (metadata or {}).items()}
    row = [(name, target, list(features), {k: list(v) for k, v in (encoders or {}).items()}, meta)]
    spark.createDataFrame(row, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").json(f"{path}/manifest")


def bundle_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(f"{path}/manifest/_SUCCESS")
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def load_bundle(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    """The stored model and its manifest (one small row)."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).json(f"{path}/manifest").first().asDict(recursive=True)
    return PipelineModel.load(f"{path}/model"), manifest


def catalog(spark: SparkSession, models_root: str) -> DataFrame:
    """One row per stored bundle under ``models_root``: name, target, ordered
    features, encoder classes and the total size of its files."""
    root = models_root.rstrip("/")
    manifests = spark.read.schema(MANIFEST_SCHEMA).json(f"{root}/*/manifest")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length"))
    bundle = F.regexp_extract("path", r".*/([^/]+)/(model|manifest)/.*", 1)
    sizes = files.withColumn("model_name", bundle).where(F.col("model_name") != "").groupBy(
        "model_name").agg(F.sum("length").alias("size_bytes"))
    out = manifests.join(sizes, "model_name", "left")
    return out.select("model_name", "target", "features", F.size("features").cast("int").alias("n_features"),
                      "encoders", F.col("size_bytes").cast("long"))


def _qualified(spark: SparkSession, path: str) -> tuple[str, bool]:
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hp).toString()).rstrip("/"), bool(fs.exists(hp))


def file_listing(spark: SparkSession, root: str) -> DataFrame:
    """(relative_path, path, length) of every file under ``root``; file
    contents are not read. A missing root lists no files."""
    prefix, exists = _qualified(spark, root)
    schema = "relative_path string, path string, length bigint"
    if not exists:
        return spark.createDataFrame([], schema)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length"))
    rel = F.expr(f"substring(path, {len(prefix) + 2})")
    return files.select(rel.alias("relative_path"), "path", "length").dropDuplicates(["relative_path"])


def sync_plan(spark: SparkSession, source_root: str, target_root: str, min_bytes: int = 100) -> DataFrame:
    """Files of ``source_root`` to copy to ``target_root``: those missing
    there, or present with at most ``min_bytes`` bytes (an interrupted copy)."""
    src = file_listing(spark, source_root)
    dst = file_listing(spark, target_root).select("relative_path", F.col("length").alias("target_length"))
    target_prefix = target_root.rstrip("/")
    plan = src.join(dst, "relative_path", "left").where(
        F.col("target_length").isNull() | (F.col("target_length") <= min_bytes))
    return plan.select("relative_path", F.col("path").alias("source_path"),
                       F.concat(F.lit(target_prefix + "/"), F.col("relative_path")).alias("target_path"),
                       F.col("length").alias("size_bytes"), "target_length",
                       F.when(F.col("target_length").isNull(), "missing").otherwise("too_small").alias("reason"))
