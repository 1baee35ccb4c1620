"""Shared helpers for the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import SCHEMAS


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hp) and fs.getFileStatus(hp).isDirectory())


def table_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read one table of ``root`` as a file stream with its declared schema.

    The table is ``<root>/<name>.parquet``: either one file, streamed from
    ``root`` with a file-name filter, or a folder of part files that new
    parts are added to."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = f"{root.rstrip('/')}/{name}.parquet"
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, not in executor memory.
    One that resumes keeps the store that its checkpoint names."""
    before = spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_PROVIDER, before)


def run_available(writer) -> None:
    """Process everything available now, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_batch_log(path: str):
    """A ``foreachBatch`` sink that appends each micro-batch, tagged with its
    batch id, to a Parquet log. Replays of a batch append the same rows with
    the same id, and readers take the latest version per key (``latest``)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(path)
    return write


def latest(log: DataFrame, keys, order=("batch_id",)) -> DataFrame:
    """Per key, the row with the greatest ``order`` values."""
    keys, order = list(keys), list(order)
    rest = [c for c in log.columns if c not in keys + order]
    best = log.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_b"))
    return best.select(*keys, "_b.*")
