"""Sources, sinks and a runner shared by the streaming jobs."""

from __future__ import annotations

import re
import warnings
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class LateRowsError(RuntimeError):
    """The watermark dropped rows, and the state that the stream has saved lacks them."""


def _table_files(spark: SparkSession, folder: str, name: str) -> tuple[str, dict[str, str]]:
    """Where the files of a table lie, and the reader options that pick them there."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if any(file.endswith(f"/{name}.parquet") for file in spark.read.parquet(path).inputFiles()):
        return folder, {"pathGlobFilter": f"{name}*.parquet"}
    return path, {}


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``folder`` as its Parquet files arrive.

    ``<name>.parquet`` is a folder of part files, or one file beside which others
    named ``<name>*.parquet`` may arrive. All files that have arrived form one batch,
    since files written together come in no order of time; ``files_per_batch``
    makes smaller batches for jobs that need no order.
    """
    path, options = _table_files(spark, folder, name)
    reader = spark.readStream.schema(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema).options(**options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def state_folder(spark: SparkSession, job_folder: str, folder: str, name: str, start_over: bool = False) -> str:
    """The folder under ``job_folder`` for the state of a stream over table ``name``.

    It stays the same while files only arrive, so the stream goes on where it stopped.
    The files that earlier calls found are listed beside it. Once one of them has changed
    or gone, the table has been replaced, and the stream starts over in a new folder.
    With ``start_over`` it does so in any case; later calls then go on from there.
    """
    path, options = _table_files(spark, folder, name)
    found = spark.read.format("binaryFile").options(**options).load(path).select("path", "length", "modificationTime")
    listing = f"{job_folder}/files"
    try:
        listed = spark.read.schema("run int, path string, length long, modificationTime timestamp").parquet(listing)
        run = listed.agg(F.max("run")).first()[0]
    except AnalysisException:
        run = None
    if run is None:
        run, new = 0, found
    else:
        known = listed.where(F.col("run") == run).drop("run")
        if not start_over and known.join(found, found.columns, "left_anti").isEmpty():
            new = found.join(known, found.columns, "left_anti")
        else:
            run, new = run + 1, found
    new.select(F.lit(run).alias("run"), "*").write.mode("append").parquet(listing)
    return f"{job_folder}/{run}"


def run_until_caught_up(writer, late_rows: str = "warn") -> None:
    """Process everything available now, then stop; rethrows a failure of the stream.

    Rows that came so late that the watermark dropped them give a warning, or an error
    with ``late_rows="fail"``: unless they repeat earlier rows, the result lacks them.
    """
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    late = sum(op["numRowsDroppedByWatermark"] for batch in query.recentProgress for op in batch["stateOperators"])
    if late:
        message = f"{late} rows arrived later than the watermark allows and were dropped"
        if late_rows == "fail":
            raise LateRowsError(message)
        warnings.warn(message, stacklevel=2)


def _newest_version(spark: SparkSession, path: str) -> int | None:
    try:
        return spark.read.schema("version bigint").parquet(f"{path}/versions").agg(F.max("version")).first()[0]
    except AnalysisException:
        return None


def replace_table(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink that replaces the table at ``path`` with each batch.

    Used with complete output mode: every batch carries the whole current
    result. It gets a folder of its own, ``path/version=<id>``, and is listed in
    ``path/versions`` once it is whole, so :func:`read_replaced` finds a whole table at
    any time. A batch replayed after a restart is left as it was if it is listed.
    Older versions stay on storage.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = _newest_version(spark, path)
        if newest is None or newest < batch_id:
            batch.write.mode("overwrite").parquet(f"{path}/version={batch_id}")
            spark.range(batch_id, batch_id + 1, 1, 1).toDF("version").write.mode("append").parquet(f"{path}/versions")

    return write


def read_replaced(spark: SparkSession, path: str) -> DataFrame:
    """The newest whole version of a :func:`replace_table` table."""
    newest = _newest_version(spark, path)
    if newest is None:
        raise FileNotFoundError(f"no version of {path} has been written yet")
    return spark.read.parquet(f"{path}/version={newest}")


def _latest_snapshot(spark: SparkSession, path: str) -> int | None:
    """Batch id of the newest committed snapshot under ``path/snapshots``."""
    try:
        files = spark.read.parquet(f"{path}/snapshots").inputFiles()
    except AnalysisException:
        return None
    ids = [int(m.group(1)) for f in files if (m := re.search(r"/upto=(\d+)/", f))]
    return max(ids) if ids else None


def latest_per_key(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current value of every key from a :func:`keyed_updates` table.

    Reads the newest snapshot plus only the update batches after it; the
    batch folders are partitions, so older ones are pruned from the listing.
    """
    latest = F.max_by(F.struct(*values), F.col("batch")).alias("latest")
    updates = spark.read.parquet(f"{path}/updates")
    upto = _latest_snapshot(spark, path)
    if upto is not None:
        snapshot = spark.read.parquet(f"{path}/snapshots/upto={upto}").withColumn("batch", F.lit(upto))
        updates = updates.where(F.col("batch") > upto).unionByName(snapshot)
    return updates.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"latest.{v}").alias(v) for v in values])


def keyed_updates(
    path: str, keys: list[str], values: list[str], snapshot_every: int = 50
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink keeping each batch's updated rows under its batch id.

    Rows land in ``path/updates/batch=<id>``; rewriting a replayed batch
    replaces the same folder, so updates are idempotent. Every
    ``snapshot_every`` batches the current value of every key is written to
    ``path/snapshots/upto=<id>``, which keeps :func:`latest_per_key` from
    reading an ever-growing number of batches.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*keys, *values).write.mode("overwrite").parquet(f"{path}/updates/batch={batch_id}")
        if snapshot_every and batch_id % snapshot_every == snapshot_every - 1:
            spark = batch.sparkSession
            current = latest_per_key(spark, path, keys, values)
            current.write.mode("overwrite").parquet(f"{path}/snapshots/upto={batch_id}")

    return write
