"""Streaming jobs: each takes a streaming DataFrame plus output and checkpoint folders.

Each call processes everything available and stops (``availableNow``); the
same call later picks up new input from the checkpoint. Outputs are tables
that a batch reader can read at any time; complete tables are read with
``runner.read_replaced``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meadow.functions.words import split_words
from meadow.operators.lookup import lookup
from meadow.operators.text_stats import line_totals
from meadow.sources import csv_lines
from meadow.streaming.runner import keyed_updates, replace_table, run_until_caught_up


def value_counts(stream: DataFrame, column: str, out: str, checkpoint: str) -> None:
    """Maintain rows per value of ``column`` (null is a value) as a complete table at ``out``."""
    counts = stream.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(replace_table(out))
    run_until_caught_up(writer.option("checkpointLocation", checkpoint))


def word_counts(lines: DataFrame, out: str, checkpoint: str, line_col: str = "line") -> None:
    """Maintain the occurrence count of every distinct token."""
    words = lines.select(F.explode(split_words(F.col(line_col))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(replace_table(out))
    run_until_caught_up(writer.option("checkpointLocation", checkpoint))


def word_length_totals(lines: DataFrame, out: str, checkpoint: str, line_col: str = "line") -> None:
    """Maintain running word and letter totals and the mean word length in a one-row table."""
    totals = line_totals(lines, line_col).agg(
        F.coalesce(F.sum("words"), F.lit(0)).cast("bigint").alias("words"),
        F.coalesce(F.sum("letters"), F.lit(0)).cast("bigint").alias("letters"),
    )
    with_mean = totals.select(
        "words", "letters", F.when(F.col("words") > 0, F.col("letters") / F.col("words")).alias("avg_word_length")
    )
    writer = with_mean.writeStream.outputMode("complete").foreachBatch(replace_table(out))
    run_until_caught_up(writer.option("checkpointLocation", checkpoint))


def intake(lines: DataFrame, columns: Sequence[tuple[str, str]], out: str, checkpoint: str) -> None:
    """Load arriving CSV lines: complete ones into ``out/accepted``, faulty ones into ``out/quarantine``.

    Both tables keep ``file_name`` and ``line_no``. The typed table has the ``columns``; quarantine
    has them too, with the raw ``line`` and ``missing``, the names of those that are null.

    Each batch has a folder of its own in both tables and is listed in ``out/batches`` once both are
    written. A batch that is tried again after a stop replaces its folders, so no line is
    lost or loaded twice. Read the tables with :func:`read_intake`.
    """
    names = [name for name, _ in columns]

    def write(batch: DataFrame, batch_id: int) -> None:
        typed = csv_lines.read_typed_lines(batch, columns, keep=("file_name", "line_no", "line"))
        absent = F.filter(F.array(*[F.when(F.col(n).isNull(), n) for n in names]), lambda name: name.isNotNull())
        typed = typed.withColumn("missing", absent).persist()
        try:
            accepted = typed.where(F.size("missing") == 0).drop("line", "missing")
            accepted.write.mode("overwrite").parquet(f"{out}/accepted/batch={batch_id}")
            typed.where(F.size("missing") > 0).write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        finally:
            typed.unpersist()
        batches = batch.sparkSession.range(batch_id, batch_id + 1, 1, 1).toDF("batch")
        batches.write.mode("overwrite").parquet(f"{out}/batches/{batch_id}")

    run_until_caught_up(lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def read_intake(spark: SparkSession, out: str, table: str) -> DataFrame:
    """Table ``accepted`` or ``quarantine`` of :func:`intake`, without batches that were cut short."""
    batches = spark.read.option("recursiveFileLookup", True).parquet(f"{out}/batches")
    rows = spark.read.parquet(f"{out}/{table}")
    return rows.join(F.broadcast(batches.select(F.col("batch").cast("int"))), "batch", "left_semi").drop("batch")


def enrich(
    stream: DataFrame, dim: DataFrame, key: str, values: Sequence[str], keep: Sequence[str], out: str, checkpoint: str
) -> None:
    """Append every streamed row, enriched from ``dim``, to the Parquet table at ``out``.

    The file sink commits each batch in its metadata log, so a restarted
    stream neither loses nor repeats rows. A key missing from ``dim`` stops
    the stream with an error.
    """
    enriched = lookup(stream.select(*keep), dim, key, values, on_missing="error")
    writer = enriched.writeStream.format("parquet").outputMode("append").option("path", out)
    run_until_caught_up(writer.option("checkpointLocation", checkpoint))


def hourly_distinct(
    stream: DataFrame,
    key: str,
    group: str,
    event_time: str,
    out: str,
    checkpoint: str,
    lateness: str = "96 hours",
    snapshot_every: int = 50,
    late_rows: str = "warn",
) -> None:
    """Distinct ``key`` per ``group`` and hour of ``event_time``, kept up to date.

    Repeated deliveries are dropped by ``key``. The watermark on event time
    trails the latest event by ``lateness``, which must exceed the longest
    delay between an event and its arrival, so no late row is dropped while
    state for old hours and old keys is still released. Each batch's updated
    hours are kept by :func:`keyed_updates`, with a snapshot of all hours
    every ``snapshot_every`` batches; read them with ``latest_per_key``. Rows later
    than ``lateness`` give a warning, or an error with ``late_rows="fail"``.
    """
    watermarked = stream.withWatermark(event_time, lateness)
    unique = watermarked.dropDuplicates([key, event_time])
    counts = unique.groupBy(group, F.window(event_time, "1 hour").alias("window")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    rows = counts.select(group, F.col("window.start").alias("window_start"), "requests")
    sink = keyed_updates(out, [group, "window_start"], ["requests"], snapshot_every)
    writer = rows.writeStream.outputMode("update").foreachBatch(sink)
    run_until_caught_up(writer.option("checkpointLocation", checkpoint), late_rows)


def _all_present(columns: Sequence[str]):
    condition = F.lit(True)
    for c in columns:
        condition = condition & F.col(c).isNotNull()
    return condition


def score(stream: DataFrame, model: PipelineModel, required: Sequence[str], keep: Sequence[str], out: str, checkpoint: str) -> None:
    """Append the model's predictions for every streamed row with all ``required`` columns."""
    scored = model.transform(stream.where(_all_present(required))).select(*keep)
    writer = scored.writeStream.format("parquet").outputMode("append").option("path", out)
    run_until_caught_up(writer.option("checkpointLocation", checkpoint))


def running_confusion(
    stream: DataFrame,
    model: PipelineModel,
    required: Sequence[str],
    label: str,
    predicted: str,
    out: str,
    checkpoint: str,
) -> None:
    """Maintain rows per (true ``label``, ``predicted`` label) for streamed rows the model scores.

    Rows need every ``required`` column and a label. The state and the table
    at ``out`` hold one row per pair of classes, whatever the stream's size,
    and each batch's counts are combined per partition before the shuffle.
    """
    labelled = stream.where(_all_present([*required, label]))
    scored = model.transform(labelled)
    counts = scored.groupBy(F.col(label).alias("label"), F.col(predicted).alias("prediction")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(replace_table(out))
    run_until_caught_up(writer.option("checkpointLocation", checkpoint))
