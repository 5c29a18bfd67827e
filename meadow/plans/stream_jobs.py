"""Streaming jobs over the source tables, each table read as a stream of files.

Folders are named after the input, so running a job again for the same input
reads only the files that have arrived since. A table that has been replaced is
read from the start.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meadow.operators import classification, persistence
from meadow.plans import intake_jobs, model_jobs, request_jobs, specimen_jobs, text_jobs
from meadow.session import input_folder, input_version
from meadow.streaming import jobs
from meadow.streaming.runner import LateRowsError, latest_per_key, read_replaced, state_folder, table_stream
from meadow.tables import read_table, table_path


def _folder(spark: SparkSession, job: str, data_dir: str, table: str, start_over: bool = False) -> str:
    return state_folder(spark, input_folder(spark, job, data_dir), data_dir, table, start_over)


def streaming_species_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimens per species label, maintained as specimen rows stream in."""
    folder = _folder(spark, "streaming_species_counts", data_dir, "specimens")
    stream = table_stream(spark, data_dir, "specimens").select("species")
    jobs.value_counts(stream, "species", f"{folder}/counts", f"{folder}/checkpoint")
    return read_replaced(spark, f"{folder}/counts")


def streaming_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct token, maintained as corpus lines stream in."""
    folder = _folder(spark, "streaming_word_counts", data_dir, "doc_lines")
    stream = table_stream(spark, data_dir, "doc_lines").select("line")
    jobs.word_counts(stream, f"{folder}/counts", f"{folder}/checkpoint")
    return read_replaced(spark, f"{folder}/counts")


def streaming_word_length_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word and letter totals and mean word length over streamed lines."""
    folder = _folder(spark, "streaming_word_length_average", data_dir, "doc_lines")
    stream = table_stream(spark, data_dir, "doc_lines").select("line")
    jobs.word_length_totals(stream, f"{folder}/totals", f"{folder}/checkpoint")
    return read_replaced(spark, f"{folder}/totals")


def streaming_specimen_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV intake lines loaded as they arrive, each once, with the columns that each line lacks.

    Complete lines go to a typed specimen table and faulty ones, with their raw text, to
    quarantine; the result holds both.
    """
    folder = _folder(spark, "streaming_specimen_intake", data_dir, "specimen_csv")
    stream = table_stream(spark, data_dir, "specimen_csv").select("file_name", "line_no", "line")
    jobs.intake(stream, intake_jobs.SPECIMEN_COLUMNS, f"{folder}/tables", f"{folder}/checkpoint")
    accepted = jobs.read_intake(spark, f"{folder}/tables", "accepted")
    nothing = F.array().cast("array<string>")
    return accepted.withColumn("missing", nothing).unionByName(
        jobs.read_intake(spark, f"{folder}/tables", "quarantine").drop("line")
    )


def streaming_site_url_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed requests enriched with site URLs, appended to an output table."""
    folder = _folder(spark, "streaming_site_url_lookup", data_dir, "site_requests")
    stream = table_stream(spark, data_dir, "site_requests")
    directory = read_table(spark, data_dir, "site_directory")
    jobs.enrich(
        stream, directory, "site_name", ["url"], ["request_id", "site_name"], f"{folder}/enriched", f"{folder}/checkpoint"
    )
    return spark.read.parquet(f"{folder}/enriched")


def streaming_hourly_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests per site and hour of request time, late rows included.

    Requests that arrive later than the watermark allows make the stream start over: all
    files then form its first batch, from which no watermark drops anything.
    """

    def count(start_over: bool) -> str:
        folder = _folder(spark, "streaming_hourly_requests", data_dir, "site_requests", start_over)
        stream = table_stream(spark, data_dir, "site_requests")
        jobs.hourly_distinct(
            stream, "request_id", "site_name", "requested_at", f"{folder}/updates", f"{folder}/checkpoint", late_rows="fail"
        )
        return folder

    try:
        folder = count(start_over=False)
    except LateRowsError:
        folder = count(start_over=True)
    return latest_per_key(spark, f"{folder}/updates", ["site_name", "window_start"], ["requests"])


def _scoring_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """The state folder of a job that scores specimens with the saved tree.

    The tree belongs to the specimen files that it was learned from. When these change, the
    next tree is another one, and the stream starts over, so that one tree scores all rows.
    """
    version = input_version(spark, table_path(data_dir, "specimens"))
    return input_folder(spark, job, data_dir, version)


def saved_tree(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Load the tree scorer saved for the specimens in ``data_dir``, fitting and saving it first if none is."""
    path = model_jobs.tree_model_path(spark, data_dir)
    if not persistence.is_saved(spark, path):
        model_jobs.save_tree_model(spark, data_dir)
    return persistence.load_model(path)


def streaming_specimen_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed specimens scored by the tree pipeline that batch scoring saved, loaded once.

    When no tree has been saved for this input yet, one is fitted and saved first.
    """
    folder = _scoring_folder(spark, "streaming_specimen_scoring", data_dir)
    stream = table_stream(spark, data_dir, "specimens")
    jobs.score(
        stream,
        saved_tree(spark, data_dir),
        model_jobs.MEASURES,
        ["specimen_id", "prediction", "predicted_species"],
        f"{folder}/scored",
        f"{folder}/checkpoint",
    )
    return spark.read.parquet(f"{folder}/scored")


def tree_model_stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted metrics of the saved tree over labelled specimens as they stream in.

    Every streamed specimen with its four measurements and a species is scored
    by the saved tree; the stream keeps the (species, predicted species)
    counts, and the metrics are read from that table, so they are current
    after every batch. A species the tree never saw counts as misclassified.
    """
    folder = _scoring_folder(spark, "tree_model_stream_metrics", data_dir)
    stream = table_stream(spark, data_dir, "specimens")
    return stream_metrics(spark, saved_tree(spark, data_dir), stream, folder)


def stream_metrics(spark: SparkSession, model: PipelineModel, stream: DataFrame, folder: str) -> DataFrame:
    """Keep the confusion counts of ``model`` over a specimen ``stream`` in ``folder``; return the metrics."""
    jobs.running_confusion(
        stream, model, model_jobs.MEASURES, "species", "predicted_species", f"{folder}/confusion", f"{folder}/checkpoint"
    )
    metrics = classification.metrics_from_confusion(read_replaced(spark, f"{folder}/confusion"))
    return metrics.withColumnRenamed("test_rows", "scored_rows")


# DuckDB statements stating what each stream's table holds once all rows have arrived.
STREAMING_SPECIES_COUNTS_SQL = specimen_jobs.SPECIES_COUNTS_SQL
STREAMING_WORD_COUNTS_SQL = f"SELECT word, occurrences FROM ({text_jobs.WORD_LENGTH_TOTALS_SQL})"
STREAMING_WORD_LENGTH_AVERAGE_SQL = text_jobs.WORD_LENGTH_AVERAGE_SQL
STREAMING_SITE_URL_LOOKUP_SQL = request_jobs.SITE_URL_LOOKUP_SQL
STREAMING_HOURLY_REQUESTS_SQL = request_jobs.HOURLY_REQUESTS_SQL
