"""Jobs over the request log ``site_requests`` and the ``site_directory``.

Requests may be delivered twice as identical rows. Deduplication shuffles on
the request id, which spreads evenly even when one site holds a large share of
the log; per-site totals are then combined map-side before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meadow.operators.bursts import bursts
from meadow.operators.lookup import lookup
from meadow.session import job_folder
from meadow.tables import read_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_requests")


def _directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_directory")


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log without repeated deliveries: one row per distinct row."""
    return _requests(spark, data_dir).distinct()


def site_url_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged request with its site's URL; fails on an unknown or duplicated site."""
    requests = _requests(spark, data_dir).select("request_id", "site_name")
    return lookup(requests, _directory(spark, data_dir), "site_name", ["url"], on_missing="error")


def requests_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests per site with the site's URL, busiest first."""
    counts = (
        _requests(spark, data_dir)
        .groupBy("site_name")
        .agg(F.count_distinct("request_id").alias("requests"))
    )
    enriched = lookup(counts, _directory(spark, data_dir), "site_name", ["url"], on_missing="null")
    return enriched.select("site_name", "url", "requests").orderBy(F.desc("requests"), F.asc("site_name"))


def bytes_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total response bytes per site over distinct requests; null bytes skipped."""
    unique = _requests(spark, data_dir).select("request_id", "site_name", "bytes").distinct()
    return unique.groupBy("site_name").agg(F.sum("bytes").cast("bigint").alias("total_bytes"))


def request_bytes_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests and their total bytes, published as the job metric ``request_bytes_total``.

    The totals are exact 64-bit aggregates. The metric is observed on the
    final one-row result, inside the job's result stage, so each task's
    contribution is counted once even when tasks are retried. The row is
    written to the job's output folder and read back.
    """
    unique = _requests(spark, data_dir).select("request_id", "bytes").distinct()
    totals = unique.agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("total_bytes")
    )
    metric = Observation("request_bytes_total")
    observed = totals.observe(
        metric, F.sum("requests").alias("requests"), F.sum("total_bytes").alias("total_bytes")
    )
    out = job_folder(spark, "request_bytes_total")
    observed.write.mode("overwrite").parquet(out)
    metric.get  # the named metric is published once the write has finished
    return spark.read.parquet(out)


def hourly_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests per site and hour of request time (UTC hours), in batch."""
    unique = _requests(spark, data_dir).select("request_id", "site_name", "requested_at").distinct()
    return unique.groupBy("site_name", F.window("requested_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests")
    )



def request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's runs of requests with less than 30 minutes from one to the next."""
    runs = bursts(_requests(spark, data_dir), "request_id", "site_name", "requested_at", gap_seconds=30 * 60)
    return runs.withColumnRenamed("events", "requests")


_UNIQUE = "(SELECT DISTINCT * FROM site_requests)"

# DuckDB statements stating what the request jobs return.
DISTINCT_REQUESTS_SQL = "SELECT DISTINCT * FROM site_requests"

SITE_URL_LOOKUP_SQL = """
SELECT r.request_id, r.site_name, d.url FROM site_requests r JOIN site_directory d ON r.site_name = d.site_name
"""

REQUESTS_PER_SITE_SQL = f"""
SELECT r.site_name, d.url, r.requests
FROM (SELECT site_name, CAST(count(DISTINCT request_id) AS BIGINT) AS requests FROM site_requests GROUP BY site_name) r
LEFT JOIN site_directory d ON r.site_name = d.site_name
ORDER BY r.requests DESC, r.site_name
"""

BYTES_BY_SITE_SQL = f"SELECT site_name, CAST(sum(bytes) AS BIGINT) AS total_bytes FROM {_UNIQUE} GROUP BY site_name"

REQUEST_BYTES_TOTAL_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM (SELECT DISTINCT request_id, bytes FROM site_requests)
"""

REQUEST_BURSTS_SQL = """
WITH r AS (SELECT DISTINCT request_id, site_name, requested_at FROM site_requests),
g AS (
  SELECT site_name, requested_at,
         coalesce(requested_at - lag(requested_at) OVER w >= INTERVAL 30 MINUTE, true) AS apart
  FROM r WINDOW w AS (PARTITION BY site_name ORDER BY requested_at, request_id)
), n AS (
  SELECT site_name, requested_at,
         sum(apart::INT) OVER (PARTITION BY site_name ORDER BY requested_at RANGE UNBOUNDED PRECEDING) AS run
  FROM g
)
SELECT site_name, min(requested_at) AS started_at, max(requested_at) AS ended_at, CAST(count(*) AS BIGINT) AS requests
FROM n GROUP BY site_name, run
"""

HOURLY_REQUESTS_SQL = """
SELECT site_name, date_trunc('hour', requested_at) AS window_start, CAST(count(DISTINCT request_id) AS BIGINT) AS requests
FROM site_requests GROUP BY 1, 2
"""
