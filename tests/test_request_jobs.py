"""Request-log jobs and the lookup operator."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meadow.operators.lookup import DuplicateKeyError, lookup
from meadow.plans import request_jobs as jobs
from tests.oracle import assert_same_rows, physical_plan

CHECKED = [
    ("distinct_requests", jobs.DISTINCT_REQUESTS_SQL),
    ("site_url_lookup", jobs.SITE_URL_LOOKUP_SQL),
    ("requests_per_site", jobs.REQUESTS_PER_SITE_SQL),
    ("bytes_by_site", jobs.BYTES_BY_SITE_SQL),
    ("request_bytes_total", jobs.REQUEST_BYTES_TOTAL_SQL),
    ("hourly_requests", jobs.HOURLY_REQUESTS_SQL),
]


@pytest.mark.parametrize("name, sql", CHECKED, ids=[c[0] for c in CHECKED])
def test_matches_duckdb(spark, odd_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), sql, odd_dir)


def test_requests_per_site_order(spark, small_dir):
    assert_same_rows(jobs.requests_per_site(spark, small_dir), jobs.REQUESTS_PER_SITE_SQL, small_dir, ordered=True)


def test_site_totals_add_up(spark, odd_dir):
    by_site = jobs.bytes_by_site(spark, odd_dir).agg(F.sum("total_bytes")).first()[0]
    assert by_site == jobs.request_bytes_total(spark, odd_dir).first().total_bytes


@pytest.fixture()
def directory(spark):
    # made-up directory; one entry has no url
    return spark.createDataFrame(
        [("Alpha", "https://alpha.test/"), ("ALPHA", None), ("Beta", "https://beta.test/")],
        "site_name string, url string",
    )


def test_lookup_keeps_every_row(spark, directory):
    facts = spark.createDataFrame([(1, "Alpha"), (2, "ALPHA"), (2, "ALPHA"), (3, "Beta")], "id int, site_name string")
    rows = sorted(lookup(facts, directory, "site_name", ["url"]).collect())
    assert rows == [(1, "Alpha", "https://alpha.test/"), (2, "ALPHA", None), (2, "ALPHA", None), (3, "Beta", "https://beta.test/")]


@pytest.mark.parametrize("broadcast_rows", [10, 0])
def test_lookup_fails_on_missing_key(spark, directory, broadcast_rows):
    facts = spark.createDataFrame([(1, "Alpha"), (2, "alpha")], "id int, site_name string")
    with pytest.raises(PySparkException, match="no entry for site_name = alpha"):
        lookup(facts, directory, "site_name", ["url"], broadcast_max_rows=broadcast_rows).collect()


def test_lookup_fails_on_duplicate_key(spark, directory):
    doubled = directory.unionByName(directory.limit(1))
    facts = spark.createDataFrame([(1, "Beta")], "id int, site_name string")
    with pytest.raises(DuplicateKeyError):
        lookup(facts, doubled, "site_name", ["url"])


def test_lookup_broadcasts_small_directory(spark, directory):
    facts = spark.createDataFrame([(1, "Alpha")], "id int, site_name string")
    assert "BroadcastHashJoin" in physical_plan(lookup(facts, directory, "site_name", ["url"]))
