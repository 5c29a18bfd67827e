"""Outliers, estimates and tree settings for specimens, and bursts of requests. Small rows are made up."""

from __future__ import annotations

import math
import random
from datetime import date
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from meadow.operators.bursts import bursts
from meadow.operators.drift import weekly_drift
from meadow.operators.estimates import estimate_missing
from meadow.operators.quantiles import exact_quantiles
from meadow.operators.repair import repair_units
from meadow.operators.search_index import search_index
from meadow.plans import model_jobs, request_jobs, specimen_jobs, text_jobs
from meadow.tables import read_table
from tests.oracle import assert_same_rows, duckdb_rows, normalized


def test_jobs_equal_their_sql(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        assert_same_rows(specimen_jobs.specimen_outliers(spark, data_dir), specimen_jobs.SPECIMEN_OUTLIERS_SQL, data_dir)
        assert_same_rows(specimen_jobs.specimen_table_repair(spark, data_dir), specimen_jobs.SPECIMEN_TABLE_REPAIR_SQL, data_dir)
        assert_same_rows(specimen_jobs.measurement_drift(spark, data_dir), specimen_jobs.MEASUREMENT_DRIFT_SQL, data_dir)
        assert_same_rows(request_jobs.request_bursts(spark, data_dir), request_jobs.REQUEST_BURSTS_SQL, data_dir)
        assert_same_rows(text_jobs.document_search_index(spark, data_dir), text_jobs.DOCUMENT_SEARCH_INDEX_SQL, data_dir)


def test_quantiles_of_a_group_that_fills_many_tasks(spark, scratch_dir):
    chooser = random.Random(6)
    rows = [("big", round(chooser.gauss(0, 5), 2)) for _ in range(3000)] + [(None, 1.0), (None, 4.0), ("one", 2.5), ("none", math.nan)]
    rows += [("big", None), ("big", math.inf), ("same", 3.0), ("same", 3.0)]
    df = spark.createDataFrame(rows, "kind string, size double")
    # Otherwise so few rows would be joined in one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        quantiles = exact_quantiles(df, ["kind"], "size", {"low": 0.25, "high": 0.9}, f"{scratch_dir}/q").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found = {r.kind: (r.low, r.high) for r in quantiles}
    big = [v for k, v in rows if k == "big" and v is not None and math.isfinite(v)]
    np.testing.assert_allclose(found.pop("big"), np.quantile(big, [0.25, 0.9]))
    np.testing.assert_allclose(found.pop(None), [1.75, 3.7])
    assert found == {"one": (2.5, 2.5), "same": (3.0, 3.0)}
    spread = spark.read.parquet(f"{scratch_dir}/q").where("kind = 'big'").select("part").distinct().count()
    assert spread > 2


def test_index_splits_frequent_words_without_changing_the_result(spark, small_dir, scratch_dir):
    lines = read_table(spark, small_dir, "doc_lines")
    index = search_index(lines, "doc_name", "line", f"{scratch_dir}/index", frequent=3)
    assert normalized(map(tuple, index.collect())) == normalized(duckdb_rows(text_jobs.DOCUMENT_SEARCH_INDEX_SQL, small_dir))


def test_bursts_end_at_a_gap_and_pass_midnight(spark):
    minutes = [0, 29, 58, 88, 1425, 1440, 1469, 1499]
    rows = [(i, "s", m) for i, m in enumerate(minutes)] + [(0, "s", 0), (90, "S", 5), (91, "S", 5), (92, None, 7)]
    events = spark.createDataFrame(rows, "id long, site string, minute long").withColumn("at", F.timestamp_seconds(F.col("minute") * 60))
    found = bursts(events, "id", "site", "at", 1800)
    minute = [(F.unix_timestamp(c) / 60).cast("int") for c in ("started_at", "ended_at")]
    assert sorted(map(str, map(tuple, found.select("site", *minute, "events").collect()))) == sorted(
        map(str, [("s", 0, 58, 3), ("s", 88, 88, 1), ("s", 1425, 1469, 3), ("s", 1499, 1499, 1), ("S", 5, 5, 2), (None, 7, 7, 1)])
    )


def test_hidden_measurements_are_estimated_well(spark, small_dir):
    specimens = read_table(spark, small_dir, "specimens")
    hide = F.pmod(F.xxhash64("specimen_id"), F.lit(10)) == 0
    known = {r.specimen_id: r.petal_length for r in specimens.where(hide & F.col("petal_length").isNotNull()).collect()}
    changed = specimens.withColumn("petal_length", F.when(~hide, F.col("petal_length")))
    # One specimen of which nothing is known.
    blank = changed.limit(1).select(
        F.lit(-1).cast("long").alias("specimen_id"),
        *[F.lit(None).cast(t).alias(c) for c, t in changed.dtypes if c != "specimen_id"],
    )
    table = changed.unionByName(blank)
    rows = estimate_missing(table, "specimen_id", model_jobs.MEASURES, "species", seed=1).collect()
    nulls = table.select(*[F.count_if(F.col(m).isNull()).alias(m) for m in model_jobs.MEASURES]).first().asDict()
    assert {m: sum(r.measure == m for r in rows) for m in model_jobs.MEASURES} == nulls
    assert len({(r.specimen_id, r.measure) for r in rows}) == len(rows) and all(r.estimate is not None for r in rows)
    estimates = {r.specimen_id: r.estimate for r in rows if r.measure == "petal_length"}
    middle = median(known.values())
    error = median(abs(estimates[i] - v) for i, v in known.items())
    assert error <= 0.4 * median(abs(middle - v) for v in known.values())
    least, most = changed.agg(F.min("petal_length"), F.max("petal_length")).first()
    assert all(least <= e <= most for e in estimates.values())


def test_measure_without_known_values_has_null_estimates(spark):
    rows = [(1, None, 2.0, "a"), (2, None, None, None), (3, None, 4.0, "b")]
    df = spark.createDataFrame(rows, "id long, x double, y double, kind string")
    found = {(r.id, r.measure): r.estimate for r in estimate_missing(df, "id", ["x", "y"], "kind", seed=1).collect()}
    assert set(found) == {(1, "x"), (2, "x"), (3, "x"), (2, "y")}
    assert found[1, "x"] is None and 2.0 <= found[2, "y"] <= 4.0


def test_tuning_chooses_the_most_accurate_setting(spark, small_dir):
    rows = model_jobs.species_tree_tuning(spark, small_dir).collect()
    assert {(r.impurity, r.max_depth) for r in rows} == {(i, d) for i in ("gini", "entropy") for d in (2, 5, 8)}
    (chosen,) = [r for r in rows if r.chosen]
    assert chosen == min(rows, key=lambda r: (-r.cv_accuracy, r.max_depth, r.impurity != "gini"))
    assert [r.test_accuracy is not None for r in rows] == [r.chosen for r in rows]
    assert chosen.test_accuracy >= model_jobs.tree_classifier_metrics(spark, small_dir).first().accuracy - 0.02


def test_drift_over_many_weeks_equals_comparing_all_values(spark, scratch_dir):
    chooser = random.Random(8)
    monday = 1_767_571_200  # 2026-01-05
    rows = [(monday + 7 * 86400 * w + chooser.randrange(7 * 86400), round(chooser.gauss(w / 9, 2), 1)) for w in (0, 1, 2, 5, 6, 11, 40) for _ in range(60)]
    rows += [(monday - 1, None), (monday - 1, math.nan), (monday + 7 * 86400 * 41, 1000.0), (None, 5.0), (monday + 7 * 86400 * 50, math.inf)]
    df = spark.createDataFrame(rows, "at long, x double").withColumn("at", F.timestamp_seconds("at"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r.week_start.toordinal(): (r.measured, r.drift) for r in weekly_drift(df, "at", ["x"], f"{scratch_dir}/drift").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    start = date(2026, 1, 5).toordinal()
    weeks = {}
    for at, x in rows:
        if at is not None:
            weeks.setdefault(start + (at - monday) // (7 * 86400) * 7, []).extend([x] if x is not None and math.isfinite(x) else [])
    earlier = []
    assert set(found) == set(weeks)
    for week, values in sorted(weeks.items()):
        gaps = [abs(np.mean(np.array(values) <= x) - np.mean(np.array(earlier) <= x)) for x in values + earlier if values and earlier]
        assert found[week] == (len(values), pytest.approx(max(gaps)) if gaps else None)
        earlier += values
    assert spark.read.parquet(f"{scratch_dir}/drift").select("part").distinct().count() > 2


def test_repair_finds_rows_in_millimetres(spark, scratch_dir):
    rows = [(i, 5.0 + i % 3 / 10, 2.0, "Rosa ") for i in range(9)]
    rows += [(20, 52.0, None, " rosa"), (21, None, 21.0, "ROSA"), (22, 9.0, 9.0, "rosa"), (23, None, -1.0, "\t"), (24, math.inf, math.nan, None), (22, 9.0, 9.0, "rosa")]
    df = spark.createDataFrame(rows, "id long, x double, y double, kind string")
    repaired = repair_units(df, ["x", "y"], "kind", f"{scratch_dir}/repair").where("id >= 20")
    assert sorted(map(tuple, repaired.collect())) == [
        (20, 5.2, None, "rosa", True), (21, None, 2.1, "rosa", True), (22, 9.0, 9.0, "rosa", False), (22, 9.0, 9.0, "rosa", False),
        (23, None, None, None, False), (24, None, None, None, False),
    ]
