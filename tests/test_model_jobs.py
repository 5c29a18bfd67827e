"""Feature, classification and clustering jobs: DuckDB checks and model laws."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meadow.operators import  features
from meadow.plans import model_jobs as jobs
from tests.oracle import assert_same_rows


@pytest.mark.parametrize(
    "name, sql",
    [
        ("feature_assembly", jobs.FEATURE_ASSEMBLY_SQL),
        ("feature_normalization", jobs.FEATURE_NORMALIZATION_SQL),
        ("species_label_index", jobs.SPECIES_LABEL_INDEX_SQL),
    ],
)
def test_matches_duckdb(spark, odd_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), sql, odd_dir)


def test_split_is_repeatable_and_balanced(spark, small_dir):
    first = {r.specimen_id: r.side for r in jobs.train_test_split(spark, small_dir).collect()}
    ids = spark.createDataFrame([(i,) for i in first], "specimen_id bigint").repartition(7)
    again = {r.specimen_id: r.side for r in features.hash_split(ids, ["specimen_id"], seed=42).collect()}
    assert again == first
    n = len(first)
    share = sum(side == "train" for side in first.values()) / n
    assert abs(share - 0.7) <= 0.01 + 3 / math.sqrt(n)
    other = {r.specimen_id: r.side for r in features.hash_split(ids, ["specimen_id"], seed=7).collect()}
    assert other != first


def test_label_order_breaks_ties_by_code_point(spark):
    df = spark.createDataFrame([(x,) for x in ["b", "a", "c", "c", "10", "9", None]], "species string")
    rows = features.label_index_table(spark, df, "species").orderBy("label_index").collect()
    assert [r.label for r in rows] == ["c", "10", "9", "a", "b"]


def test_categorical_codes(spark):
    rows = [(-1.0, 1.0, 5.0), (0.0, 2.0, 6.0), (2.0, 3.0, 7.0), (2.0, 4.0, 8.0), (0.0, 5.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    slots = {r.feature: r for r in features.categorical_slots(spark, df, ["a", "b", "c"]).collect()}
    assert slots["a"].is_categorical and slots["a"].codes == {-1.0: 1, 0.0: 0, 2.0: 2}
    assert not slots["b"].is_categorical and slots["b"].codes is None
    assert slots["c"].codes == {5.0: 0, 6.0: 1, 7.0: 2, 8.0: 3}


def test_normalizer_keeps_zero_vector(spark):
    df = spark.createDataFrame([(3.0, 4.0), (0.0, 0.0)], "x double, y double")
    rows = features.normalize_array(df, ["x", "y"]).collect()
    assert [r.normalized for r in rows] == [[0.6, 0.8], [0.0, 0.0]]


@pytest.fixture(scope="module")
def tree(spark, small_dir):
    return jobs.fit_species_classifier(spark, small_dir, "tree")


def test_tree_scores(spark, small_dir, tree):
    fitted, scored = tree
    rows = scored.collect()
    train, test = jobs.split_usable(spark, small_dir)
    seen = {r.species for r in train.select("species").distinct().collect()}
    assert len(rows) == test.where(F.col("species").isin(list(seen))).count()
    for r in rows:
        assert sum(r.probability) == pytest.approx(1.0)
        assert r.probability.index(max(r.probability)) == int(r.prediction)
        assert r.predicted_species == fitted.labels[int(r.prediction)]
    assert sum(r.prediction == r.label_index for r in rows) / len(rows) >= 0.8


def test_forest_quality(spark, small_dir):
    row = jobs.forest_classifier_metrics(spark, small_dir).first()
    assert row.accuracy >= 0.8 and row.weighted_recall == pytest.approx(row.accuracy)


def test_batch_scoring_reproduces_predictions(spark, small_dir, tree):
    _, scored = tree
    reloaded = {r.specimen_id: r.predicted_species for r in jobs.tree_model_batch_scoring(spark, small_dir).collect()}
    for r in scored.select("specimen_id", "predicted_species").collect():
        assert reloaded[r.specimen_id] == r.predicted_species


def test_kmeans_laws(spark, odd_dir):
    fitted, rows = jobs.fit_species_clusters(spark, odd_dir)
    assigned = fitted.transform(rows)
    centers = [list(c) for c in fitted.stages[-1].clusterCenters()]
    collected = assigned.select("normalized", "cluster").collect()
    sums = [[0.0] * 5 for _ in centers]
    counts = [0] * len(centers)
    for r in collected:
        v = r.normalized.toArray()
        distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centers]
        assert distances[r.cluster] == pytest.approx(min(distances))
        counts[r.cluster] += 1
        sums[r.cluster] = [s + x for s, x in zip(sums[r.cluster], v)]
    assert all(counts)
    for c, center in enumerate(centers):
        assert all(abs(s / counts[c] - x) <= 0.01 for s, x in zip(sums[c], center))
        assert all(0 <= x <= 1 for x in center)
    sizes = {r.cluster: r.rows for r in jobs.kmeans_cluster_sizes(spark, odd_dir).collect()}
    assert sizes == {c: n for c, n in enumerate(counts)}


def test_reloaded_kmeans_matches(spark, odd_dir):
    direct = {r.specimen_id: r.cluster for r in jobs.specimen_kmeans(spark, odd_dir).collect()}
    reloaded = {r.specimen_id: r.cluster for r in jobs.kmeans_model_reload_score(spark, odd_dir).collect()}
    refit = {r.specimen_id: r.cluster for r in jobs.kmeans_definition_save_reload_fit(spark, odd_dir).collect()}
    assert reloaded == direct
    assert refit == direct


def test_cluster_reports_share_one_fit(spark, small_dir):
    assigned = Counter(r.cluster for r in jobs.specimen_kmeans(spark, small_dir).collect())
    # Another split of the input would lead a new fit elsewhere.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        sizes = {r.cluster: r.rows for r in jobs.kmeans_cluster_sizes(spark, small_dir).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sizes == assigned


def test_contingency_adds_up(spark, odd_dir):
    table = jobs.kmeans_species_contingency(spark, odd_dir)
    sizes = {r.cluster: r.rows for r in jobs.kmeans_cluster_sizes(spark, odd_dir).collect()}
    per_cluster = {r.cluster: r.total for r in table.groupBy("cluster").agg(F.sum("rows").alias("total")).collect()}
    assert per_cluster == sizes


def test_kmeans_without_label_uses_four_slots(spark, odd_dir):
    rows, _ = jobs.fit_species_clusters(spark, odd_dir)
    assigned = jobs.kmeans_without_label(spark, odd_dir)
    assert assigned.count() == jobs.cluster_input(spark, odd_dir).count()
    purity = (
        assigned.groupBy("cluster", "species").count()
        .groupBy("cluster").agg(F.max("count").alias("top"), F.sum("count").alias("n"))
        .agg(F.sum("top") / F.sum("n")).first()[0]
    )
    assert purity >= 0.8


def test_comparison_uses_one_split(spark, small_dir):
    rows = {r.model: r for r in jobs.classifier_comparison(spark, small_dir).collect()}
    assert set(rows) == {"decision_tree", "random_forest"}
    assert rows["decision_tree"].test_rows == rows["random_forest"].test_rows
    for row in rows.values():
        assert row.weighted_recall == pytest.approx(row.accuracy)
        assert row.accuracy >= 0.8
