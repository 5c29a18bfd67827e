"""Exact copies of documents: find them, or keep one document of each text.

Rows are merged in three steps, so that a text with any number of copies never
meets in one task: each task first merges the copies it has read, the partial
results of a text then meet by text and salt, and one row for each salt is left
for the last merge. Every merge compares whole texts; a digest only says where
rows meet.

A null text counts as empty. Rows that repeat a ``doc_id`` are one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meadow.session import job_folder

SALTS = 16


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _salted(docs: DataFrame, digest, *columns: Column) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        digest(text).alias("digest"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"), text.alias("text"), *columns
    )


def group_copies(docs: DataFrame, digest=text_digest) -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Columns: ``doc_id``, ``keep_id`` (the largest ``doc_id`` with that text, which
    stays), ``group_size``, ``kept`` and ``digest``. Null ids never stay while the
    text has another id. An empty table gives an empty result.

    ``digest`` maps a text column to the key by which equal texts meet. Different
    texts that share a key stay apart.
    """
    spark = docs.sparkSession
    rows = _salted(docs, digest, F.col("doc_id"))
    merged = (
        rows.groupBy("digest", "salt", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .groupBy("digest", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    # The groups without their texts are small; written once, they serve the check and the join.
    path = job_folder(spark, "equal-texts")
    merged.drop("text").write.parquet(path)
    groups = spark.read.parquet(path)
    shared = groups.groupBy("digest").count().where("count > 1").select("digest")
    if shared.isEmpty():
        members = rows.select("doc_id", "digest").join(groups, "digest")
    else:
        clashing = rows.join(shared, "digest", "left_semi")
        by_text = clashing.groupBy("digest", "text").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        members = (
            rows.select("doc_id", "digest")
            .join(groups.join(shared, "digest", "left_anti"), "digest")
            .unionByName(clashing.select("doc_id", "digest", "text").join(by_text, ["digest", "text"]).drop("text"))
        )
    return members.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def drop_copies(docs: DataFrame, digest=text_digest) -> DataFrame:
    """The documents with one row left for each text: the one with the largest ``doc_id``.

    Returns the columns of ``docs``. Among rows with the same id the largest by the
    other columns stays; of a null and an empty text, the row with the larger id.
    """
    names = docs.columns
    others = [F.col(f"`{c}`") for c in names if c not in ("doc_id", "text")]
    row = F.struct(F.col("doc_id"), *others, F.col("text").isNull().alias("no text")).alias("row")
    kept = (
        _salted(docs, digest, row)
        .groupBy("digest", "salt", "text")
        .agg(F.max("row").alias("row"))
        .groupBy("digest", "text")
        .agg(F.max("row").alias("row"))
    )
    text = F.when(~F.col("row.`no text`"), F.col("text"))
    return kept.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in names])
