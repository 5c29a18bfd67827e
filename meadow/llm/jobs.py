"""The corpus operators as jobs over a folder of tables.

Each job takes a session and the folder, reads whole tables and returns its result
with digests in place of long texts and id lists, so that results can be compared
cheaply between runs and with other tools.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meadow.llm import (
    bpe,
    chat,
    exact_dedup,
    licenses,
    near_dedup,
    packing,
    periodic_runs,
    pii,
    quality,
    repeated_passages,
    token_counts,
    token_files,
    whitening,
)
from meadow.llm.tokens import broadcast_vocabulary
from meadow.session import job_folder
from meadow.tables import read_table


def hex_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for chat training and digest what the output says when read back."""
    template = chat.ChatTemplate()
    read = F.transform(
        chat.read_turns(F.col("formatted"), template), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    return (
        chat.format_conversations(turns, template)
        .withColumn("learned", chat.learned_text(F.col("formatted"), F.col("loss_spans"), template))
        .select(
            "conv_id",
            "n_turns",
            hex_digest(F.array_join(read, "")).alias("turns_sha256"),
            F.char_length("learned").cast("long").alias("loss_chars"),
            hex_digest(F.col("learned")).alias("loss_sha256"),
            F.char_length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def ids_crc32(lists: pa.Array) -> pa.Array:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    values, borders = np.asarray(lists.values).astype("<u4"), np.asarray(lists.offsets)
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(borders, borders[1:])], pa.int64())


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and digest each document's ids."""
    path = job_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, end_id=2)
    stored = token_files.read_token_files(spark, path)
    digests = stored.select("doc_id", "n_tokens", "file", F.arrow_udf(ids_crc32, "bigint")("ids").alias("ids_crc32"))
    return token_files.with_corpus_offsets(digests, stored.drop("ids")).select(
        "doc_id", "start", F.col("n_tokens").cast("long").alias("n_tokens"), "ids_crc32"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into sequences of 2048 tokens and list the pieces."""
    return packing.pack_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document and digest its ids and its decoded text."""
    vocabulary = broadcast_vocabulary(spark)
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", bpe.encode_words(F.col("text"), vocabulary).alias("ids"))
        .select("doc_id", "ids", bpe.decode_ids(F.col("ids"), vocabulary).alias("decoded"))
        .select(
            "doc_id",
            F.size("ids").cast("long").alias("n_tokens"),
            hex_digest(F.concat_ws(",", F.col("ids").cast("array<string>"))).alias("ids_sha256"),
            hex_digest(F.col("decoded")).alias("decoded_sha256"),
        )
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: the number of plain spans by kind, and where all spans stand."""
    found = read_table(spark, data_dir, "documents").select("doc_id", pii.personal_data(F.col("text")).alias("spans"))

    def listed(spans) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["plain"] & (s["kind"] == kind))).cast("long")

    plain = F.filter("spans", lambda s: s["plain"])
    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in pii.KINDS],
        hex_digest(listed(plain)).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def equal_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which document of it stays."""
    return exact_dedup.group_copies(read_table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and which document of it stays."""
    return near_dedup.near_duplicate_groups(read_table(spark, data_dir, "documents")).drop("digest")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether it is kept."""
    return quality.rate_documents(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability")],
    )


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph of the corpus that states a licence, with the licence's family."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def revision_token_counts(revised: DataFrame) -> DataFrame:
    """Token counts of documents before and after their ``edits``, encoding only what the edits touch."""
    vocabulary = broadcast_vocabulary(revised.sparkSession)
    return (
        revised.withColumn("tree", token_counts.count_tokens(F.col("text"), vocabulary))
        .withColumn("new", token_counts.recount_tokens(F.col("text"), F.col("tree"), F.col("edits"), vocabulary))
        .select(
            "doc_id",
            F.col("tree.tokens")[1].cast("long").alias("n_tokens_before"),
            F.col("new.tree.tokens")[1].cast("long").alias("n_tokens"),
            F.char_length("new.text").cast("long").alias("n_chars"),
            F.col("new.encoded").alias("encoded_chars"),
        )
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding along the four main axes of all distinct ones, one row for each axis."""
    grid = whitening.on_grid(read_table(spark, data_dir, "embeddings"))
    path = job_folder(spark, "distinct-embeddings")
    grid.select("x").distinct().write.parquet(path)
    length = whitening.common_length(spark.read.parquet(path))
    distinct = spark.read.parquet(path).where(F.size("x") == F.lit(length))
    learned = whitening.learn_whitening(distinct)
    columns = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if learned is None:
        return spark.createDataFrame([], columns)
    explained = F.array(*[F.lit(float(share)) for share in learned.explained]).cast("array<double>")
    return (
        grid.where(F.size("x") == length)
        .select("vec_id", learned.transform(F.col("x")).alias("found"))
        .select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("axis", "whitened"))
        .select(
            "vec_id",
            (F.col("axis") + 1).alias("component"),
            F.lit(learned.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            explained[F.col("axis")].alias("explained"),
            F.lit(whitening.identity_error(distinct, learned)).alias("identity_error"),
        )
    )


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """The run of each document that repeats most often, and digests of all its runs and of the text without them."""
    longest = F.array_max(
        F.transform(
            "runs",
            lambda r: F.struct(
                (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")
            ),
        )
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        periodic_runs.with_runs(docs)
        .withColumn("top", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("top.start")).alias("start"),
            F.col("top.length").alias("length"),
            (-F.col("top.period")).alias("period"),
            F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
            hex_digest(F.array_join(lines, "")).alias("runs_sha256"),
            hex_digest(periodic_runs.said_once(F.col("text"), F.col("runs"))).alias("collapsed_sha256"),
        )
    )


def passage_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes that stand elsewhere too."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return repeated_passages.without_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        hex_digest(F.col("kept")).alias("kept_sha256"),
    )
