"""Token ids of a corpus as ORC files, for training jobs that read them in parallel.

Documents are stored in ascending ``doc_id`` order. ORC packs the id lists with
integer run-length encoding, keeps a row index for every 10,000 rows and a Bloom
filter on ``doc_id``, and cuts files into stripes that readers take independently;
a query for some documents reads only the stripes that may hold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meadow.llm.tokens import broadcast_vocabulary, encode_column

STRIPE_BYTES = 64 * 1024 * 1024


def write_token_files(docs: DataFrame, path: str, vocabulary_path: str | None = None, end_id: int | None = None) -> None:
    """Encode each document's whole text and write ``doc_id``, ``n_tokens`` and ``ids`` under ``path``.

    ``end_id`` is appended to each document if given. A null text counts as empty, a
    null ``doc_id`` comes first, and rows with the same id keep one place after
    another. An empty table writes files without rows.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)
    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .select("doc_id", encode_column(F.col("text"), vocabulary, end_id).alias("ids"))
        .select("doc_id", F.size("ids").alias("n_tokens"), "ids")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", "10000")
        .option("orc.stripe.size", str(STRIPE_BYTES))
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: ``doc_id``, ``n_tokens``, ``ids`` and the ``file`` that holds each."""
    return spark.read.orc(path).select("doc_id", "n_tokens", "ids", F.col("_metadata.file_name").alias("file"))


def with_corpus_offsets(stored: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids in all documents before each one.

    ``sizes`` has the same documents with ``doc_id``, ``n_tokens`` and ``file``. Ids are
    summed within each file and over the files before it, so only one row for each
    file ever meets in a single task. Rows with the same id follow each other in
    any order. ``file`` is dropped.
    """
    within = Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        sizes.groupBy("file")
        .agg(F.min("doc_id").alias("first_id"), F.max(F.col("doc_id").isNull()).alias("first"), F.sum("n_tokens").alias("n"))
        .withColumn("first_id", F.when(~F.col("first"), F.col("first_id")))
        .select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    return (
        stored.withColumn("within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .join(files, "file")
        .withColumn("start", F.col("before") + F.col("within"))
        .drop("file", "before", "within")
    )
