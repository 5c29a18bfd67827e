"""An inverted index: which documents hold a word, how often, and how much it says about them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meadow.functions.words import split_words

# Documents of a word that may meet in one task. There are at most as many words beyond it as
# this number goes into the whole index, so these few are broadcast.
FREQUENT = 1_000_000


def search_index(lines: DataFrame, document: str, line: str, folder: str, frequent: int = FREQUENT) -> DataFrame:
    """``document``, ``word``, ``occurrences`` and TF-IDF ``weight`` of every word of every document.

    Words are those of :func:`meadow.functions.words.split_words` without empty ones. A word's
    weight is ``occurrences * ln((D + 1) / (d + 1))`` for D documents, d of which hold the word.
    ``folder`` takes the index while it is being built.
    """
    spark = lines.sparkSession
    words = lines.select(document, F.explode(split_words(F.col(line))).alias("word")).where("word <> ''")
    words.groupBy(document, "word").agg(F.count(F.lit(1)).alias("occurrences")).write.parquet(f"{folder}/postings")
    postings = spark.read.parquet(f"{folder}/postings")
    postings.groupBy("word").agg(F.count(F.lit(1)).alias("documents")).write.parquet(f"{folder}/words")
    known = spark.read.parquet(f"{folder}/words")
    common = F.broadcast(known.where(F.col("documents") > frequent))
    number = lines.select(document).distinct().count()
    # Rows of frequent words stay where they are; the others meet their word by a shuffle.
    weighed = postings.join(common, "word").unionByName(
        postings.join(common, "word", "left_anti").join(known.where(F.col("documents") <= frequent), "word")
    )
    weight = F.col("occurrences") * F.log(F.lit(number + 1.0) / (F.col("documents") + 1))
    return weighed.select(document, "word", "occurrences", weight.alias("weight"))
