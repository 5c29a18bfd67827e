"""Word statistics over a corpus of lines.

Tokens follow :func:`meadow.functions.words.split_words`. Per-line word and
letter totals are computed by string arithmetic on the line, without building
the token array, so corpus-wide and per-document statistics aggregate one row
per line inside whole-stage codegen; only the operators that report
individual tokens split and explode lines into words. All grouping uses Spark's
partial (map-side) aggregation, so a hot document or a very frequent word is
combined inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from meadow.functions.words import letter_count, split_words, word_count


def line_totals(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per line with its token count ``words`` and total token length ``letters``."""
    return lines.select(
        *keep,
        word_count(F.col(line_col)).alias("words"),
        letter_count(F.col(line_col)).alias("letters"),
    )


def _mean(letters, words):
    return F.when(words > 0, letters / words.cast("double"))


def word_length_stats(lines: DataFrame, line_col: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """Token count, letter count and mean token length, overall or per ``by`` group.

    The mean is null when a group has no tokens (for example only blank lines).
    """
    totals = line_totals(lines, line_col, keep=by)
    aggs = [
        F.coalesce(F.sum("words"), F.lit(0)).cast("bigint").alias("words"),
        F.coalesce(F.sum("letters"), F.lit(0)).cast("bigint").alias("letters"),
    ]
    grouped = totals.groupBy(*by).agg(*aggs) if by else totals.agg(*aggs)
    return grouped.withColumn("avg_word_length", _mean(F.col("letters"), F.col("words")))


def tokenize(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token with ``position`` (0-based index in its line) and ``word``."""
    return lines.select(*keep, F.posexplode(split_words(F.col(line_col))).alias("position", "word"))


def word_totals(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences and characters contributed by each distinct token."""
    words = lines.select(F.explode(split_words(F.col(line_col))).alias("word"))
    return words.groupBy("word").agg(
        F.count("*").alias("occurrences"),
        F.sum(F.length("word")).cast("bigint").alias("total_length"),
    )


def length_distribution(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Number of tokens of each length (in code points) and their share of all tokens."""
    words = lines.select(F.explode(split_words(F.col(line_col))).alias("word"))
    counts = words.groupBy(F.length("word").alias("length")).agg(F.count(F.lit(1)).alias("tokens"))
    everything = Window.partitionBy()
    return counts.withColumn("share", F.col("tokens") / F.sum("tokens").over(everything))


def word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrence count of each distinct token."""
    words = lines.select(F.explode(split_words(F.col(line_col))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("occurrences"))


def top_words(lines: DataFrame, k: int = 20, line_col: str = "line") -> DataFrame:
    """The ``k`` most frequent tokens, ties broken by word; ``rank`` runs from 1.

    ``orderBy`` followed by ``limit`` plans as a top-k (TakeOrderedAndProject),
    so only ``k`` rows per task reach the final sort.
    """
    top = word_counts(lines, line_col).orderBy(F.desc("occurrences"), F.asc("word")).limit(k)
    order = Window.orderBy(F.desc("occurrences"), F.asc("word"))
    return top.select(F.row_number().over(order).alias("rank"), "word", "occurrences")


def top_words_by_group(lines: DataFrame, by: Sequence[str], k: int = 10, line_col: str = "line") -> DataFrame:
    """The ``k`` most frequent tokens of each group, ties broken by word; ``rank`` runs from 1 per group.

    Tokens are counted per group and word with partial aggregation, then
    ranked within each group. Filtering on the rank lets Spark plan a
    per-group limit on each task before the window's shuffle, so a huge group
    sends on at most ``k`` words per task, never its whole vocabulary.
    """
    words = lines.select(*by, F.explode(split_words(F.col(line_col))).alias("word"))
    counts = words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("occurrences"))
    order = Window.partitionBy(*by).orderBy(F.desc("occurrences"), F.asc("word"))
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(*by, "rank", "word", "occurrences")


def observed_word_totals(
    lines: DataFrame, line_col: str = "line", name: str = "word_length"
) -> tuple[int, int]:
    """Count words and letters in one pass, published as named job metrics.

    The metrics are attached to a stage with no shuffle after it, so the stage
    is the job's result stage and Spark applies each task's metrics exactly
    once, retries included. Returns ``(words, letters)``.
    """
    observation = Observation(name)
    totals = line_totals(lines, line_col)
    observed = totals.observe(
        observation,
        F.coalesce(F.sum("words"), F.lit(0)).cast("bigint").alias("words"),
        F.coalesce(F.sum("letters"), F.lit(0)).cast("bigint").alias("letters"),
    )
    observed.write.format("noop").mode("overwrite").save()
    metrics = observation.get
    return int(metrics["words"]), int(metrics["letters"])


def distinct_word_estimate(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Sketched estimate of the number of distinct tokens, within about one percent."""
    words = lines.select(F.explode(split_words(F.col(line_col))).alias("word"))
    return words.agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("word"), 14)).cast("double").alias("distinct_words_estimate"))


def frequent_words(
    lines: DataFrame, line_col: str = "line", support: float = 0.01, slack: float = 0.005
) -> DataFrame:
    """Tokens making up at least ``support`` of all tokens, with their counts.

    Candidates come from Spark's frequent-items sketch at ``support - slack``,
    which keeps at most ``1 / (support - slack)`` items in bounded memory and
    includes every token above that frequency. The candidate list therefore
    has a proven size bound and is broadcast. A second pass counts every
    candidate and, in the same aggregation, all other tokens as one null
    group, so the grouped result has at most ``1 / (support - slack) + 1`` rows
    and the corpus total comes from summing it.
    """
    words = lines.select(F.explode(split_words(F.col(line_col))).alias("word"))
    sketch = words.stat.freqItems(["word"], support - slack)
    candidates = (
        sketch.select(F.explode(F.col("word_freqItems")).alias("word"))
        .distinct()
        .withColumn("candidate", F.lit(True))
    )
    grouped = (
        words.join(F.broadcast(candidates), "word", "left")
        .groupBy(F.when(F.col("candidate"), F.col("word")).alias("word"))
        .agg(F.count("*").alias("occurrences"))
    )
    everything = Window.partitionBy()
    return (
        grouped.withColumn("n", F.sum("occurrences").over(everything))
        .where(F.col("word").isNotNull() & (F.col("occurrences") >= F.lit(support) * F.col("n")))
        .select("word", F.col("occurrences").cast("double").alias("occurrences_estimate"))
    )
