"""Feature preparation: repeatable splits, vectors, normalisation and indexing.

The stages are MLlib's (``VectorAssembler``, ``Normalizer``, ``StringIndexer``,
``VectorIndexer``); fitting them runs as Spark jobs and only model-sized
results (label lists, category maps) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Normalizer, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_HASH_RANGE = 2**32


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where none of ``columns`` is null."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & F.col(c).isNotNull()
    return df.where(condition)


def hash_split(
    df: DataFrame,
    keys: Sequence[str],
    weights: Sequence[float] = (0.7, 0.3),
    seed: int = 42,
    sides: Sequence[str] = ("train", "test"),
) -> DataFrame:
    """Add ``side``: each row's share of the split, fixed by its key and the seed.

    A 64-bit hash of the seed and the key columns is reduced to a uniform
    number in [0, 1) and compared with the cumulative weights. The side of a
    row depends only on the seed and its key, never on partitioning, row
    order or the run, and is unrelated to any other column.
    """
    if len(weights) != len(sides):
        raise ValueError("one weight per side")
    total = float(sum(weights))
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(_HASH_RANGE)) / F.lit(float(_HASH_RANGE))
    side = None
    bound = 0.0
    for weight, name in zip(weights[:-1], sides[:-1]):
        bound += weight / total
        side = F.when(u < bound, name) if side is None else side.when(u < bound, name)
    side = F.lit(sides[-1]) if side is None else side.otherwise(sides[-1])
    return df.withColumn("side", side)


def assembler(columns: Sequence[str], output: str = "features") -> VectorAssembler:
    """Packs numeric columns into one vector in the given order."""
    return VectorAssembler(inputCols=list(columns), outputCol=output)


def normalizer(input_col: str, output: str, p: float = 2.0) -> Normalizer:
    """Scales each row's vector to unit p-norm; a zero vector stays zero."""
    return Normalizer(inputCol=input_col, outputCol=output, p=p)


def label_indexer(input_col: str, output: str, handle_invalid: str = "error") -> StringIndexer:
    """Numbers labels by falling frequency, ties by label in code-point order."""
    return StringIndexer(
        inputCol=input_col, outputCol=output, stringOrderType="frequencyDesc", handleInvalid=handle_invalid
    )


def assemble_array(df: DataFrame, columns: Sequence[str], output: str = "features") -> DataFrame:
    """Rows with ``output`` added: a dense ``array<double>`` of ``columns`` in order."""
    vectors = assembler(columns, "_vector").transform(df)
    return vectors.withColumn(output, vector_to_array("_vector")).drop("_vector")


def normalize_array(
    df: DataFrame, columns: Sequence[str], features: str = "features", output: str = "normalized", p: float = 2.0
) -> DataFrame:
    """Rows with the assembled vector ``features`` and its unit p-norm scaling ``output``, as arrays."""
    vectors = assembler(columns, "_vector").transform(df)
    scaled = normalizer("_vector", "_scaled", p).transform(vectors)
    return (
        scaled.withColumn(features, vector_to_array("_vector"))
        .withColumn(output, vector_to_array("_scaled"))
        .drop("_vector", "_scaled")
    )


def label_index_table(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Each distinct non-null label with its row count and fitted index."""
    model = label_indexer(label, "_index", handle_invalid="skip").fit(df)
    indexes = spark.createDataFrame(
        [(name, float(i)) for i, name in enumerate(model.labels)], "label string, label_index double"
    )
    counts = df.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return counts.join(indexes, "label").select("label", "count", "label_index")


def categorical_slots(
    spark: SparkSession, df: DataFrame, features: Sequence[str], max_categories: int = 4
) -> DataFrame:
    """Which feature slots are categorical and their category codes.

    A slot with at most ``max_categories`` distinct values is categorical. Its
    codes are the ones MLlib's ``VectorIndexer`` fits: 0.0 gets code 0 when
    present and the other values follow in ascending order.
    """
    complete = complete_rows(df, features)
    vectors = assembler(features, "_vector").transform(complete)
    model = VectorIndexer(inputCol="_vector", outputCol="_indexed", maxCategories=max_categories).fit(vectors)
    maps = model.categoryMaps
    distinct = complete.agg(*[F.count_distinct(f).alias(f"d{i}") for i, f in enumerate(features)])
    codes = spark.createDataFrame(
        [
            (i, {float(v): int(c) for v, c in maps[i].items()} if i in maps else None)
            for i in range(len(features))
        ],
        "slot int, codes map<double,int>",
    )
    slots = distinct.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("slot"), F.lit(f).alias("feature"), F.col(f"d{i}").alias("distinct_values"))
                    for i, f in enumerate(features)
                ]
            )
        )
    )
    return slots.join(codes, "slot").select(
        "slot",
        "feature",
        "distinct_values",
        (F.col("distinct_values") <= max_categories).alias("is_categorical"),
        "codes",
    )
