"""Sets of items that often occur together."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_sets(pairs: DataFrame, owner: str, item: str, least: int, share: float, folder: str) -> DataFrame:
    """Sets of two or more items that enough owners have together: ``items``, in order, and ``owners``.

    ``pairs`` holds an owner and an item in each row; repeated rows count once. A set is
    frequent if at least ``least`` owners, and at least ``share`` of all owners, have every item
    of it. Items that are too rare by themselves are left out before an owner's
    items are gathered under ``folder``.
    """
    spark = pairs.sparkSession
    unique = pairs.select(owner, item).distinct()
    # Rounded first, as 0.07 * 100 is a little more than 7.
    enough = max(least, math.ceil(round(share * unique.select(owner).distinct().count(), 6)), 1)
    common = unique.groupBy(item).count().where(F.col("count") >= enough).select(item)
    baskets = unique.join(common, item).groupBy(owner).agg(F.collect_list(item).alias("items"))
    baskets.where(F.size("items") > 1).select("items").write.parquet(folder)
    baskets = spark.read.parquet(folder)
    number = baskets.count()
    if number < enough:
        return baskets.select("items", F.lit(0).cast("long").alias("owners")).limit(0)
    # Half an owner less, so that no rounding of the share asks for one more.
    found = FPGrowth(itemsCol="items", minSupport=(enough - 0.5) / number).fit(baskets).freqItemsets
    return found.where(F.size("items") > 1).select(F.sort_array("items").alias("items"), F.col("freq").alias("owners"))
