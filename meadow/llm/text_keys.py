"""Naming rows of documents, so that what is found in a text finds its way back to it.

A ``doc_id`` may be null or stand on several different texts. Together with a hash of
the text it names them apart; rows that agree in both get the same findings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and ``text`` of each document; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("text_key"), text.alias("text"))


def attach(texts: DataFrame, found: DataFrame, how: str = "left") -> DataFrame:
    """Join findings that carry ``doc_id`` and ``text_key``, at most one row of them for each text."""
    found = found.withColumnsRenamed({"doc_id": "found_id", "text_key": "found_key"})
    same = (F.col("text_key") == F.col("found_key")) & F.col("doc_id").eqNullSafe(F.col("found_id"))
    return texts.join(found, same, how).drop("found_id", "found_key")
