"""Quality filter by weak supervision: rules vote, and their votes are weighed.

Each rule says of a document that it is good, that it is bad, or nothing. No rule
is trusted by itself. Expectation-maximisation over all documents estimates how
often each rule is right, from how the rules agree, and gives each document the
probability that it is good.

Rules give one of three votes, so there are at most 3 ** (number of rules)
different sets of votes, however many documents there are. Only the number of
documents with each set is brought together.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^ \t-\r]+")
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals", "n_distinct_words")
LETTER = re.compile(r"[^\W\d_]+")


def text_counts(text: str) -> tuple[int, ...]:
    """The ``COUNTS`` of one text.

    Words are runs of characters other than ASCII white space. ``n_dup_lines`` counts
    lines with a word that equal an earlier line, ``n_repeat_words`` the words in any
    run of three words that occurs at least twice.
    """
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    runs = list(zip(words, words[1:], words[2:]))
    often = {run for run, n in Counter(runs).items() if n > 1} if len(set(runs)) < len(runs) else ()
    repeated = end = 0
    if often:
        for i, run in enumerate(runs):
            if run in often:
                repeated += i + 3 - max(i, end)
                end = i + 3
    letters = "".join(LETTER.findall(text))
    return (
        len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated,
        len(lines), len(letters), sum(map(str.isupper, letters)), len(set(words)),
    )


def count_texts(texts: pa.Array) -> pa.Array:
    rows = np.array([text_counts(text.as_py() or "") for text in texts], dtype=np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(column)) for column in rows.T], COUNTS)


def rules(counts: Column) -> dict[str, Column]:
    """The vote of each rule on a document's counts: 1 good, -1 bad, 0 nothing."""
    n = {name: counts[name] for name in COUNTS}
    words = F.greatest(n["n_words"], F.lit(1))

    def vote(value: Column, good: Column, bad: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    word_length = n["word_chars"] / words
    symbols = n["n_symbols"] / words
    lines = n["n_dup_lines"] / F.greatest(n["n_lines"], F.lit(1))
    repeated = n["n_repeat_words"] / words
    letters = n["n_letters"] / F.greatest(n["word_chars"], F.lit(1))
    capitals = n["n_capitals"] / F.greatest(n["n_letters"], F.lit(1))
    # Long texts use their words again and again, so distinct words are held against a power of the length.
    variety = n["n_distinct_words"] / F.pow(words, F.lit(0.75))
    return {
        "word_length": vote(word_length, word_length.between(3.5, 7), ~word_length.between(3, 10)),
        "symbols": vote(symbols, symbols < 0.02, symbols > 0.1),
        "repeated_lines": vote(lines, lines < 0.1, lines > 0.35),
        "repeated_words": vote(repeated, repeated < 0.15, repeated > 0.35),
        "letters": vote(letters, letters > 0.92, letters < 0.8),
        "capitals": vote(capitals, capitals < 0.1, capitals > 0.3),
        "variety": vote(variety, variety > 1.2, variety < 0.6),
    }


# Rules that notice the same fault. Documents with one fault pass the rules for the others.
FAULTS = (
    ("word_length", "symbols", "letters"),
    ("repeated_lines", "repeated_words", "variety"),
    ("capitals",),
)


def fit_votes(votes: np.ndarray, n: np.ndarray, faults: list[list[int]], rounds: int = 500) -> np.ndarray:
    """Probability that the documents with each row of ``votes`` are good.

    ``n`` is the number of documents with each set of votes, ``faults`` has the columns
    of the rules for each fault. A document is good or has one of the faults. How
    often each rule casts each vote on each of these kinds is estimated, and from
    that the kind of each document, in turns. The first guess shares documents out
    by the rules that call them bad, which settles what each kind stands for.
    """
    if not len(votes):
        return np.zeros(0)
    bad = votes == -1
    kinds = np.column_stack([~bad.any(axis=1), *[bad[:, columns].sum(axis=1) for columns in faults]]) + 0.01
    kinds /= kinds.sum(axis=1, keepdims=True)
    cast = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    for _ in range(rounds):
        weight = kinds * n[:, None]
        total = weight.sum(axis=0)
        # One document's worth of even votes keeps unseen votes possible.
        chance = (np.einsum("pk,prv->krv", weight, cast) + 1 / 3) / (total[:, None, None] + 1)
        logs = np.einsum("prv,krv->pk", cast, np.log(chance)) + np.log((total + 1) / (total.sum() + len(total)))
        now = np.exp(logs - logs.max(axis=1, keepdims=True))
        now /= now.sum(axis=1, keepdims=True)
        change, kinds = np.abs(now - kinds).max(), now
        if change < 1e-6:
            break
    return kinds[:, 0]


def rate_documents(docs: DataFrame) -> DataFrame:
    """The documents with ``quality``: their counts, ``base_failed``, ``probability`` and ``kept``.

    ``base_failed`` is true for fewer than 50 words, or more than half of the words in
    repeated runs; such documents are never kept. The others are kept if they are
    more probably good than bad. A null text counts as empty. An existing column
    named ``quality`` is replaced; other columns and repeated rows stay.

    Texts are counted twice, once to learn from all votes and once to judge; that
    moves no text between tasks.
    """
    counts = F.arrow_udf(count_texts, f"struct<{','.join(f'{name}:bigint' for name in COUNTS)}>")
    counted = docs.withColumn("quality", counts("text"))
    votes = rules(F.col("quality"))
    # At most 3 ** len(votes) rows.
    patterns = counted.select(*[v.alias(k) for k, v in votes.items()]).groupBy(*votes).count().toPandas()
    names = list(votes)
    patterns = patterns.sort_values(names).reset_index(drop=True)
    faults = [[names.index(rule) for rule in fault] for fault in FAULTS]
    good = fit_votes(patterns[names].to_numpy(), patterns["count"].to_numpy(), faults)
    keys = ["".join(map(str, row)) for row in patterns[names].to_numpy() + 1]
    learned = F.from_json(F.lit("{" + ",".join(f'"{k}":{p:.6f}' for k, p in zip(keys, good)) + "}"), "map<string,double>")
    key = F.concat(*[(v + 1).cast("string") for v in votes.values()])
    n, repeated = F.col("quality.n_words"), F.col("quality.n_repeat_words")
    failed = (n < LEAST_WORDS) | (100 * repeated > 50 * n)
    probability = learned[key]
    return counted.withColumn(
        "quality",
        F.struct(
            "quality.*", failed.alias("base_failed"), probability.alias("probability"),
            (~failed & (probability >= 0.5)).alias("kept"),
        ),
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that ``rate_documents`` keeps, with the columns of ``docs``."""
    rated = rate_documents(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "text"))
    return rated.where("quality.kept").select("document.*")
