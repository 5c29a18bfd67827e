"""What the corpus jobs and the pipeline return, against plain Python over the same tables."""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from meadow.llm import jobs, pii
from meadow.tables import read_table
from tests.llm.test_corpus_operators import shingle_set

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", pii._is_ip),
    "card": (r"[0-9]([\x20-]?[0-9])+", pii._is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", pii._is_phone),
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module", params=["tiny_dir", "odd_dir"])
def corpus(request, spark, tokenizer):
    """A folder of tables, its texts in order of their ids, and their token ids."""
    data_dir = request.getfixturevalue(request.param)
    texts = {r.doc_id: r.text or "" for r in read_table(spark, data_dir, "documents").orderBy("doc_id").collect()}
    ids = {i: tokenizer.encode(text, add_special_tokens=False).ids for i, text in texts.items()}
    return data_dir, texts, ids


def test_token_files(spark, corpus):
    data_dir, _, ids = corpus
    expected, start = [], 0
    for doc_id, own in ids.items():
        expected.append((doc_id, start, len(own) + 1, crc32([*own, 2])))
        start += len(own) + 1
    assert sorted(map(tuple, jobs.token_file_digests(spark, data_dir).collect())) == expected


def test_packed_pieces(spark, corpus):
    data_dir, _, ids = corpus
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.packed_sequences(spark, data_dir).collect():
        own = [*ids[r.doc_id], 1]
        assert r.doc_tokens == len(own) and r.ids_crc32 == crc32(own[r.start : r.start + r.length])
        documents[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(documents) == set(ids)
    for spans in (*documents.values(), *sequences.values()):
        end = 0
        for start, length in sorted(spans):
            assert start == end
            end += length
        assert end > 0
    assert all(sum(n for _, n in documents[i]) == len(own) + 1 for i, own in ids.items())
    assert all(sum(n for _, n in spans) <= 2048 for spans in sequences.values())


def test_encodings(spark, corpus, tokenizer):
    data_dir, _, ids = corpus
    expected = [
        (i, len(own), sha256(",".join(map(str, own))), sha256(tokenizer.decode(own, skip_special_tokens=False))) for i, own in ids.items()
    ]
    assert sorted(map(tuple, jobs.encoding_digests(spark, data_dir).collect())) == expected


def test_personal_data(spark, corpus):
    data_dir, texts, _ = corpus
    rows = {r.doc_id: r for r in jobs.personal_data_report(spark, data_dir).collect()}
    assert set(rows) == set(texts)
    for doc_id, text in texts.items():
        found = [
            (m.start(), place, f"{kind}:{m.start()}:{m.end()}")
            for place, (kind, (pattern, valid)) in enumerate(PERSONAL.items())
            for m in re.finditer(pattern, text)
            if valid(m[0])
        ]
        spans, row = [span for *_, span in sorted(found)], rows[doc_id]
        counts = Counter(span.split(":")[0] for span in spans)
        assert [row[f"n_{kind}"] for kind in PERSONAL] == [counts[kind] for kind in PERSONAL]
        assert row.base_sha256 == sha256(",".join(spans)) and not set(spans) - set(row.spans.split(","))


def test_equal_texts(spark, corpus):
    data_dir, texts, _ = corpus
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text].append(doc_id)
    expected = [(i, max(groups[t]), len(groups[t]), i == max(groups[t]), sha256(t)) for i, t in texts.items()]
    assert sorted(map(tuple, jobs.equal_text_groups(spark, data_dir).collect())) == expected


def test_quality_counts(spark, corpus):
    data_dir, texts, _ = corpus
    rows = {r.doc_id: r for r in jobs.quality_verdicts(spark, data_dir).collect()}
    assert set(rows) == set(texts)
    for doc_id, text in texts.items():
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + j for i, window in enumerate(windows) if times[window] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        row = rows[doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed
        )
        assert not (failed and row.kept)


def test_chat_digests(spark, tiny_dir):
    turns = read_table(spark, tiny_dir, "conversations").select("conv_id", "turn", "role", "text")
    conversations = defaultdict(list)
    for r in turns.collect():
        conversations[r.conv_id].append((r.turn, r.role, r.text or ""))
    expected = []
    for conv_id, own in sorted(conversations.items()):
        own.sort()
        learned = "".join(text for _, role, text in own if role == "assistant")
        expected.append((conv_id, len(own), sha256("".join(f"{role}\n{text}\n" for _, role, text in own)), len(learned), sha256(learned)))
    assert sorted(tuple(r)[:5] for r in jobs.chat_digests(turns).collect()) == expected


def test_pipeline_keeps_one_clean_copy_of_each_good_text(spark, corpus, tokenizer):
    data_dir, texts, _ = corpus
    good = {r.doc_id for r in jobs.quality_verdicts(spark, data_dir).where("kept").collect()}
    copies = {text: i for i, text in texts.items() if i in good}
    left = sorted(copies.values())
    sets, group = {i: shingle_set(texts[i]) for i in left}, {i: i for i in left}
    for place, i in enumerate(left):
        for j in left[:place]:
            if group[i] != group[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    clean = spark.createDataFrame([(i, texts[i]) for i in set(group.values())], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in clean.select("doc_id", pii.without_personal_data(F.col("text")).alias("text")).collect()}
    assert len(clean) < len(texts)
    ids = defaultdict(dict)
    for r in corpus_pipeline.run(spark, data_dir).collect():
        ids[r.doc_id][r.start] = bytes(r.ids)
    found = {i: b"".join(ids[i][start] for start in sorted(ids[i])) for i in ids}
    assert found == {i: struct.pack(f"<{len(own)}I", *own) for i, own in ((i, [*tokenizer.encode(t, add_special_tokens=False).ids, 1]) for i, t in clean.items())}
