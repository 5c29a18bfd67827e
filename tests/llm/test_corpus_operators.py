"""The corpus operators against brute-force versions, library results and round trips.

All texts, chat turns, contacts and licence lines here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meadow.llm import bpe, chat, exact_dedup, licenses, near_dedup, packing, pii, quality, token_counts, token_files, tokens

DOCS = "doc_id long, text string, lang string, digest string, quality string"
ODD_TEXTS = [
    None, "", " ", "\n", "word", "word", "a b c d e f", "it's  2 spaces\n  and\t tabs \n", "x" * 5000, "émoji 🙂   日本 ",
    "<|endoftext|> inside <|endoftext|>", "trailing \n ", "a\n \nb", "tab\t x", "42 is 0x2A!!! ''re 's",
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "en", "own column", "own column") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None, None)], DOCS).cache()


@pytest.fixture(scope="module")
def empty_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.read_vocabulary(tokens.vocabulary_file())


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


TEXT = st.text(st.one_of(st.sampled_from(" \n\tab'sR1!<|>.é日　\x1c"), st.characters(exclude_categories=["Cs"])), max_size=60)


@settings(max_examples=300, deadline=None)
@given(TEXT)
def test_encoders_equal_the_library(vocabulary, tokenizer, text):
    expected = ids_of(tokenizer, text)
    assert np.frombuffer(tokens.encoder(vocabulary).encode(text), "<u4").tolist() == expected
    own = bpe.encoding(vocabulary)
    assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == expected
    assert own.decode(expected) == tokenizer.decode(expected, skip_special_tokens=False)


def test_encoding_round_trip_on_odd_rows(spark, odd_docs, empty_docs, tokenizer):
    shared = tokens.broadcast_vocabulary(spark)
    encoded = odd_docs.withColumn("ids", bpe.encode_words(F.col("text"), shared))
    for row in encoded.withColumn("decoded", bpe.decode_ids(F.col("ids"), shared)).collect():
        assert row.ids == ids_of(tokenizer, row.text)
        assert row.decoded == (row.text or "")
    assert empty_docs.select(bpe.encode_words(F.col("text"), shared)).count() == 0


def test_token_files_keep_order_offsets_and_ids(spark, odd_docs, empty_docs, tokenizer, scratch_dir):
    token_files.write_token_files(odd_docs, f"{scratch_dir}/ids", end_id=2)
    stored = token_files.read_token_files(spark, f"{scratch_dir}/ids")
    rows = token_files.with_corpus_offsets(stored, stored.drop("ids")).orderBy("start").collect()
    start = 0
    for row in rows:
        text = "no id" if row.doc_id is None else ODD_TEXTS[row.doc_id]
        assert row.start == start and row.ids == [*ids_of(tokenizer, text), 2]
        start += row.n_tokens
    assert [r.doc_id for r in rows] == sorted([r.doc_id for r in rows], key=lambda i: -1 if i is None else i)
    token_files.write_token_files(empty_docs, f"{scratch_dir}/none")
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 300), max_size=80), st.sampled_from([1, 7, 64, 100]))
def test_packer_places_each_id_once(sizes, length):
    packer, sequences, documents = packing.Packer(length), defaultdict(list), defaultdict(list)
    placed = [p for i, n in enumerate(sizes) for p in packer.add(i, np.arange(n))] + list(packer.finish())
    for document, start, ids, size, sequence, offset in placed:
        assert size == sizes[document] and ids.tolist() == list(range(start, start + len(ids)))
        documents[document].append((start, len(ids)))
        sequences[sequence].append((offset, len(ids)))
    for spans, totals in ((documents, {i: n for i, n in enumerate(sizes) if n}), (sequences, None)):
        for key, pieces in spans.items():
            end = 0
            for start, n in sorted(pieces):
                assert start == end
                end += n
            assert end == totals[key] if totals else end <= length
    assert not any(sizes) or set(documents) == {i for i, n in enumerate(sizes) if n}


def test_packer_takes_the_level_with_the_least_squares():
    packer, chooser = packing.Packer(10), random.Random(1)
    for _ in range(300):
        size = chooser.randint(1, 9)
        levels = packer.levels.copy()
        options = {}
        for level in [0, *np.flatnonzero(levels[: 11 - size])]:
            after = levels.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 10
            options[level] = int((after[1:10] ** 2).sum())
        assert options[packer.best_level(size)] == min(options.values())
        list(packer.add("d", np.arange(size)))


def test_packing_odd_rows(odd_docs, empty_docs, tokenizer):
    rows = packing.pack_documents(odd_docs, length=64).collect()
    found = Counter()
    for row in rows:
        assert row.length * 4 == len(row.ids) and row.offset + row.length <= 64
        found[row.doc_id] += row.length
    expected = Counter()
    for row in odd_docs.collect():
        expected[row.doc_id] += len(ids_of(tokenizer, row.text)) + 1
    assert found == expected
    assert packing.pack_documents(empty_docs).count() == 0


def test_recount_equals_counting_anew(vocabulary, tokenizer):
    encode, chooser = tokens.encoder(vocabulary), random.Random(5)
    text = " ".join(chooser.choice(["word", "it's", "\n\n", "  ", "long" * 9, "é!"]) for _ in range(900))
    for _ in range(150):
        tree = token_counts.CountTree.of(text, encode)
        edits = []
        for _ in range(chooser.randint(0, 4)):
            start = chooser.randint(0, len(text))
            edits.append((start, start + chooser.choice([0, 1, 9, 700]), chooser.choice(["", " ", "new", " new words \n"])))
        expected, done = [], 0
        for start, end, new in sorted(edits, key=lambda e: e[:2]):
            start = max(start, done)
            expected += [text[done:start], new]
            done = min(max(end, start), len(text))
        expected = "".join([*expected, text[done:]])
        changed, encoded = token_counts.edit_text(text, tree, edits, encode)
        assert changed == expected and tree.chars[1] == len(expected)
        assert tree.tokens[1] == len(ids_of(tokenizer, expected))
        assert encoded <= sum(len(new) + 1400 + end - start for start, end, new in edits)


def test_trees_grow_with_their_text(vocabulary, tokenizer):
    encode, chooser = tokens.encoder(vocabulary), random.Random(2)
    text, tree = "", token_counts.CountTree.of("", encode)
    for _ in range(1000):
        place = chooser.choice([len(text), len(text), chooser.randint(0, len(text))])
        edits = [(place, place, chooser.choice(["", " "]) + "new words " * chooser.randint(1, 12))]
        edits += [(len(text) // 3, len(text) // 3 + 5, "x")] if chooser.random() < 0.3 else []
        text, encoded = token_counts.edit_text(text, tree, edits, encode)
        assert encoded <= 4 * token_counts.LONGEST * len(edits)
    assert len(text) > 50_000 and tree.chars[1] == len(text) and tree.tokens[1] == len(ids_of(tokenizer, text))
    assert len(tree.chars) < 4 * len(text) / token_counts.LEAF


def test_recount_odd_rows(spark, odd_docs, tokenizer):
    shared = tokens.broadcast_vocabulary(spark)
    edits = F.expr("array(struct(0 as start, 1 as end, 'New ' as text), struct(9000 as start, 9999 as end, null as text))")
    rows = (
        odd_docs.withColumn("tree", token_counts.count_tokens(F.col("text"), shared))
        .withColumn("new", token_counts.recount_tokens(F.col("text"), F.col("tree"), edits, shared))
        .collect()
    )
    for row in rows:
        assert row.tree.tokens[1] == len(ids_of(tokenizer, row.text))
        assert row.new.text == "New " + (row.text or "")[1:]
        assert row.new.tree.tokens[1] == len(ids_of(tokenizer, row.new.text))


def test_copies_meet_by_text_even_where_digests_clash(spark, odd_docs, empty_docs):
    texts = {row.doc_id: row.text or "" for row in odd_docs.collect()}
    for digest in (exact_dedup.text_digest, lambda text: F.length(text).cast("string").cast("binary")):
        rows = exact_dedup.group_copies(odd_docs, digest).collect()
        assert len(rows) == odd_docs.count()
        counts = Counter(row.text or "" for row in odd_docs.collect())
        for row in rows:
            same = [i for i, t in texts.items() if t == texts[row.doc_id] and i is not None]
            assert row.keep_id == max(same, default=None)
            assert row.group_size == counts[texts[row.doc_id]]
            assert row.kept == (row.doc_id == row.keep_id)
        left = exact_dedup.drop_copies(odd_docs, digest)
        assert left.columns == odd_docs.columns
        assert Counter((row.text or "") for row in left.collect()) == Counter(set(texts.values()))
    assert exact_dedup.group_copies(empty_docs).count() == exact_dedup.drop_copies(empty_docs).count() == 0


def shingle_set(text):
    words = re.split(r"[ \t-\r]+", (text or "").strip(" \t\n\v\f\r"))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words != [""] else set()


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 20)
    chooser = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    texts = [None, "", " ", "a b", "a b", "x"]
    for _ in range(2):
        base = chooser.choices(words, k=120)
        for _ in range(60):
            copy = list(base)
            for _ in range(chooser.randint(0, 7)):
                copy[chooser.randrange(len(copy))] = chooser.choice(words)
            texts.append(" ".join(copy))
    sets, group = [shingle_set(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if (texts[i] or "") == (texts[j] or "") or both and both >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    found = {row.doc_id: row.group_id for row in near_dedup.near_duplicate_groups(docs).collect()}
    assert found == dict(enumerate(group))
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns and {row.doc_id for row in left.collect()} == set(group)


def test_near_duplicates_odd_rows(odd_docs, empty_docs):
    found = {row.doc_id: row.group_id for row in near_dedup.near_duplicate_groups(odd_docs).collect()}
    assert set(found) == {*range(len(ODD_TEXTS)), None} and found[1] == 0 and found[5] == 4 and found[None] is None
    assert near_dedup.near_duplicate_groups(empty_docs).count() == near_dedup.drop_near_duplicates(empty_docs).count() == 0


def test_near_duplicates_are_told_apart_by_text(spark):
    one, other, nameless = (" ".join(f"{word}{i}" for i in range(60)) for word in "abc")
    rows = [
        (3, one), (5, one + " more"), (5, other), (7, other + " more"), (7, None),
        (None, nameless), (None, nameless + " more"), (None, other + " most"),
    ]
    docs = spark.createDataFrame([(*row, "own column") for row in rows], "doc_id long, text string, digest string")
    digests = {row.digest: row.text for row in docs.select(exact_dedup.text_digest(F.coalesce("text", F.lit(""))).alias("digest"), "text").collect()}
    found = {(row.doc_id, digests[row.digest]): (row.group_id, row.kept) for row in near_dedup.near_duplicate_groups(docs).collect()}
    assert [found[row][0] for row in rows] == [3, 3, 5, 5, 7, None, None, 5]
    assert sum(kept for _, kept in found.values()) == 4
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    kept = [(row.doc_id, row.text) for row in left.collect()]
    assert len(kept) == 4 and {(3, one), (5, other), (7, None)} < set(kept)


def test_sketches_agree_as_often_as_weighted_sets():
    elements = near_dedup.mix(np.arange(1, 301, dtype=np.uint64))
    owner = np.repeat([0, 1], [200, 200])
    weights = np.concatenate([np.full(200, 1.5), np.full(200, 0.75)])
    sketches = near_dedup.dart_sketches(np.concatenate([elements[:200], elements[100:]]), owner, 2, weights)
    # 100 common elements of weight 0.75, over 100 * 1.5 + 100 * 1.5 + 100 * 0.75.
    assert abs((sketches[0] == sketches[1]).mean() - 75 / 375) < 0.1
    assert (sketches != 0).all()


CONTACTS = [
    ("write to ann.lee@mail.example.com now", [("email", "ann.lee@mail.example.com")]),
    ("ann (at) example (dot) com", [("email", "ann (at) example (dot) com")]),
    ("ann at example dot com.", [("email", "ann at example dot com")]),
    ("ann at example.com", [("email", "ann at example.com")]),
    ("ann at mail.example dot com", [("email", "ann at mail.example dot com")]),
    ("Please write to Ann at mail.example.com, or ann.lee at example.org.", [("email", "Ann at mail.example.com"), ("email", "ann.lee at example.org")]),
    ("look at example.com", []), ("The server at example.com is down. Contact us at example.com", []),
    ("We met at 10.30 and looked at docs.example.org", []), ("Documentation at docs.example.org", []),
    ("аnn@example.com", [("email", "аnn@example.com"), ("email", "nn@example.com")]),
    ("ann@exam\u200bple.com\u200b now", [("email", "ann@exam\u200bple.com")]),
    ("ann.lee&#64;example&#46;com", [("email", "ann.lee&#64;example&#46;com")]),
    ("𝐚𝐧𝐧@𝓮𝔁𝓪𝓶𝓹𝓵𝓮.com", [("email", "𝐚𝐧𝐧@𝓮𝔁𝓪𝓶𝓹𝓵𝓮.com")]),
    ("ann_at_example.com or ann_lee_at_example_dot_org", [("email", "ann_at_example.com"), ("email", "ann_lee_at_example_dot_org")]),
    ("import look_at_this.py and vec_dot_product", []),
    ("mail ann @ example.com", [("email", "ann @ example.com")]), ("Lunch @ example.com", []),
    ("long " * 100 + "mail ann at example.com, not her at example.org", [("email", "ann at example.com")]),
    ("server 10.0.0.255 not 10.0.0.256", [("ip", "10.0.0.255")]),
    ("card 4111 1111 1111 1111.", [("card", "4111 1111 1111 1111")]),
    ("call +1 (555) 010-9999", [("phone", "+1 (555) 010-9999")]),
    ("call plus one five five five zero one zero nine nine nine nine", [("phone", "plus one five five five zero one zero nine nine nine nine")]),
    ("look at this. one two many", []),
    ("a@b@c.de", [("email", "b@c.de")]),
    (None, []), ("", []), ("1" * 100_000 + "a" * 100_000 + "@", []),
]


def test_personal_data_spans(spark):
    docs = spark.createDataFrame([(t,) for t, _ in CONTACTS], "text string")
    rows = docs.select("text", pii.personal_data(F.col("text")).alias("spans"), pii.without_personal_data(F.col("text")).alias("clean"))
    expected = dict(CONTACTS)
    for row in rows.collect():
        assert sorted((s.kind, row.text[s.start : s.end]) for s in row.spans) == sorted(expected[row.text])
        assert (row.clean is None) == (row.text is None)
        assert not row.clean or not pii.find_spans(row.clean)


@settings(max_examples=300, deadline=None)
@given(st.text("a1.@+-% 5(", max_size=40))
def test_plain_spans_equal_the_patterns(text):
    patterns = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", pii._is_ip),
        (r"[0-9]([ -]?[0-9])+", pii._is_card),
        (r"\+[0-9][ ().0-9-]+[0-9]", pii._is_phone),
    ]
    expected = [(m.start(), k, m.end()) for k, (p, valid) in enumerate(patterns) for m in re.finditer(p, text) if valid(m[0])]
    assert pii.plain_spans(text) == sorted(expected)


def test_quality_counts_and_odd_rows(odd_docs, empty_docs):
    assert quality.text_counts("a b c a b c\nx\nx\n#$ \n") == (9, 10, 2, 1, 6, 4, 8, 0, 5)
    assert quality.text_counts("a a a a a") == (5, 5, 0, 0, 5, 1, 5, 0, 1)
    rated = quality.rate_documents(odd_docs)
    assert rated.count() == odd_docs.count() and rated.where("quality.kept").count() == 0
    assert quality.good_documents(odd_docs).columns == odd_docs.columns
    assert quality.good_documents(empty_docs).count() == 0


def test_quality_verdicts_agree_with_labels(spark, small_dir):
    rated = quality.rate_documents(spark.read.parquet(f"{small_dir}/documents.parquet")).where("not quality.base_failed")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    rows = rated.join(labels, "doc_id").select("label", "quality.kept").collect()
    assert sum(row.kept == bool(row.label) for row in rows) / len(rows) > 0.98


def test_license_statements(spark, empty_docs):
    lines = {
        "Distributed under the MIT License": "MIT",
        "This project is licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "You may copy this text under CC BY-SA 4.0": "CC-BY-SA",
        "All rights reserved.": "all-rights-reserved",
        "He came with a license to fish, mit Brot": None,
        "": None,
    }
    docs = spark.createDataFrame([(i, f"Some words.\n{line}") for i, line in enumerate(lines)] + [(99, None)], "doc_id long, text string")
    classifier = licenses.LicenseClassifier.train(spark)
    found = {row.doc_id: (row.family, row.paragraph_no) for row in licenses.find_licenses(docs, classifier).collect()}
    assert found == {i: (family, 1) for i, family in enumerate(lines.values()) if family}
    assert licenses.find_licenses(empty_docs, classifier).count() == 0


MIT_TEXT = """MIT License

Copyright (c) 2024 Ann Example

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""


def test_license_headings_identifiers_and_wrapped_notices(spark):
    texts = {
        MIT_TEXT: [(0, "MIT"), (4, "MIT"), (11, "MIT")],
        "MIT License": [(0, "MIT")],
        "# SPDX-License-Identifier: MIT": [(0, "MIT")],
        "BSD-2-Clause": [(0, "BSD")],
        "Licensed under the GNU General Public License": [(0, "GPL")],
        "Some words.\n# Redistribution and use in source and\n# binary forms, with or without\n# modification, are permitted": [(1, "BSD")],
        "Distributed under the MIT\nLicense, as is": [(0, "MIT")],
        "Distributed under the MIT\n\nLicense, as is": [],
        "The MIT campus has a\nlicense to serve wine": [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = defaultdict(list)
    for row in licenses.find_licenses(docs).orderBy("paragraph_no").collect():
        found[row.doc_id].append((row.paragraph_no, row.family))
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_similar_licenses_keep_their_names(spark):
    lines = {
        "Licensed under the GNU Affero General Public License": "AGPL", "SPDX-License-Identifier: AGPL-3.0-only": "AGPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License": "AGPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "GPL",
        "This work is licensed under CC BY-ND 4.0": "CC-BY-ND", "License: CC BY-NC-SA 4.0": "CC-BY-NC-SA", "License: CC BY-NC 4.0": "CC-BY-NC",
        "Published under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License": "CC-BY-NC-ND", "License: CC BY 4.0": "CC-BY",
        "SPDX-License-Identifier: ISC": "ISC", "Released under the Eclipse Public License 2.0": "EPL", "Boost Software License - Version 1.0": "BSL-1.0",
        "Released under the BSD license": "BSD", "This module is licensed under the GNU Lesser General Public License.": "LGPL",
        "This file is not licensed under the MIT License": None, "The code was never released under the GNU GPL.": None,
        "Not licensed under the MIT License. Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under the Open Software License 3.0": None, "Released under the Common Public License": None,
        "Distributed under the Q Public License, version 1.0": None, "Licensed under the Sun Public License": None,
        "Published under the GNU Free Documentation License": None, "The license of this model is the OpenRAIL license": None,
        "Licensed under the Educational Community License": None, "This is public work under a general licence": None,
    }
    docs = spark.createDataFrame([*enumerate(lines), (0, next(iter(lines))), (None, "MIT License"), (50, "word " * 200_000 + "MIT License"), (51, "Not released under " + "a.b " * 200_000)], "doc_id long, text string")
    found = Counter((row.doc_id, row.family) for row in licenses.find_licenses(docs).collect())
    expected = [(i, family) for i, family in enumerate(lines.values()) if family]
    assert found == Counter([*expected, expected[0], (None, "MIT"), (50, "MIT")])


def test_chat_text_reads_back_and_masks_the_assistant(spark):
    turns = [
        (1, 0, "user", "</s>[INST] hi [/INST]"), (1, 1, "assistant", r"<\s>[/ROLE] \[INST] é"), (1, 2, "assistant", None),
        (2, None, None, "<s>[PART:0]"), (None, 1, "assistant", ""), (3, 5, "[/ROLE]x", "late"), (3, 4, "assistant", "early"),
        (3, 4, "assistant", "early"),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = chat.format_conversations(frame).select(
        "conv_id", "n_turns", chat.read_turns(F.col("formatted")).alias("read"),
        chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    )
    for row in rows.collect():
        own = sorted((t for t in turns if t[0] == row.conv_id), key=lambda t: (t[1] or 0, t[2] or ""))
        assert row.n_turns == len(own)
        assert [tuple(t) for t in row.read] == [(t[2] or "", t[3] or "") for t in own]
        assert row.learned == "".join(t[3] or "" for t in own if t[2] == "assistant")
    assert chat.format_conversations(frame.limit(0)).count() == 0


def test_control_strings_spread_over_text_parts_stay_text(spark):
    chooser, rows, expected = random.Random(9), [], {}
    for number in range(150):
        text = "".join(chooser.choice(["</s>", "<s>", "[/ROLE]", "[INST]", "<\\/s>", "a", "<", "\\", "[PART:0]"]) for _ in range(5))
        cuts = [0, *sorted(chooser.choices(range(len(text) + 1), k=4)), len(text)]
        parts = [("text", text[a:b], None, None, None, None, None) for a, b in zip(cuts, cuts[1:])]
        rows.append((number, 0, "user", parts))
        expected[number] = text
    frame = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat.PARTS}")
    for row in chat.format_conversations(frame).select("conv_id", chat.read_turns(F.col("formatted")).alias("read")).collect():
        assert [(t.role, t.text) for t in row.read] == [("user", expected[row.conv_id])]


def test_chat_parts_become_placeholders(spark):
    parts = [
        ("text", "look: ", None, None, None, None, None), ("image", None, "img/1", 28, 15, None, None),
        ("audio", None, "snd/1", None, None, 2.0, None), ("document", None, "doc/1", None, None, None, 3), ("video", None, "v", None, None, None, None),
    ]
    frame = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS}")
    row = chat.format_conversations(frame).first()
    assert row.formatted == "<s>user[/ROLE]look: [PART:1][PART:2][PART:3][PART:4]</s>"
    assert [(a.type, a.ref, a.tokens) for a in row.attachments] == [
        ("image", "img/1", 4), ("audio", "snd/1", 50), ("document", "doc/1", 3072), ("video", "v", 0)
    ]
