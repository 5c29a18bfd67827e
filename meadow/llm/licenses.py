"""Find licence statements in documents and name their families.

A logistic regression over single words and word pairs reads every paragraph that could
hold a statement. It is trained on the notices below, worded in several ways, and on
sentences that only sound like them. Those stand for the unknown class, whose least
probability is set on held-out wordings. What the classifier names is confirmed against
the names and notices of that family.

A paragraph is a line, or a line with those after it where a notice is wrapped.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Names by which a family is referred to, and sentences of its notices.
NAMES = {
    "MIT": ("the MIT License", "the MIT licence", "the terms of the MIT license"),
    "Apache-2.0": ("the Apache License, Version 2.0", "Apache 2.0", "the Apache License 2.0", "Apache-2.0"),
    "GPL": (
        "the GNU General Public License, version 3", "the GNU General Public License, version 2", "the GNU GPL",
        "GPLv3", "GPL-3.0-or-later", "the terms of the GNU General Public License",
    ),
    "LGPL": ("the GNU Lesser General Public License", "LGPLv3", "LGPL-2.1", "the GNU LGPL"),
    "BSD": ("the BSD License", "the 3-clause BSD license", "BSD-3-Clause", "the 2-clause BSD licence"),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "MPL 2.0", "the Mozilla Public License"),
    "CC-BY": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License", "CC BY 3.0"),
    "CC-BY-SA": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike License", "CC BY-SA 3.0"),
    "CC-BY-NC": ("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial License", "CC BY-NC 3.0"),
    "CC-BY-ND": ("CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives License", "CC BY-ND 3.0"),
    "CC-BY-NC-SA": ("CC BY-NC-SA 4.0", "a Creative Commons Attribution-NonCommercial-ShareAlike License", "CC BY-NC-SA 3.0"),
    "CC-BY-NC-ND": ("CC BY-NC-ND 4.0", "a Creative Commons Attribution-NonCommercial-NoDerivatives License", "CC BY-NC-ND 3.0"),
    "AGPL": ("the GNU Affero General Public License, version 3", "the GNU AGPL", "AGPLv3", "the terms of the GNU Affero General Public License"),
    "ISC": ("the ISC License", "the ISC licence", "the terms of the ISC license"),
    "EPL": ("the Eclipse Public License, version 2.0", "EPL 2.0", "the Eclipse Public License"),
    "BSL-1.0": ("the Boost Software License, version 1.0", "the Boost Software License"),
}
# Licences that the classifier knows as no family of its own, and licences that are not about works.
OTHER_LICENSES = (
    "the Artistic License 2.0", "the zlib License", "the European Union Public Licence", "the Common Development and Distribution License",
    "the SIL Open Font License", "a proprietary license", "a commercial license", "a fishing license", "a liquor license", "a driving licence",
)
HELD_OUT_OTHER = (
    "the Open Database License", "the Python Software Foundation License", "the Microsoft Public License", "the Academic Free License, version 3.0",
    "the Server Side Public License", "the PostgreSQL License", "a hunting license", "a software license", "a taxi licence", "a public licence",
)
NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    ),
    "Apache-2.0": ("You may not use this file except in compliance with the License",),
    "GPL": ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",),
    "LGPL": ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",),
    "AGPL": ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted",),
    "public-domain": (
        "This work is in the public domain", "Released into the public domain", "CC0 1.0 Universal Public Domain Dedication",
        "No rights reserved",
    ),
    "all-rights-reserved": (
        "All rights reserved", "Copyright 2020 the authors. All rights reserved", "No part of this publication may be reproduced",
        "© 2021 All rights reserved worldwide",
    ),
}
# Identifiers that files and package descriptions give in place of a name, and headings of licence texts.
IDENTIFIERS = {
    "MIT": ("MIT",),
    "Apache-2.0": ("Apache-2.0",),
    "GPL": ("GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "GPL-2.0", "GPL-3.0", "GPL", "GPLv2"),
    "LGPL": ("LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "LGPL-3.0", "LGPL", "LGPLv2.1"),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "MPL-2.0": ("MPL-2.0",),
    "CC-BY": ("CC-BY-4.0", "CC-BY-3.0"),
    "CC-BY-SA": ("CC-BY-SA-4.0", "CC-BY-SA-3.0"),
    "CC-BY-NC": ("CC-BY-NC-4.0", "CC-BY-NC-3.0"),
    "CC-BY-ND": ("CC-BY-ND-4.0", "CC-BY-ND-3.0"),
    "CC-BY-NC-SA": ("CC-BY-NC-SA-4.0", "CC-BY-NC-SA-3.0"),
    "CC-BY-NC-ND": ("CC-BY-NC-ND-4.0", "CC-BY-NC-ND-3.0"),
    "AGPL": ("AGPL-3.0-only", "AGPL-3.0-or-later", "AGPL-3.0", "AGPL"),
    "ISC": ("ISC",),
    "EPL": ("EPL-2.0", "EPL-1.0"),
    "BSL-1.0": ("BSL-1.0",),
    "public-domain": ("CC0-1.0",),
}
IDENTIFIED = ("SPDX-License-Identifier: {}", "License: {}", "Licensed under {}")
HEADINGS = {
    "MIT": ("MIT License", "The MIT License (MIT)"),
    "Apache-2.0": ("Apache License", "Apache License Version 2.0, January 2004"),
    "GPL": ("GNU General Public License", "GNU General Public License Version 3, 29 June 2007"),
    "LGPL": ("GNU Lesser General Public License", "GNU Lesser General Public License Version 3, 29 June 2007"),
    "BSD": ("BSD License", "BSD 2-Clause License", "BSD 3-Clause License"),
    "MPL-2.0": ("Mozilla Public License", "Mozilla Public License Version 2.0"),
    "AGPL": ("GNU Affero General Public License", "GNU Affero General Public License Version 3, 19 November 2007"),
    "ISC": ("ISC License",),
    "EPL": ("Eclipse Public License", "Eclipse Public License - v 2.0"),
    "BSL-1.0": ("Boost Software License", "Boost Software License - Version 1.0 - August 17th, 2003"),
}
# Words that name a family where they follow each other, whatever FILLER stands between them.
MARKS = {
    "MIT": ("mit license", "license mit"),
    "Apache-2.0": ("apache license", "apache 2.0", "license apache"),
    "GPL": ("gnu general public license", "gpl", "gplv2", "gplv3"),
    "LGPL": ("gnu lesser general public license", "lgpl", "lgplv2.1", "lgplv3"),
    "BSD": ("bsd license", "license bsd", "bsd 2 clause", "bsd 3 clause", "2 clause bsd", "3 clause bsd"),
    "MPL-2.0": ("mozilla public license", "mpl 2.0"),
    "CC-BY": ("cc by 4.0", "cc by 3.0", "license cc by", "creative commons attribution"),
    "CC-BY-SA": ("cc by sa", "creative commons attribution sharealike"),
    "CC-BY-NC": ("cc by nc", "creative commons attribution noncommercial"),
    "CC-BY-ND": ("cc by nd", "creative commons attribution noderivatives", "creative commons attribution noderivs"),
    "CC-BY-NC-SA": ("cc by nc sa", "creative commons attribution noncommercial sharealike"),
    "CC-BY-NC-ND": ("cc by nc nd", "creative commons attribution noncommercial noderivatives", "creative commons attribution noncommercial noderivs"),
    "AGPL": ("gnu affero general public license", "agpl", "agplv3"),
    "ISC": ("isc license", "license isc"),
    "EPL": ("eclipse public license", "epl 1.0", "epl 2.0"),
    "BSL-1.0": ("boost software license", "bsl 1.0"),
    "public-domain": ("cc0 1.0",),
    "all-rights-reserved": ("all rights reserved",),
}
FILLER = ("a", "the", "terms", "of", "version", "under", "identifier")
# Words that count as "license" in marks.
LICENSE = ("licence", "licensed", "licenced")
WORDINGS = (
    "{}", "Licensed under {}", "Released under {}", "This work is licensed under {}", "This file is distributed under {}",
    "The code is available under {}", "Published under {}", "See {} for details", "License: {}",
)
HELD_OUT = (
    "This package is made available under {}", "Content licensed under {} unless noted", "Use of this library is governed by {}",
    "You can share the data set on the conditions of {}",
)
# Sentences about rights, permission and licences that grant or reserve nothing.
UNKNOWN = (
    "", "He lost his driving license last year", "The restaurant has a license to serve wine", "Human rights are universal",
    "The work was released in spring", "All seats are reserved for guests", "This work is about birds", "Turn right at the corner",
    "The public was invited to the general meeting", "The software runs on any computer", "See the appendix for details",
    "Copyright law is taught in the second year", "The domain of the function is open", "Version 2.0 was faster than version 1.0",
    "Permission to enter was granted by the guard", "Free of charge for children", "A creative person in the commons room",
    "The file is available from the office", "The table is reserved", "This is the first time", "Apache helicopters flew over the town",
    "The MIT campus is in Cambridge", "The terms of the treaty were published under pressure", "The bison is distributed over the plains",
    "She wrote the code under pressure", "Any redistribution of wealth is difficult", "The notice was included in the letter",
    "Version 3", "3.0", "4.0", "2.0", "under the bridge", "the general public", "published under a false name", "details",
    "Sie kam mit der Bahn", "mit", "Komm mit nach Hause", "by", "la licence de pêche", "under", "license", "work", "public", "free",
)
HELD_OUT_UNKNOWN = (
    "His fishing license is valid for version two of the form", "Rights come with duties", "The file was reserved for the public",
    "Er spielt mit dem Ball", "She works under the general", "The work is distributed over three days",
)
# A clause that denies a licence, up to the end of its sentence.
DENIED = (
    r"(?i)\b(?:not|never|no longer|neither)\s+(?:\w+\s+){0,2}?(?:licen[sc]ed|released|published|available|distributed|covered)\s+"
    r"(?:\w+\s+)?(?:under|by)\b(?s:.*?)(?=[.;](?:\s|$)|$)"
)
# Share of a notice's words that a paragraph must hold to be confirmed, if no mark does it.
CONFIRMED = 0.75
# Words after a line that are read with it: twice those of the longest notice, as comment signs may stand between them.
FOLLOWING = 2 * max(len(text.split()) for texts in NOTICES.values() for text in texts)
# At the start of each line, the line and the words after it up to a blank line.
JOINED = rf"(?md)^(?=([^\n]*+(?:\n?[^\S\n]*+\S++[^\S\n]*+){{0,{FOLLOWING}}}+))"


def _rows(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    values = F.array(*[F.struct(F.lit(family).alias("family"), F.lit(text).alias("paragraph")) for family, text in rows])
    return spark.range(0, 1, numPartitions=1).select(F.inline(values))


def _worded(wordings: tuple[str, ...]) -> list[tuple[str, str]]:
    return [(family, wording.format(name)) for family, names in NAMES.items() for name in names for wording in wordings]


WORD = r"[\p{L}\p{N}]+(?:\.\p{N}+)*"


def _words(text: Column) -> Column:
    """The words of a text in lower case, without clauses that deny a licence."""
    return F.regexp_extract_all(F.lower(F.regexp_replace(text, DENIED, " ")), F.lit(f"({WORD})"), F.lit(1))


def _distinct_words(text: str) -> list[str]:
    return sorted(set(re.findall(r"[^\W_]+(?:\.\d+)*", text.lower())))


def _marked(text: str) -> str:
    """The words of a text as marks have them, between spaces."""
    words = ["license" if word in LICENSE else word for word in re.findall(r"[^\W_]+(?:\.\d+)*", text.lower())]
    return f" {' '.join(word for word in words if word not in FILLER)} "


def _unmarked_notices(family: str) -> list[list[str]]:
    """The distinct words of those notices that no mark of their family stands in."""
    return [_distinct_words(text) for text in NOTICES.get(family, ()) if not any(f" {mark} " in _marked(text) for mark in MARKS[family])]


def _longer_marks(family: str) -> list[str]:
    """Marks of other families that go on where one of this family's seems to end, as "cc by nd" does after "license cc by"."""
    own = [mark.split() for mark in MARKS[family]]
    ends = {" ".join(mark[i:]) for mark in own for i in range(len(mark) - 1)}
    others = [mark for other, marks in MARKS.items() if other != family for mark in marks]
    longer = [mark for mark in others if any(mark.startswith(f"{end} ") for end in ends)]
    return sorted((mark for mark in longer if not any(f" {mark} " in f" {' '.join(o)} " for o in own)), key=len, reverse=True)


def _least_probability(right: list[float], wrong: list[float]) -> float:
    """The probability that parts right from wrong answers with the fewest mistakes."""
    return min(sorted({*right, 1.0}), key=lambda p: sum(r < p for r in right) + sum(w >= p for w in wrong))


def _cues() -> str:
    """A pattern that every paragraph matches which can be confirmed.

    A notice may lack some of its words. Of one more than those, its longest, a paragraph must hold one.
    """
    cues = {max(mark.split(), key=len) for marks in MARKS.values() for mark in marks}
    for words in [notice for family in MARKS for notice in _unmarked_notices(family)]:
        words = sorted(words, key=lambda w: (-len(w), w == "by", w))
        cues.update(words[: int(len(words) * (1 - CONFIRMED)) + 1])
    # Marks take "licence" and "licensed" for "license".
    cues |= {"license", *LICENSE}
    return rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(re.escape(cue) for cue in sorted(cues))})(?![\p{{L}}\p{{N}}])"


class LicenseClassifier:
    """A fitted classifier, its families and the least probability that names one."""

    def __init__(self, model: PipelineModel, families: list[str], least: float):
        self.model, self.families, self.least = model, families, least

    @classmethod
    def train(cls, spark: SparkSession) -> LicenseClassifier:
        """Fit on the notices above. The corpus plays no part, so every corpus gets the same model."""
        known = _worded(WORDINGS) + [(family, text) for family, texts in NOTICES.items() for text in texts for _ in range(6)]
        known += [(family, wording.format(name)) for family, names in IDENTIFIERS.items() for name in names for wording in IDENTIFIED]
        known += [(family, text) for family, texts in HEADINGS.items() for text in texts]
        unknown = [text for text in UNKNOWN for _ in range(6)] + [wording.format(name) for name in OTHER_LICENSES for wording in WORDINGS]
        rows = _rows(spark, known + [("unknown", text) for text in unknown])
        model = Pipeline(
            stages=[
                StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="skip"),
                NGram(n=2, inputCol="words", outputCol="pairs"),
                SQLTransformer(statement="SELECT *, concat(words, pairs) AS grams FROM __THIS__"),
                CountVectorizer(inputCol="grams", outputCol="features", binary=True),
                LogisticRegression(family="multinomial", regParam=0.002, maxIter=200, tol=1e-4, probabilityCol="chances"),
            ]
        ).fit(rows.withColumn("words", _words(F.col("paragraph"))))
        fitted = cls(PipelineModel(model.stages[1:]), model.stages[0].labels, 0.0)
        unknown = [*HELD_OUT_UNKNOWN, *[wording.format(name) for name in HELD_OUT_OTHER for wording in (*WORDINGS, *HELD_OUT)]]
        tried = _rows(spark, _worded(HELD_OUT) + [("unknown", text) for text in unknown])
        scores = fitted.score(tried).select("family", "found", "probability").collect()
        right = [r.probability for r in scores if r.found == r.family]
        wrong = [r.probability for r in scores if r.found != r.family]
        fitted.least = _least_probability(right, wrong)
        return fitted

    def score(self, paragraphs: DataFrame) -> DataFrame:
        """Add ``words``, the likeliest family as ``found`` and its ``probability`` to rows with a ``paragraph``."""
        unknown = self.families.index("unknown")
        chances = vector_to_array("chances")
        known = F.transform(chances, lambda p, i: F.when(i == unknown, 0.0).otherwise(p))
        scored = self.model.transform(paragraphs.withColumn("words", _words(F.col("paragraph")))).withColumn("known", known)
        return (
            scored.withColumn("probability", F.array_max("known"))
            .withColumn("found", F.array(*map(F.lit, self.families))[(F.array_position("known", F.col("probability")) - 1).cast("int")])
            .drop("pairs", "grams", "features", "rawPrediction", "chances", "prediction", "known")
        )


def _likeness(words: Column, family: Column) -> Column:
    """1 if a mark of the family stands in a paragraph, else the largest share of a notice's words that it holds.

    Marks that are part of another family's say nothing.
    """
    telling = F.filter(words, lambda w: ~w.isin(*FILLER))
    telling = F.transform(telling, lambda w: F.when(w.isin(*LICENSE), "license").otherwise(w))
    line = F.concat(F.lit(" "), F.array_join(telling, " "), F.lit(" "))

    def own(value: Callable[[str], object]) -> Column:
        return F.create_map(*[F.lit(v) for f in MARKS for v in (f, value(f))])[family]

    # "(?!)" matches nothing.
    line = F.regexp_replace(line, own(lambda f: f"(?<= )(?:{'|'.join(map(re.escape, _longer_marks(f))) or '(?!)'})(?= )"), F.lit("-"))
    # A notice of one word that is never found stands for no notice.
    shares = F.transform(own(lambda f: _unmarked_notices(f) or [[""]]), lambda notice: F.size(F.array_intersect(words, notice)) / F.size(notice))
    return F.when(F.exists(own(lambda f: [f" {mark} " for mark in MARKS[f]]), line.contains), 1.0).otherwise(F.array_max(shares))


def _paragraphs(docs: DataFrame) -> DataFrame:
    """Lines that may state a licence, each alone and, as ``joined``, with the lines after it.

    Joined rows also have the ``line`` alone and what is joined at the lines ``before`` and ``after``.
    """
    cues = _cues()
    joined = F.regexp_extract_all("text", F.lit(JOINED), F.lit(1))
    lines = F.arrays_zip(
        F.split("text", "\n").alias("line"),
        joined.alias("here"),
        F.concat(F.array(F.lit("")), joined).alias("before"),
        F.slice(joined, 2, F.greatest(F.size(joined), F.lit(1))).alias("after"),
    )
    rows = docs.where(F.lower("text").rlike(cues)).select("doc_id", F.posexplode(lines).alias("paragraph_no", "l")).select("doc_id", "paragraph_no", "l.*")
    alone, more = F.struct(F.lit(False).alias("joined"), F.col("line").alias("paragraph")), F.struct(F.lit(True).alias("joined"), F.col("here").alias("paragraph"))
    return (
        rows.where(F.lower("here").rlike(cues) | F.lower("line").rlike(cues))
        .select("*", F.inline(F.when(F.col("here") == F.col("line"), F.array(alone)).otherwise(F.array(alone, more))))
        .where(F.lower("paragraph").rlike(cues))
        .drop("here")
    )


def find_licenses(docs: DataFrame, classifier: LicenseClassifier | None = None) -> DataFrame:
    """One row for each paragraph that states a licence.

    Columns: ``doc_id``, ``paragraph_no`` (lines of the text, from 0), ``family``,
    ``probability``, ``likeness`` to the closest notice of that family, and
    ``paragraph``. A notice wrapped over lines has one row, with the number of the line
    where it starts and the text from there on. Documents without a statement have no
    row; nor do null and empty texts. Repeated documents and null ids are read like any other.
    """
    classifier = classifier or LicenseClassifier.train(docs.sparkSession)
    named = classifier.score(_paragraphs(docs)).where(F.col("probability") >= classifier.least)

    def likeness(text: str) -> Column:
        return _likeness(_words(F.coalesce(text, F.lit(""))), F.col("found"))

    # Joined lines are confirmed from several starts. The last that holds most of the notice counts.
    starts = (likeness("line") < CONFIRMED) & (likeness("after") < F.col("likeness")) & (likeness("before") <= F.col("likeness"))
    return (
        named.withColumn("likeness", _likeness(F.col("words"), F.col("found")))
        .where(F.col("likeness") >= CONFIRMED)
        .where(~F.col("joined") | starts)
        .select("doc_id", "paragraph_no", F.col("found").alias("family"), "probability", "likeness", "paragraph")
    )
