"""Licence notices in documents, found paragraph by paragraph.

A multinomial logistic regression on word n-grams, sparse by its elastic-net
penalty, tells the licence families apart and knows a class for all other text.
It is trained on the notices that families are usually declared with, each also
with words left out, and on paragraphs of the corpus.  Held-back paragraphs set
the probability below which a family counts as unknown.  A prediction stands only
if the paragraph also shares enough word pairs with a notice of that family.

Training and scoring are Spark ML and SQL functions, without Python code on the
executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Usual notices of each licence family.
NOTICES = {
    "Apache": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004",
               "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "Licensed under the BSD 3-Clause License", "Released under the BSD License", "Use of this source code is governed by a BSD-style license"],
    "CC-BY": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License", "Licensed under CC BY-SA 4.0",
              "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "Licensed under CC BY-NC-SA 4.0"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3", "Licensed under the GNU General Public License version 2",
            "it under the terms of the GNU General Public License as published by the Free Software Foundation", "Licensed under the GPL"],
    "LGPL": ["Licensed under the GNU Lesser General Public License, version 3", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "The MIT License (MIT)",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License 2.0"],
    "AGPL": ["This work is licensed under the GNU Affero General Public License, version 3", "Licensed under the AGPL",
             "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "All rights reserved": ["All rights reserved"],
    "Boost": ["Distributed under the Boost Software License, Version 1.0", "Licensed under the Boost Software License 1.0"],
    "CC-BY-ND": ["Licensed under CC BY-ND 4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC0": ["Licensed under CC0 1.0", "Released under CC0", "Released under the CC0 1.0 Universal Public Domain Dedication",
            "has waived all copyright and related or neighboring rights to this work", "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide"],
    "EPL": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0", "Licensed under the Eclipse Public License"],
    "ISC": ["Licensed under the ISC License", "Released under the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "Unlicense": ["This is free and unencumbered software released into the public domain", "Released under the Unlicense"],
    "Zlib": ["Licensed under the zlib License", "This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"],
}
#: SPDX identifiers of each family, as they follow "SPDX-License-Identifier:".
SPDX = {
    "AGPL": "AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later", "Apache": "Apache-1.1 Apache-2.0", "BSD": "0BSD BSD-2-Clause BSD-3-Clause BSD-4-Clause", "Boost": "BSL-1.0",
    "CC-BY": "CC-BY-3.0 CC-BY-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0", "CC-BY-NC": "CC-BY-NC-3.0 CC-BY-NC-4.0 CC-BY-NC-SA-3.0 CC-BY-NC-SA-4.0 CC-BY-NC-ND-3.0 CC-BY-NC-ND-4.0",
    "CC-BY-ND": "CC-BY-ND-3.0 CC-BY-ND-4.0", "CC0": "CC0-1.0", "EPL": "EPL-1.0 EPL-2.0",
    "GPL": "GPL-2.0 GPL-2.0+ GPL-2.0-only GPL-2.0-or-later GPL-3.0 GPL-3.0+ GPL-3.0-only GPL-3.0-or-later", "ISC": "ISC",
    "LGPL": "LGPL-2.0 LGPL-2.0-only LGPL-2.0-or-later LGPL-2.1 LGPL-2.1+ LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 LGPL-3.0+ LGPL-3.0-only LGPL-3.0-or-later",
    "MIT": "MIT MIT-0", "MPL": "MPL-1.1 MPL-2.0", "Unlicense": "Unlicense", "Zlib": "Zlib",
}
_TEMPLATES = [(k, t) for k, texts in NOTICES.items() for t in texts] + [(k, f"SPDX-License-Identifier: {i}") for k, ids in SPDX.items() for i in ids.split()]
#: An SPDX tag with its expression: identifiers, joined by operators.
_TAG = r"(?i)SPDX-License-Identifier:[ \t]*([(]*[a-z0-9.+-]+[)]*(?:[ \t]+(?:or|and|with)[ \t]+[(]*[a-z0-9.+-]+[)]*)*)"
UNKNOWN = "unknown"
#: Paragraphs of the corpus that stand for all other text in training.
SAMPLE = 3_000
#: Share of a notice's word pairs that a paragraph must have, and of a calibration set that may pass wrongly.
LEAST_SHARED, FALSE_RATE = 0.5, 0.001


def _once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """``df`` with a column that is computed once for each row.

    A plain column is copied into every later filter and column that uses it,
    with the whole chain of models below it; the output of ``explode`` is not.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def _words(text: Column) -> Column:
    """Lower-case words of ASCII letters and digits with inner dots, hyphens and slashes."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z0-9]+(?:[.\-/][a-z0-9]+)*"), F.lit(0))


def _pairs(words: Column) -> Column:
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b)))


def _notices(spark: SparkSession) -> DataFrame:
    """family and notices: the word pairs of each of its notices."""
    rows = spark.createDataFrame(_TEMPLATES, "family string, notice string").select("family", _pairs(_words(F.col("notice"))).alias("notice"))
    return rows.groupBy("family").agg(F.collect_list("notice").alias("notices"))


def _shared(notices: str, own: Column) -> Column:
    """The largest share of a notice's word pairs that are among ``own``."""
    return F.array_max(F.transform(notices, lambda n: F.size(F.array_intersect(n, own)) / F.size(n)))


def _statements(line: Column) -> Column:
    """The words of a line; each identifier of an SPDX tag stands by itself, since a tag can name several licences."""
    ids = F.flatten(F.transform(F.regexp_extract_all(line, F.lit(_TAG), F.lit(1)), lambda x: _words(x)))
    ids = F.filter(ids, lambda w: ~w.isin("or", "and", "with"))
    tagged = F.concat(F.array(_words(F.regexp_replace(line, _TAG, " "))), F.transform(ids, lambda w: F.array(F.lit("spdx-license-identifier"), w)))
    return F.when(F.lower(line).contains("spdx-license-identifier:"), tagged).otherwise(F.array(_words(line)))


def _lines(docs: DataFrame) -> DataFrame:
    return docs.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split("text", "\n")).alias("position", "line"))


def paragraphs(lines: DataFrame) -> DataFrame:
    """The columns of ``lines`` with words instead of line, for every statement of two words or more."""
    return lines.select("*", F.explode(_statements(F.col("line"))).alias("words")).drop("line").where("size(words) > 1")


def _training(spark: SparkSession, corpus: DataFrame, sample: int) -> DataFrame:
    notices = spark.createDataFrame(_TEMPLATES, "label string, text string").select("label", _words(F.col("text")).alias("words"))
    # Each notice whole and in forty variants without about one word in seven; of three words or fewer, none can be missing.
    varied = notices.select("label", "words", F.explode(F.sequence(F.lit(0), F.lit(40))).alias("k"))
    known = varied.select("label", F.when((F.col("k") == 0) | (F.size("words") <= 3), F.col("words")).otherwise(F.filter("words", lambda w: F.pmod(F.xxhash64(w, "k"), F.lit(7)) > 0)).alias("words"))
    # Notices in the corpus are no other text.
    every = _notices(spark).agg(F.flatten(F.collect_list("notices")).alias("every")).select("every", F.array_distinct(F.flatten("every")).alias("pairs"))
    # Drawn by a hash over all documents, so that neither the order of files nor one long document decides.
    lines = _lines(corpus).where(F.col("line").rlike("[A-Za-z0-9][^A-Za-z0-9]+[A-Za-z0-9]")).orderBy(F.xxhash64("doc_id", "position"), "line").limit(sample)
    drawn = paragraphs(lines).crossJoin(F.broadcast(every))
    drawn = _once(drawn, F.array_intersect("pairs", _pairs(F.col("words"))), "own").where(_shared("every", F.col("own")) < LEAST_SHARED)
    others = drawn.select(F.lit(UNKNOWN).alias("label"), "words")
    plain = F.expr("filter(words, w -> not array_contains(array('license', 'licensed', 'gnu', 'apache', 'mit', 'bsd', 'cc', 'copyright', 'gpl'), w))")
    # A notice that names no licence stays as it is without these words, and is no example of other text.
    near = known.where(F.size(plain) < F.size("words")).select(F.lit(UNKNOWN).alias("label"), plain.alias("words"))
    rows = known.unionByName(near).withColumn("drawn", F.lit(False)).unionByName(others.select("label", plain.alias("words"), F.lit(True).alias("drawn")))
    return rows.where("size(words) > 0")


class Licences:
    """A trained classifier with the least probability at which a family is believed."""

    def __init__(self, model: PipelineModel, labels: list[str], least: float):
        self.model, self.labels, self.least = model, labels, least


def _predicted(model: PipelineModel, labels: list[str], rows: DataFrame) -> DataFrame:
    scored = _once(model.transform(rows), vector_to_array("probability"), "all_p").select(*rows.columns, "all_p", F.array_max("all_p").alias("p"))
    return scored.withColumn("family", F.element_at(F.lit(labels), F.array_position("all_p", F.col("p")).cast("int"))).drop("all_p")


def fit(spark: SparkSession, corpus: DataFrame, sample: int = SAMPLE) -> Licences:
    """Train on the notices and at most ``sample`` paragraphs drawn from all of ``corpus``; a quarter of these sets the least probability."""
    labels = sorted([*NOTICES, UNKNOWN])
    rows = _training(spark, corpus, sample).withColumn("class", F.array_position(F.lit(labels), F.col("label")).cast("double") - 1)
    rows = rows.withColumn("back", F.col("drawn") & (F.pmod(F.xxhash64("words"), F.lit(4)) == 0)).coalesce(4).cache()
    grams = [NGram(n=2, inputCol="words", outputCol="pairs"), SQLTransformer(statement="SELECT *, concat(words, pairs) AS grams FROM __THIS__"),
             CountVectorizer(inputCol="grams", outputCol="features", minDF=2, binary=True),
             LogisticRegression(labelCol="class", regParam=1e-3, elasticNetParam=0.5, maxIter=60, family="multinomial")]
    model = Pipeline(stages=grams).fit(rows.where("not back"))
    held = _predicted(model, labels, rows.where("back").select("words"))
    least = held.agg(F.percentile(F.when(F.col("family") != UNKNOWN, F.col("p")).otherwise(0.0), F.lit(1 - FALSE_RATE)).alias("q")).first().q or 0.0
    rows.unpersist()
    return Licences(model, labels, max(0.5, min(least, 0.95)))


def find_licences(docs: DataFrame, licences: Licences) -> DataFrame:
    """One row for each licence that a paragraph declares: doc_id, position (line number), family, probability, shared.

    ``docs`` needs doc_id and text; null and empty texts have no paragraphs.
    ``shared`` is the largest share of a notice's word pairs that the paragraph has.
    """
    found = _predicted(licences.model, licences.labels, paragraphs(_lines(docs))).where((F.col("family") != UNKNOWN) & (F.col("p") >= licences.least))
    found = found.join(F.broadcast(_notices(docs.sparkSession)), "family")
    return found.select("doc_id", "position", "family", F.col("p").alias("probability"), _shared("notices", _pairs(F.col("words"))).alias("shared")).where(F.col("shared") >= LEAST_SHARED)
