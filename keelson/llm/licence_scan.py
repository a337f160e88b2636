"""Find licence notices in texts.

Every line, and every text as a whole, is normalised to lower-case words and
compared with notice templates by the Dice coefficient over distinct word
bigrams: twice the shared bigrams by the sum of both sizes.  A score of at
least s is only possible between sizes a and b with a * s / (2 - s) <= b
<= a * (2 - s) / s, which prunes the templates.  Before any bigram is built,
texts that hold none of a few words from the templates are put aside: the words
are chosen so that no match can do without all of them.

Notices that are wrapped over lines or stand within a longer line are found as
passages: from every word pair that a template holds, as many words as the
template has, across line ends.  Passages give way to lines found by themselves
and to better passages that they overlap.

Null and empty texts hold no notice; a text delivered twice counts once; ties go to the first template.  All of it
runs as SQL functions inside the JVM.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.html_extraction import STOP_WORDS

SIMILARITY = 0.8

BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. ")

# SPDX identifier and wording of common licence notices.  Each licence and version has its own, so that the closest
# one names it; a licence whose wording holds another one's whole wording stands before that one.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the "
                "License, or (at your option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of "
                 "the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE "
                     "file."),
    ("BSD-3-Clause", BSD_CLAUSES + "3. Neither the name of the copyright holder nor the names of its contributors may "
                     "be used to endorse or promote products derived from this software without specific prior "
                     "written permission."),
    ("BSD-2-Clause", BSD_CLAUSES),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
                     "License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International "
                     "License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                        "International License."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
                        "International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
]


def _words(text: Column) -> Column:
    return F.split(F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _bigrams(words: Column) -> Column:
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0))))


def _prepared(spark: SparkSession, templates: list[tuple[str, str]]) -> list[tuple[int, str, list[str]]]:
    rows = [(i, name, wording) for i, (name, wording) in enumerate(templates)]
    table = spark.createDataFrame(rows, "place int, licence string, wording string")
    return [tuple(r) for r in table.select("place", "licence", _bigrams(_words(F.col("wording")))).collect()]


def _telling_words(known: list[tuple[int, str, list[str]]], similarity: float) -> list[str]:
    """Words of which every matching text holds at least one.

    Enough words are taken from each template that its bigrams without them
    can't reach the similarity; stop words last and long words first, as these are rare.
    """
    chosen: list[str] = []
    for _, _, bigrams in sorted(known, key=lambda template: len(template[2])):
        pairs = [set(bigram.split(" ")) for bigram in bigrams]
        rest = [pair for pair in pairs if not pair & set(chosen)]
        for word in sorted(set().union(*pairs), key=lambda w: (w in STOP_WORDS, -len(w), w)):
            if not rest or 2 * len(rest) / (len(rest) + len(pairs)) < similarity:
                break
            if any(word in pair for pair in rest):
                chosen.append(word)
                rest = [pair for pair in rest if word not in pair]
    return chosen


def _holds_any(text: Column, words: list[str]) -> Column:
    """Whether the lower-cased text, computed once, contains one of the words."""
    return F.exists(F.array(F.lower(text)), lambda low: reduce(or_, (low.contains(w) for w in words), F.lit(False)))


def _passages(documents: DataFrame, known: list[tuple[int, str, list[str]]], spans: list[int],
              similarity: float) -> DataFrame:
    """Passages of (doc, key, body) that reach the similarity with a template, overlapping ones included."""
    spark, least = documents.sparkSession, similarity / (2 - similarity)
    table = spark.createDataFrame([(b, i, n, len(bigrams), span) for (i, n, bigrams), span in zip(known, spans)
                                   for b in bigrams], "bigram string, place int, licence string, size int, span int")
    words = F.flatten(F.transform(F.split("body", "\n", -1), lambda x, i: F.transform(
        F.filter(_words(x), lambda w: w != ""), lambda w: F.struct((i + 1).alias("line"), w.alias("word")))))
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.struct(
        a["line"].alias("line"), F.concat_ws(" ", a["word"], b["word"]).alias("bigram")))
    hits = (documents.withColumn("words", words).select("doc", "key", F.posexplode(pairs).alias("at", "pair"))
            .select("doc", "key", "at", "pair.line", "pair.bigram").join(F.broadcast(table), "bigram")
            .groupBy("doc", "key", "place", "licence", "size", "span")
            .agg(F.sort_array(F.collect_set(F.struct("at", "line", "bigram"))).alias("hits"))
            .where(F.size(F.array_distinct("hits.bigram")) >= F.col("size") * least))
    runs = hits.withColumn("run", F.explode(F.transform("hits", lambda h: F.filter(
        "hits", lambda x: (x["at"] >= h["at"]) & (x["at"] < h["at"] + F.col("span"))))))
    first, last = F.col("run")[0], F.element_at("run", -1)
    shared = F.size(F.array_distinct("run.bigram"))
    pairs_held = shared + F.col("span") - F.size("run")
    return (runs.select("doc", "key", first["line"].alias("line"), "licence",
                        (2 * shared / (pairs_held + F.col("size"))).alias("score"), (-F.col("place")).alias("place"),
                        first["at"].alias("start"), last["at"].alias("end"), last["line"].alias("last_line"))
            .where(F.col("score") >= similarity))


def _without_overlaps(notices: DataFrame) -> DataFrame:
    """Lines found by themselves (no ``start``) and passages, without those that a better one overlaps."""
    one = F.struct("score", "place", "start", "end", "line", "last_line", "licence")
    rows = notices.groupBy("doc", "key").agg(F.collect_set(F.when(F.col("start").isNull(), one)).alias("lines"),
                                             F.collect_list(F.when(F.col("start").isNotNull(), one)).alias("passages"))

    def overlap(x: Column, p: Column) -> Column:
        return (x["line"] == 0) | x["line"].between(p["line"], p["last_line"])

    free = F.filter("passages", lambda p: ~F.exists("lines", lambda x: overlap(x, p) & (x["score"] >= p["score"])))
    best = F.aggregate(F.sort_array(free, asc=False), F.slice("passages", 1, 0), lambda kept, p: F.when(
        F.exists(kept, lambda k: (k["start"] <= p["end"]) & (p["start"] <= k["end"])), kept).otherwise(
        F.concat(kept, F.array(p))))
    rows = rows.withColumn("best", best)
    lines = F.filter("lines", lambda x: ~F.exists("best", lambda p: overlap(x, p)))
    return rows.select("doc", F.inline(F.concat(lines, "best")))


def find_licences(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  templates: list[tuple[str, str]] | None = None, similarity: float = SIMILARITY) -> DataFrame:
    """One row per notice: document, (first) line, licence and score; line 0 is a whole text of several lines."""
    known = _prepared(documents.sparkSession, templates or TEMPLATES)
    least, most = similarity / (2 - similarity), (2 - similarity) / similarity
    lines = F.split(F.col(text), "\n", -1)
    whole = F.when(F.size(lines) > 1, F.array(F.struct(F.lit(0).alias("line"), F.col(text).alias("body"))))
    units = F.concat(F.transform(lines, lambda x, i: F.struct((i + 1).alias("line"), x.alias("body"))),
                     F.coalesce(whole, F.array().cast("array<struct<line:int,body:string>>")))
    # Distinct bigrams can't outnumber the words, so few words rule out every template.
    sizes = [len(bigrams) for _, _, bigrams in known]
    telling = _telling_words(known, similarity)
    likely = documents.where(_holds_any(F.col(text), telling))
    found = (likely.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("key"), F.inline(units)).where(_holds_any(F.col("body"), telling))
             .withColumn("words", _words(F.col("body"))).where(F.size("words") > min(sizes) * least)
             .withColumn("bigrams", _bigrams(F.col("words")))
             .where(F.size("bigrams").between(min(sizes) * least, max(sizes) * most)))

    def score(place: int, licence: str, bigrams: list[str]) -> Column:
        template, size = F.array(*map(F.lit, bigrams)), len(bigrams)
        dice = 2 * F.size(F.array_intersect("bigrams", template)) / (F.size("bigrams") + size)
        fits = F.size("bigrams").between(size * least, size * most)
        return F.when(fits, F.struct(dice.alias("score"), F.lit(-place).alias("place"), F.lit(licence).alias("licence")))

    best = F.array_max(F.array(*(score(*t) for t in known)))
    lines_found = (found.withColumn("best", best).where(F.col("best.score") >= similarity)
                   .select("doc", "key", "line", "best.licence", "best.score", "best.place"))
    spans = [len(re.findall(r"[^\W_]+", wording)) - 1 for _, wording in templates or TEMPLATES]
    bodies = likely.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("key"), F.col(text).alias("body"))
    notices = lines_found.unionByName(_passages(bodies, known, spans, similarity), allowMissingColumns=True)
    return _without_overlaps(notices).select(F.col("doc").alias(doc_id), "line", "licence", "score")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in each document, with the closest notice and its line."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    notices = find_licences(documents).groupBy("doc_id").agg(
        F.count("*").alias("n_notices"), F.array_sort(F.collect_set("licence")).alias("licences"),
        F.max(F.struct("score", (-F.col("line")).alias("line"))).alias("best"))
    return documents.select("doc_id").join(notices, "doc_id", "left").select(
        "doc_id", F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
        F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
        F.col("best.score").alias("score"), (-F.col("best.line")).alias("line"))
