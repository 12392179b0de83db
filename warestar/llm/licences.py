"""Licence notices in texts, compared to templates by the Dice coefficient over word bigrams.

Texts are normalised and cut into lines and sentences. A part can only reach the least
similarity with a template if its number of words lies within bounds of the template's, and if
it holds at least one of a few of the template's bigrams (so many that not all can be missing).
Both tests drop almost all parts before any coefficient is computed. Everything is a built-in
column expression; no part is compared with another part.

Whole licence texts and file headers run over many lines. They are compared with runs of words
that begin at a line or sentence and are about as long as the template. Only texts with enough
of a template's long words can hold a similar run, so the others are passed over first.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import cache
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.sources.tables import read_table

LEAST_DICE = 0.75
#: Lengths of the runs compared with a longer template, as shares of its own length.
RUN_LENGTHS = (0.8, 1.0, 1.25)
#: Runs begin at lines and sentences at least this share of the template's length apart.
START_SHARE = 1 / 64

#: Usual notices by SPDX licence id.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "This work is licensed under the Apache License, Version 2.0",
        "Released under the Apache License 2.0",
    ],
    "MIT": [
        "MIT License",
        "The MIT License",
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "GPL-3.0": [
        "Licensed under the GNU General Public License, version 3",
        "This work is licensed under the GNU General Public License, version 3",
        "Released under the GNU GPL version 3",
    ],
    "GPL-2.0": [
        "Licensed under the GNU General Public License, version 2",
        "This work is licensed under the GNU General Public License, version 2",
    ],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License, version 2.0"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "Proprietary": ["All rights reserved", "Copyright all rights reserved"],
}


def words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _bigrams(text: str) -> list[str]:
    own = words(text)
    return sorted({f"{a} {b}" for a, b in zip(own, own[1:])})


def _needed(bigrams: list[str], least: float) -> list[str]:
    """So many of a template's bigrams that a similar part holds at least one of them.

    A part that shares s of n bigrams has at least s itself, so 2s / (n + s) bounds the
    coefficient and at most n minus the smallest sufficient s can be missing.
    """
    n = len(bigrams)
    shared = math.ceil(least * n / (2 - least) - 1e-9)
    # The longest are the rarest in ordinary text; any choice would do.
    return sorted(bigrams, key=lambda b: (-len(b), b))[: n - shared + 1]


def _marked(text: Column) -> Column:
    """The text in lower case, with single spaces between words and a mark between lines and sentences."""
    cut = F.regexp_replace(F.lower(text), r"[.!?;]*[\r\n]+|[.!?;]+\s+", "\u0001")
    return F.regexp_replace(cut, "[^\\p{L}\\p{N}\u0001]+", " ")


@cache
def licence_texts() -> tuple[tuple[str, str], ...]:
    """``(SPDX licence id, text)`` of the whole licences and file headers that come with the library."""
    found = [f for f in files("warestar.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    return tuple(sorted((f.name.removesuffix(".txt").removesuffix(".header"), f.read_text("utf-8")) for f in found))


def _long_words(bigrams: list[str], least: float) -> tuple[list[str], int]:
    """A template's long words, and how many of them every similar run holds.

    A similar run shares a least number of bigrams. Those without a long word can't make it up,
    and each long word adds at most the bigrams it is in. Where words of seven letters are too
    few to tell, shorter ones count as long.
    """
    for letters in range(7, 0, -1):
        touched = Counter(w for b in bigrams for w in set(b.split()) if len(w) >= letters)
        missing = math.ceil(len(bigrams) * least / (2 - least) - 1e-9) - sum(all(len(w) < letters for w in b.split()) for b in bigrams)
        most, count = sorted(touched.values(), reverse=True), 0
        while missing > 0:
            missing, count = missing - most[count], count + 1
        if count >= 5:
            break
    return sorted(touched), count


def _pairs_of(words: Column) -> Column:
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.concat_ws(" ", a, b))


def find_licence_texts(docs: DataFrame, texts: tuple[tuple[str, str], ...] | None = None, least: float = LEAST_DICE) -> DataFrame:
    """Like :func:`find_licences` for licence texts and headers of many lines.

    ``part`` is where the run begins and ``notice`` the run's words. Of overlapping runs the one
    that shares most with its template is reported.
    """
    spark, known = docs.sparkSession, []
    for name, text in licence_texts() if texts is None else texts:
        bigrams = _bigrams(text)
        long_words, count = _long_words(bigrams, least)
        known.append({"licence": name, "length": len(words(text)), "bigrams": bigrams, "long_words": long_words, "least_words": count})
    schema = "templates array<struct<licence string, length int, bigrams array<string>, long_words array<string>, least_words int>>"
    templates = spark.createDataFrame(pa.table({"templates": [known]}), schema)
    every = F.split(F.lit(" ".join(sorted({w for t in known for w in t["long_words"]}))), " ")

    # Exploding one element keeps what it holds from being computed again in each later use.
    once = lambda column, name: F.explode(F.array(column)).alias(name)
    marked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), once(_marked(F.col("text").cast("string")), "marked"))
    long_words = F.array_intersect(F.split("marked", "[ \u0001]+"), every)
    likely = marked.select("doc_id", "marked", once(long_words, "long_words")).where(F.size("long_words") >= min(t["least_words"] for t in known))
    near = F.filter("templates", lambda t: F.size(F.array_intersect("long_words", t["long_words"])) >= t["least_words"])
    likely = likely.join(F.broadcast(templates)).select("doc_id", "marked", once(near, "near")).where(F.size("near") > 0)

    tokens = F.filter(F.split(F.regexp_replace("marked", "\u0001", " \u0001 "), " +"), lambda w: w != "")
    likely = likely.select("doc_id", "near", once(tokens, "tokens"))
    own = F.array_remove("tokens", "\u0001")
    # The n-th mark has n marks up to it, which the words without marks leave out.
    marks = F.filter(F.transform("tokens", lambda w, i: F.when(w == "\u0001", i)), lambda i: i.isNotNull())
    starts = F.concat(F.array(F.struct(F.lit(0).alias("at"), F.lit(0).alias("part"))), F.transform(marks, lambda i, n: F.struct((i - n).alias("at"), (n + 1).alias("part"))))
    likely = likely.select("doc_id", "near", once(F.struct(own.alias("words"), _pairs_of(own).alias("bigrams"), starts.alias("starts")), "text"))
    enough = lambda t: F.size(F.array_intersect("text.bigrams", t["bigrams"])) >= F.size(t["bigrams"]) * (least / (2 - least)) - 1e-9
    likely = likely.select("doc_id", "text", once(F.filter("near", enough), "near")).where(F.size("near") > 0)

    def run(t: Column, start: Column, share: float) -> Column:
        length = F.greatest(F.lit(2), F.round(t["length"] * share).cast("int"))
        part = F.array_distinct(F.slice("text.bigrams", start["at"] + 1, length - 1))
        shared = F.size(F.array_intersect(part, t["bigrams"]))
        dice = 2 * shared / (F.size(part) + F.size(t["bigrams"]))
        return F.struct(shared.alias("shared"), dice.alias("dice"), (-start["at"]).alias("before"), start["part"].alias("part"), t["licence"].alias("licence"), (start["at"] + length).alias("end"))

    def runs(t: Column) -> Column:
        cell = lambda start: F.floor(start["at"] / (t["length"] * START_SHARE))
        apart = F.filter("text.starts", lambda s, i: (i == 0) | (cell(s) != cell(F.get("text.starts", i - 1))))
        return F.flatten(F.transform(apart, lambda s: F.filter(F.array(*(run(t, s, share) for share in RUN_LENGTHS)), lambda r: r["dice"] >= least)))

    found = likely.select("doc_id", "text.words", once(F.flatten(F.transform("near", runs)), "runs"))
    overlap = lambda a, b: (-a["before"] < b["end"]) & (-b["before"] < a["end"])
    best = F.filter(F.array_distinct("runs"), lambda a: ~F.exists("runs", lambda b: overlap(a, b) & (b > a)))
    rows = found.select("doc_id", "words", F.explode(best).alias("run"))
    return rows.select("doc_id", "run.licence", "run.dice", "run.part", F.array_join(F.slice("words", 1 - F.col("run.before"), F.col("run.end") + F.col("run.before")), " ").alias("notice"))


def find_licences(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = LEAST_DICE) -> DataFrame:
    """``(doc_id, licence, dice, part, notice)``: a row for each notice in ``docs(doc_id, text)``.

    ``part`` numbers the text's lines and sentences, ``notice`` is the normalised part and
    ``licence`` its most similar template's (of equal ones the first by name). Null and empty
    texts have no rows, repeated rows have theirs each. Templates of one word match nothing.
    """
    known = sorted((name, b) for name, texts in templates.items() for t in texts if (b := _bigrams(t)))
    if not known:
        return docs.sparkSession.createDataFrame([], "doc_id long, licence string, dice double, part int, notice string")
    low = min(math.ceil(len(b) * least / (2 - least)) for _, b in known)
    # Repeated bigrams count once, so a part can have more words than its bigrams tell.
    needed = "|".join(sorted({re.escape(g).replace("\\ ", " ") for _, b in known for g in _needed(b, least)}))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split(_marked(F.col("text").cast("string")), "\u0001")).alias("part", "notice"))
    likely = rows.where((F.length("notice") > 2 * low) & F.col("notice").rlike(rf"(?<![^ ])(?:{needed})(?![^ ])"))
    word = F.split(F.trim("notice"), " +")
    pairs = likely.withColumn("word", word).withColumn(
        "bigrams", F.array_distinct(F.zip_with(F.expr("slice(word, 1, size(word) - 1)"), F.expr("slice(word, 2, size(word) - 1)"), lambda a, b: F.concat_ws(" ", a, b)))
    )
    size = F.size("bigrams")

    def similar(name: str, own: list[str]) -> Column:
        n = len(own)
        in_bounds = size.between(math.ceil(n * least / (2 - least) - 1e-9), math.floor(n * (2 - least) / least + 1e-9))
        dice = 2 * F.size(F.array_intersect("bigrams", F.array(*map(F.lit, own)))) / (size + n)
        # Greatest takes the most similar and then the first by name.
        return F.when(in_bounds, F.struct(dice.alias("dice"), F.lit(-[k for k, _ in known].index(name)).alias("rank"), F.lit(name).alias("licence")))

    best = pairs.withColumn("best", F.array_max(F.array(*[similar(name, own) for name, own in known])))
    return best.where(F.col("best.dice") >= least).select("doc_id", "best.licence", "best.dice", "part", F.trim("notice").alias("notice"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-line notices, file headers and whole licence texts found in all documents."""
    docs = read_table(spark, data_dir, "documents")
    return find_licences(docs).unionByName(find_licence_texts(docs))
