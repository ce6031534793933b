"""License statements in documents, found by diagonal voting.

All rolling two-word grams of the documents are joined to the places of the same
grams in short license templates. Where a document quotes a template, its grams
hit template places at a constant offset, a diagonal. The places hit are kept by
diagonal, diagonals that lie next to each other are merged (a word was added or
left out between them), and the merged span must cover the template but for a
word or so. The words that tell a license from its relatives, such as the version
number, must be there. Built-in expressions only.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a license; every place where one stands is reported.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The usual notices and opening terms of common licenses.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "gpl-3.0": "licensed under the GNU General Public License, version 3",
    "gpl-2.0": "licensed under the GNU General Public License, version 2",
    "mit-terms": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "bsd-terms": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-4.0": "licensed under a Creative Commons Attribution 4.0 International License",
    "cc0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
    "to this work",
    "epl-2.0": "made available under the terms of the Eclipse Public License 2.0",
    "bsl-1.0": "Distributed under the Boost Software License, Version 1.0",
    "isc-terms": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "zlib-terms": "Permission is granted to anyone to use this software for any purpose, including commercial "
    "applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "unlicense": "This is free and unencumbered software released into the public domain",
}

# What makes a notice this license: one pair of words of each list must stand in it.
# "version * 3" is a 3 two words after "version", with no number between them.
NAMED_BY = {
    "apache-2.0": [["the apache", "apache license"], ["version 2", "2 0"]],
    "gpl-3.0": [["version 3", "version * 3", "license 3", "license * 3"]],
    "gpl-2.0": [["version 2", "version * 2", "license 2", "license * 2"]],
    "mpl-2.0": [["the mozilla", "mozilla public"], ["v 2", "2 0"]],
    "cc-by-4.0": [["attribution 4", "4 0"]],
    "epl-2.0": [["the eclipse", "eclipse public"], ["license 2", "2 0"]],
    "bsl-1.0": [["the boost", "boost software"], ["version 1", "1 0"]],
}

# Pairs of words that turn a notice into that of another license.
OTHER_GNU = ["gnu lesser", "gnu library", "gnu affero"]
OTHERS = {
    "gpl-3.0": OTHER_GNU,
    "gpl-2.0": OTHER_GNU,
    "cc-by-4.0": [f"attribution {w}" for w in "noncommercial non sharealike share noderivatives noderivs no".split()],
}

MAX_GAP = 3  # words that may be added or left out between merged diagonals
MIN_COVER = 0.9  # share of a notice's grams that must be found, if that allows more than ONE_WORD
ONE_WORD = 2  # grams that a changed or missing word breaks; an added one breaks one
NAMES_FROM = 48  # bits below stand for the places of a template, bits from here on for what names it
OTHER = 8  # bit, counted from NAMES_FROM, of another license


def words_of(text: Column) -> Column:
    """The lower-case words of a text; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def rolling_grams(words: Column) -> Column:
    """One hash for every two consecutive words, in order."""
    rest = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), rest), F.slice(words, F.lit(2), rest), lambda a, b: F.xxhash64(a, b))


def numbers_after_a_word(words: Column) -> Column:
    """For every word, one hash with the version number two words later; null where there is none."""
    rest = F.greatest(F.size(words) - 2, F.lit(0))

    def pair(number: Column, i: Column) -> Column:
        apart = number.isin("2", "3") & ~F.get(words, i + 1).rlike("^[0-9]+$")
        return F.when(apart, F.xxhash64(F.get(words, i), F.lit("*"), number))

    return F.transform(F.slice(words, F.lit(3), rest), pair)


def template_grams(spark: SparkSession) -> DataFrame:
    """``gram, label, phrase, grams, names, place, bits`` for each gram of each template (a few hundred rows at most).

    ``names`` has a bit for each list of ``NAMED_BY``.
    """
    rows = []
    templates = [(text, label, True) for text, label in PHRASES.items()]
    templates += [(text, label, False) for label, text in NOTICES.items()]
    for text, label, phrase in templates:
        words = [w for w in re.split(BETWEEN_WORDS, text.lower()) if w]
        named_by = [] if phrase else NAMED_BY.get(label, [])
        bits = [(pair, place, place) for place, pair in enumerate(zip(words, words[1:]))]
        telling = [(pair, i) for i, pairs in enumerate(named_by) for pair in pairs]
        telling += [(pair, OTHER) for pair in ([] if phrase else OTHERS.get(label, []))]
        for pair, i in telling:
            first, *others = pair.split()
            place = words.index(first)
            bits.append(((first, *others), place, NAMES_FROM + i))
        names = (1 << len(named_by)) - 1
        seen: dict[tuple, int] = {}
        for pair, place, bit in bits:
            seen[pair, place] = seen.get((pair, place), 0) | 1 << bit
        for (pair, place), mask in seen.items():
            values = (label, phrase, len(words) - 1, names, place)
            rows.append(F.struct(F.xxhash64(*map(F.lit, pair)), *map(F.lit, values), F.lit(mask).cast("long")))
    columns = ("gram", "label", "phrase", "grams", "names", "place", "bits")
    return spark.range(1).select(F.inline(F.array(*rows)).alias(*columns))


def diagonal_votes(docs: DataFrame) -> DataFrame:
    """The template places hit, as ``bits``, by ``row, doc_id, n_words, label, phrase, grams, names, diagonal``.

    Each row of ``docs`` also gets one line without a label, so that documents
    without any hit remain and the text is read once.
    """
    words = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_of(F.col("text")).alias("words"))
    everywhere = F.lit(0).cast("long")  # stands for the document itself
    every = F.concat(rolling_grams(F.col("words")), numbers_after_a_word(F.col("words")), F.array(everywhere))
    grams = words.select("row", "doc_id", F.size("words").alias("n_words"), every.alias("grams"))
    grams = grams.select("row", "doc_id", "n_words", F.posexplode("grams").alias("at", "gram"))
    templates = template_grams(docs.sparkSession)
    itself = docs.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("label"), F.lit(False).alias("phrase"), F.lit(0).alias("grams"),
        F.lit(0).alias("names"), F.lit(0).alias("place"), everywhere.alias("bits"), everywhere.alias("gram"),
    )
    hits = grams.join(F.broadcast(templates.unionByName(itself)), "gram")
    pairs = F.greatest(F.col("n_words") - 1, F.lit(0))  # the hashes of numbers follow those of all pairs
    at = F.when(F.col("at") < pairs, F.col("at")).otherwise(F.col("at") - pairs)
    diagonal = (at - F.col("place")).alias("diagonal")
    by = ("row", "doc_id", "n_words", "label", "phrase", "grams", "names", diagonal)
    return hits.groupBy(*by).agg(F.bit_or("bits").alias("bits"))


def license_spans(votes: DataFrame) -> DataFrame:
    """Add ``start`` and ``cover`` of verified spans: phrases word for word, notices by merged diagonals."""
    same = Window.partitionBy("row", "label", "phrase").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(same) > MAX_GAP, F.lit(True)) | F.col("phrase")
    spans = votes.withColumn("span", F.sum(apart.cast("int")).over(same))
    spans = spans.groupBy("row", "doc_id", "n_words", "label", "phrase", "grams", "names", "span").agg(
        F.bit_or("bits").alias("bits"), F.min("diagonal").cast("long").alias("start")
    )
    places = F.bit_count(F.col("bits").bitwiseAND(F.lit((1 << NAMES_FROM) - 1)))
    broken = F.when(F.col("phrase"), F.lit(0.0)).otherwise(
        F.greatest(F.lit(float(ONE_WORD)), F.col("grams") * (1 - MIN_COVER))
    )
    named = F.shiftright("bits", NAMES_FROM) == F.col("names")
    whole = (F.col("grams") - places <= broken) & named
    return spans.withColumn("cover", F.try_divide(places, "grams")).where(F.col("label").isNull() | whole)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` for every document.

    ``n_base`` counts all places of the ``PHRASES``; ``first_word`` and
    ``last_word`` are the smallest and largest start among them, null without
    any. ``labels`` adds the notices found. ``score`` is 1 for a named license,
    else the best share of a notice, 0 without one. A null text has no words.
    """
    found = license_spans(diagonal_votes(docs))
    base = F.col("phrase") & F.col("label").isNotNull()

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    return (
        found.groupBy("row", "doc_id", F.col("n_words").cast("long").alias("n_words"))
        .agg(
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("start"))).alias("first_word"),
            F.max(F.when(base, F.col("start"))).alias("last_word"),
            joined(F.when(base, F.col("label"))).alias("base_labels"),
            joined(F.col("label")).alias("labels"),
            F.coalesce(F.max(F.when(F.col("label").isNotNull(), F.col("cover"))), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )
