"""Find licence notices and phrases in files through a positional index of their rare words.

The index holds, for every notice, its words of highest inverse document frequency
over all notices, with their places. A rare word in a file then tells where each
notice with this word would have to start. There the other rare words are looked
up at their places, and the words of the notice's key phrase have to be complete.
Everything is built from Spark's own functions on arrays: one pass over the
files, without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RARE_WORDS = 6


@dataclass(frozen=True)
class Notice:
    """A licence's wording; ``key_phrase`` is the part of it that must be there word for word."""

    label: str
    wording: str
    key_phrase: str

    def words(self) -> list[str]:
        return re.findall(WORD, self.wording.lower())

    def key_words(self) -> list[tuple[str, int]]:
        key, words = re.findall(WORD, self.key_phrase.lower()), self.words()
        start = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        return [(word, start + i) for i, word in enumerate(key)]


# Opening words of widely used licences and the usual one-line references to them.
NOTICES = (
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache License, Version 2.0"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met", "Redistribution and use in source and binary forms"),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", "CC BY-NC"),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0", "CC BY-SA"),
    Notice("gpl-3.0", "licensed under the GNU General Public License, version 3", "General Public License, version 3"),
    Notice("mit", "Released under the MIT License", "MIT License"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files", "Permission is hereby granted, free of charge"),
    Notice("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
           "Mozilla Public License"),
)


def rare_words(notices: list[Notice]) -> list[list[tuple[str, int]]]:
    """For each notice its ``RARE_WORDS`` words of highest inverse document frequency, with their first places."""
    files = Counter(word for notice in notices for word in set(notice.words()))
    out = []
    for notice in notices:
        words = notice.words()
        ranked = sorted(set(words), key=lambda word: (-log(len(notices) / files[word]), words.index(word)))
        out.append([(word, words.index(word)) for word in ranked[:RARE_WORDS]])
    return out


def _places(words: list[tuple[str, int]]) -> Column:
    return F.array(*(F.struct(F.lit(word).alias("word"), F.lit(place).alias("place")) for word, place in words))


def scan_licences(files: DataFrame, phrases: dict[str, str], notices: tuple[Notice, ...] = NOTICES, least_share: float = 0.5,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per file: its words, every place of ``phrases`` (phrase: label), and the labels found.

    Returns ``(doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score, places)``. ``n_base`` counts the places where all words of a
    phrase stand in a row, ``first_word`` and ``last_word`` are the first and last of these.
    ``labels`` adds the notices of which at least ``least_share`` of the rare
    words and the whole key phrase are there. ``score`` is the highest share of
    rare words of any label found, else 0. ``places`` lists what was found where.
    Null texts are empty.
    """
    everything = [Notice(label, phrase, phrase) for phrase, label in phrases.items()] + list(notices)
    rare = rare_words(everything)
    index = F.array(*(F.struct(F.lit(notice.label).alias("label"), F.lit(i < len(phrases)).alias("base"),
                               _places(own).alias("rare"), _places(notice.key_words()).alias("key"))
                      for i, (notice, own) in enumerate(zip(everything, rare, strict=True))))
    postings: dict[str, list[Column]] = {}
    for i, own in enumerate(rare):
        for word, place in own:
            postings.setdefault(word, []).append(F.struct(F.lit(i).cast("long").alias("notice"), F.lit(place).alias("place")))
    by_word = F.create_map(*(part for word, own in postings.items() for part in (F.lit(word), F.array(*own))))

    lower = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = files.select(F.col(doc_id).alias("doc_id"), F.regexp_extract_all(lower, F.lit(f"({WORD})"), F.lit(1)).alias("words"))

    def word_at(place: Column) -> Column:
        return F.get("words", place.cast("int"))

    known = F.array(*map(F.lit, postings))
    hits = F.filter(F.transform("words", lambda word, i: F.when(F.array_contains(known, word), i)), lambda i: i.isNotNull())
    # A possible start is one number, notice and word together, so that repeats are dropped by hashing.
    starts = F.array_distinct(F.flatten(F.transform("hits", lambda i: F.transform(
        F.filter(F.element_at(by_word, word_at(i)), lambda p: p["place"] <= i),
        lambda p: F.shiftleft(p["notice"], 40) + i - p["place"]))))

    def there(start: Column, places: Column) -> Column:
        return F.size(F.filter(places, lambda p: word_at(start + p["place"]) == p["word"])) / F.size(places)

    def looked_up(code: Column) -> Column:
        start, notice = code.bitwiseAND((1 << 40) - 1), F.get(index, F.shiftright(code, 40).cast("int"))
        return F.struct(start.alias("word"), notice["label"].alias("label"), notice["base"].alias("base"),
                        there(start, notice["rare"]).alias("share"), (there(start, notice["key"]) == 1).alias("complete"))

    places = F.filter(F.transform("starts", looked_up), lambda p: p["complete"] & (p["share"] >= least_share))
    found = (split.withColumn("hits", hits).withColumn("starts", starts).withColumn("places", places)
             .withColumn("base", F.filter("places", lambda p: p["base"])))

    def labels(column: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(column)["label"])), ",")

    return found.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base")["word"]).alias("first_word"), F.array_max(F.col("base")["word"]).alias("last_word"),
        labels("base").alias("base_labels"), labels("places").alias("labels"),
        F.coalesce(F.array_max(F.col("places")["share"]), F.lit(0.0)).alias("score"), "places")
