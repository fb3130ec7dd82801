"""Recognise licences in texts with a positional index of rare words.

A licence notice is found by the rarest of its words: each occurrence in a text votes for
the place where the notice would start, and notices whose rare words agree on a place are
verified by a phrase that they must contain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

# Phrases that name a licence wherever their words stand together.
NAMED = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

Notice = tuple[str, str, str]

# Notices in common use: label, mandatory phrase and the words of the notice.
NOTICES = (
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction"),
    ("apache-2", "licensed under the apache license",
     "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
     "with the license"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted provided that "
     "the following conditions are met"),
    ("gpl-3", "gnu general public license version 3", "licensed under the gnu general public license version 3"),
    ("gpl", "gnu general public license",
     "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
     "the free software foundation"),
    ("lgpl", "gnu lesser general public license",
     "you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("mpl-2", "mozilla public license",
     "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("unlicense", "released into the public domain",
     "this is free and unencumbered software released into the public domain"),
)

WORD = r"0-9A-Za-z\x{80}-\x{10FFFF}"
SEPARATORS = f"[^{WORD}]+"


def phrase_pattern(phrase: str) -> str:
    """A pattern for the words of a phrase standing together as whole words, A-Z in either case."""
    letters = [f"[{c.upper()}{c}]" if c.isalpha() else c for c in phrase]
    return rf"(?<![{WORD}])" + "".join(SEPARATORS if c == " " else c for c in letters) + rf"(?![{WORD}])"


def text_words(text: Column) -> Column:
    """The words of a text: runs of ASCII letters and digits and non-ASCII characters."""
    return F.filter(F.split(text, SEPARATORS), lambda word: word != "")


def n_words(text: Column) -> Column:
    """Number of ``text_words``: splits, without an empty part before the first or after the last word."""
    parts = F.split(text, SEPARATORS)
    return (F.size(parts) - (F.element_at(parts, 1) == "").cast("int")
            - ((F.size(parts) > 1) & (F.element_at(parts, -1) == "")).cast("int")).cast("long")


def phrase_places(text: Column, phrase: str) -> Column:
    """Word positions, counted from 0, where a phrase starts."""
    pattern = phrase_pattern(phrase)
    size = len(phrase.split())

    def step(held: Column, gap: Column) -> Column:
        start = held["at"] + n_words(gap)
        return F.struct((start + size).alias("at"), F.array_append(held["places"], start).alias("places"))

    gaps = F.split(text, pattern, -1)
    before = F.slice(gaps, 1, F.size(gaps) - 1)
    empty = F.array().cast("array<bigint>")
    found = F.aggregate(before, F.struct(F.lit(0).cast("long").alias("at"), empty.alias("places")), step,
                        lambda held: held["places"])
    return F.when(text.rlike(pattern), found).otherwise(empty)


def document_frequencies(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> dict[str, int]:
    """In how many texts each word of the notices occurs, over the whole corpus."""
    vocabulary = sorted({word for _, _, notice in notices for word in notice.split()})
    found = F.array_distinct(F.transform(
        F.filter(F.split("text", SEPARATORS), lambda word: F.lower(word).isin(vocabulary)), F.lower))
    rows = docs.select(F.explode(found).alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()
    return {row.word: row.n for row in rows}


def notice_postings(frequencies: dict[str, int], rare: int = 5,
                    notices: Sequence[Notice] = NOTICES) -> list[tuple[str, int, int, int]]:
    """(word, notice, position, number of words indexed) for the ``rare`` words with the highest
    inverse document frequency of each notice; ties go to the longer, then the first word."""
    postings = []
    for number, (_, _, notice) in enumerate(notices):
        words = notice.split()
        chosen = sorted(set(words), key=lambda word: (frequencies.get(word, 0), -len(word), word))[:rare]
        postings += [(word, number, words.index(word), len(chosen)) for word in chosen]
    return postings


def licence_matches(words: Column, postings: list[tuple[str, int, int, int]], share: float) -> Column:
    """The notices whose rare words agree on a start, as structs (notice, score).

    Votes are sorted, so those for the same notice and start are neighbours and are counted in
    one pass. The score is the share of the indexed words that agree.
    """
    by_word = {}
    for word, notice, position, size in postings:
        by_word.setdefault(word, []).append(F.struct(F.lit(notice).alias("notice"), F.lit(position).alias("position"),
                                                     F.lit(size).alias("size")))
    index = F.create_map(*[part for word, entries in by_word.items() for part in (F.lit(word), F.array(*entries))])
    rare = F.filter(F.transform(words, lambda word, at: F.struct(F.lower(word).alias("word"), at.alias("at"))),
                    lambda found: found["word"].isin(list(by_word)))
    votes = F.array_sort(F.flatten(F.transform(rare, lambda found: F.transform(
        F.element_at(index, found["word"]), lambda entry: F.struct(
            entry["notice"].alias("notice"), (found["at"] - entry["position"]).alias("start"),
            entry["size"].alias("size"))))))
    start = F.struct(F.lit(-1).alias("notice"), F.lit(0).alias("start"), F.lit(0).alias("n"),
                     F.array().cast("array<struct<notice:int,score:double>>").alias("found"))

    def count(held: Column, vote: Column) -> Column:
        same = (held["notice"] == vote["notice"]) & (held["start"] == vote["start"])
        n = F.when(same, held["n"] + 1).otherwise(1)
        score = n / vote["size"]
        hit = F.struct(vote["notice"].alias("notice"), score.alias("score"))
        return F.struct(vote["notice"].alias("notice"), vote["start"].alias("start"), n.alias("n"),
                        F.when(score >= share, F.array_append(held["found"], hit)).otherwise(held["found"]).alias("found"))

    return F.aggregate(votes, start, count, lambda held: held["found"])


def licensed(docs: DataFrame, share: float = 0.6, rare: int = 5, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Licences of every row of ``docs`` (doc_id, text).

    ``notices`` are the templates to look for, at least one: label, mandatory phrase and the words
    of the notice, in lower case and separated by single spaces.

    Returns doc_id, n_words, places (word positions of the phrases in ``NAMED``), named (their
    labels), labels (with those of verified notices; both sorted, distinct) and score: 1 if a
    licence is named, else the share of a verified notice's rare words found in place, else 0.
    NULL and empty texts have no words and no labels.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    postings = notice_postings(document_frequencies(docs, notices), rare, notices)
    verified = [F.col("text").rlike(phrase_pattern(phrase)) for _, phrase, _ in notices]
    # Only texts with a mandatory phrase can be verified, so only they are looked up.
    anchors = sorted({phrase for _, phrase, _ in notices} | set(NAMED), key=lambda phrase: (len(phrase), phrase))
    possible = F.col("text").rlike("|".join(phrase_pattern(phrase) for phrase in anchors))
    found = (docs.select("doc_id", text.alias("text"))
             .select("doc_id", "text", n_words(F.col("text")).alias("n_words"), possible.alias("possible")))
    by_phrase = [phrase_places(F.col("text"), phrase) for phrase in NAMED]
    named = F.array_compact(F.array(*[F.when(F.size(places) > 0, label) for places, label in
                                      zip(by_phrase, NAMED.values())]))
    hits = F.filter(licence_matches(text_words(F.col("text")), postings, share),
                    lambda hit: F.element_at(F.array(*verified), hit["notice"] + 1))
    nothing = F.array().cast("array<string>")
    labels = F.array(*[F.lit(label) for label, _, _ in notices])
    return (found
            .withColumn("places", F.when(F.col("possible"), F.array_sort(F.concat(*by_phrase)))
                        .otherwise(F.array().cast("array<bigint>")))
            .withColumn("named", F.when(F.col("possible"), F.array_sort(F.array_distinct(named))).otherwise(nothing))
            .withColumn("hits", F.when(F.col("possible"), hits))
            .select("doc_id", "n_words", "places", "named",
                    F.array_sort(F.array_union("named", F.coalesce(F.transform(
                        "hits", lambda hit: F.element_at(labels, hit["notice"] + 1)), nothing))).alias("labels"),
                    F.when(F.size("named") > 0, 1.0).otherwise(F.coalesce(
                        F.array_max(F.transform("hits", lambda hit: hit["score"])), F.lit(0.0))).alias("score")))
