"""Finds licence notices in texts, exactly or nearly as their templates word them.

A stretch of text matches a template when it holds at least ``threshold`` of the
template's distinct words within little more than the template's length.  This is
an exact set-similarity join: words are ordered by how often the corpus uses
them, and three filters settle what can't match before windows are compared:

* prefix: a match holds one of the template's few rarest words;
* length: the text holds as many different template words as a match needs;
* position: taken as the rarest word of a match, a prefix word leaves only the
  words behind it in that order, and enough of them must stand close by.

Only places of template words are looked at, so that the work follows their number.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Phrases that name a licence wherever their words follow each other.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# Wording of common notices, by label.
TEMPLATES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0.", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "gpl-3": ["This work is licensed under the GNU General Public License, version 3.", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version."],
    "mit": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
# ASCII letters become lower case; every other ASCII character but digits separates words.
FOLD = bytes(c if c >= 0x80 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 0x20 for c in range(256))
RESULTS = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_base", T.LongType()), T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
                        T.StructField("base_labels", T.StringType()), T.StructField("labels", T.StringType()), T.StructField("score", T.DoubleType())])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


def phrase_places(words: list[bytes], phrases: Mapping[str, str]) -> tuple[list[int], set[str]]:
    """Where phrases start, counted in words, and the labels of those found."""
    line, places, labels = b" " + b" ".join(words) + b" ", [], set()
    for phrase, label in phrases.items():
        wanted, at, seen, before = b" " + phrase.encode() + b" ", 0, 0, 0
        while (at := line.find(wanted, at)) >= 0:
            before += line.count(b" ", seen, at)
            places.append(before)
            labels.add(label)
            seen, at = at, at + 1
    return places, labels


def windows(places: list[tuple[int, int]], before: int, after: int) -> Iterator[tuple[int, int, Counter[int]]]:
    """For each (place, rank), which places are less than ``before`` ahead of it or ``after`` behind it, and their ranks.

    The places are a range of the list, and the ranks are those found at least once.
    """
    held, left, right = Counter(), 0, 0
    for at, _ in places:
        while right < len(places) and places[right][0] < at + after:
            held[places[right][1]] += 1
            right += 1
        while places[left][0] <= at - before:
            held[places[left][1]] -= 1
            if not held[places[left][1]]:
                del held[places[left][1]]
            left += 1
        yield left, right, held


class Template:
    """A notice's distinct words by rank, rarest first, how many a match needs, and how many words it may span."""

    def __init__(self, label: str, text: str, frequency: Mapping[bytes, int], threshold: float, slack: float):
        words = words_of(text)
        rarest = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
        self.label, self.ranks = label, {w: i for i, w in enumerate(rarest)}
        self.needed = ceil(threshold * len(rarest) - 1e-9)
        self.span = ceil(slack * len(words))
        self.prefix = frozenset(rarest[: len(rarest) - self.needed + 1])

    def match(self, places: list[tuple[int, bytes]]) -> float:
        """The largest share of the words within ``span`` words, 0 if no match; ``places`` are those of any template's words."""
        own = [(at, self.ranks[w]) for at, w in places if w in self.ranks]
        if len({rank for _, rank in own}) < self.needed:
            return 0.0
        near, done = [], 0
        for (_, rank), (left, right, held) in zip(own, windows(own, self.span, self.span)):
            if rank < len(self.prefix) and len(held) - sum(r in held for r in range(rank)) >= self.needed:
                near += own[max(left, done) : right]
                done = right
        most = max((len(held) for *_, held in windows(near, self.span, 1)), default=0)
        return most / len(self.ranks) if most >= self.needed else 0.0


def word_frequencies(docs: DataFrame, text_col: str, wanted: frozenset[bytes]) -> dict[bytes, int]:
    """How many texts use each of the wanted words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(wanted.intersection(words_of(text.as_py())))
        yield pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    counted = docs.select(text_col).mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counted.collect()}  # at most one row per template word


def scan_licenses(docs: DataFrame, text_col: str = "text", templates: Mapping[str, list[str]] = TEMPLATES, phrases: Mapping[str, str] = PHRASES,
                  threshold: float = 0.9, slack: float = 1.25) -> DataFrame:
    """Add to each document the licences that its whole text names.

    ``n_base`` counts the places of ``phrases``, ``first_word`` and ``last_word``
    are the first and last of them (words from 0; null if none).  ``labels`` adds
    the labels of the templates matched.  ``score`` is 1 where a phrase stands, else
    the largest share of its words that a matched template has there.  Both label
    columns are sorted and comma-joined.  Null and empty texts have no
    words, no labels and score 0; columns with the names of results are replaced.
    """
    wanted = frozenset(w for texts in templates.values() for text in texts for w in words_of(text))
    frequency = word_frequencies(docs, text_col, wanted)
    rules = [Template(label, text, frequency, threshold, slack) for label, texts in templates.items() for text in texts]
    prefixes = frozenset().union(*(r.prefix for r in rules))
    docs = docs.drop(*[c for c in RESULTS.names if c != text_col])
    schema = T.StructType([*docs.schema.fields, *RESULTS.fields])
    arrow = to_arrow_schema(schema)

    def scan(text: str | None) -> tuple:
        words = words_of(text)
        places, base = phrase_places(words, phrases)
        labels, score = set(base), float(bool(base))
        if found := prefixes.intersection(words):
            marked = [(at, w) for at, w in enumerate(words) if w in wanted]
            for rule in rules:
                if not found.isdisjoint(rule.prefix):
                    if share := rule.match(marked):
                        labels.add(rule.label)
                        score = max(score, share)
        return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), score

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = zip(*[scan(text.as_py()) for text in batch.column(text_col)])
                yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(c, f.type) for c, f in zip(found, list(arrow)[len(batch.columns) :])]], schema=arrow)

    return docs.mapInArrow(run, schema)
