"""Licence scans with a positional index of rare words.

The index holds, for every licence phrase and notice, its words and their places. A text is looked up by
its rarest licence words: each occurrence, less the word's place in a notice, says where that notice
would begin, and where several rare words agree a notice is likely. It counts once its mandatory key
phrases stand there too. Phrases are found in the same way by their rarest word alone, and exactly.

How rare a word is comes from all texts. Words are runs of letters, digits and non-ASCII characters, with
A-Z in lower case.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from scorelens.llm import text_arrays as ta

# Short statements that name a licence.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "all rights reserved": "proprietary",
}


class Notice(NamedTuple):
    """A licence's usual notice and the phrases that must stand in it."""

    label: str
    text: str
    keys: tuple[str, ...]


NOTICES = [
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ("permission is hereby granted free of charge", "deal in the software without restriction"),
    ),
    Notice(
        "apache",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
        ("apache license", "except in compliance with the license"),
    ),
    Notice(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version",
        ("general public license", "published by the free software foundation"),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer",
        ("redistribution and use in source and binary forms", "conditions are met"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("distribute this software for any purpose", "appear in all copies"),
    ),
    Notice(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
        ("subject to the terms of the mozilla public license",),
    ),
]

# Of each notice, a text's words looked up: the rarest.
RARE_WORDS = 12
# Of these, how many must agree on where the notice begins.
AGREEING = 3
# Words that may be added or missing before a key phrase.
SLACK = 20
# Score of a text that only names a licence; notices score from here to 1 by the share of their words present.
MENTION_SCORE = 0.5

FOUND = "array<struct<label: string, phrase: string, start: bigint, score: double>>"


def _split(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


class _Template(NamedTuple):
    """A notice in word numbers: its words in order, and how often it has each word of the index."""

    label: str
    words: np.ndarray
    counts: np.ndarray
    keys: tuple[str, ...]


class LicenseIndex:
    """Words of all phrases and notices by number, and the places each has in them."""

    def __init__(self, phrases: dict[str, str] = PHRASES, notices: list[Notice] = NOTICES):
        self.labels = dict(phrases)
        everything = [*phrases, *(n.text for n in notices), *(key for n in notices for key in n.keys)]
        terms = sorted({word for text in everything for word in _split(text)})
        data = np.frombuffer("".join(terms).encode(), np.uint8)
        ends = np.cumsum([len(t) for t in terms])
        hashes = ta.span_hashes(data, ends - [len(t) for t in terms], ends)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.lengths = np.array([len(terms[i]) for i in order])
        number = {terms[i]: place for place, i in enumerate(order)}
        self.size = len(terms)
        self.rarity = np.zeros(self.size)

        def numbers(text: str) -> np.ndarray:
            return np.array([number[word] for word in _split(text)])

        self.phrases = {text: numbers(text) for text in {*phrases, *(key for n in notices for key in n.keys)}}
        self.templates = [
            _Template(n.label, numbers(n.text), np.bincount(numbers(n.text), minlength=self.size), n.keys) for n in notices
        ]

    def number_words(self, found: ta.Spans) -> np.ndarray:
        """The number of each word in the index, or ``size`` for words of no licence."""
        place = np.minimum(np.searchsorted(self.hashes, found.hashes), self.size - 1)
        same = (self.hashes[place] == found.hashes) & (self.lengths[place] == found.ends - found.starts)
        return np.where(same, place, self.size)

    def phrase_starts(self, words: np.ndarray, row: np.ndarray, phrase: np.ndarray) -> np.ndarray:
        """Where the phrase stands: looked up by its rarest word, then compared word by word."""
        rarest = int(np.argmax(self.rarity[phrase]))
        starts = np.flatnonzero(words == phrase[rarest]) - rarest
        starts = starts[(starts >= 0) & (starts + len(phrase) <= len(words))]
        starts = starts[row[starts] == row[starts + len(phrase) - 1]]
        for step, word in enumerate(phrase):
            starts = starts[words[starts + step] == word]
        return starts

    def notice_starts(self, words: np.ndarray, row: np.ndarray, template: _Template) -> list[tuple[int, int]]:
        """Row and supposed first word of each place where the notice's rare words agree."""
        terms = np.unique(template.words)
        terms = terms[np.argsort(-self.rarity[terms], kind="stable")]
        rank = np.full(self.size + 1, len(terms))
        rank[terms] = np.arange(len(terms))
        at = np.flatnonzero(rank[words] < len(terms))
        if not len(at):
            return []
        held = row[at] * len(terms) + rank[words[at]]
        distinct = np.unique(held)
        owner = distinct // len(terms)
        rarest = distinct[np.arange(len(distinct)) - np.searchsorted(owner, owner) < RARE_WORDS]
        at = at[np.isin(held, rarest)]
        begins = [at[words[at] == word] - place for place, word in enumerate(template.words)]
        rows = [row[at[words[at] == word]] for word in template.words]
        length = len(template.words)
        span = len(words) + length
        keys, votes = np.unique(np.concatenate(rows) * span + np.concatenate(begins) + length, return_counts=True)
        return [(int(key // span), int(key % span) - length) for key in keys[votes >= AGREEING]]


def word_rarity(docs: DataFrame, index: LicenseIndex) -> np.ndarray:
    """Inverse document frequency, over all texts, of every word in the index."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(index.size + 1, np.int64)
        for batch in ta.portions(batches, 0):
            for block in ta.blocks(batch.column(0)):
                found = ta.words(block, ta.PUNCTUATION, lower=True)
                words = index.number_words(found)
                seen = np.unique(found.row[words < index.size] * index.size + words[words < index.size])
                held[:-1] += np.bincount(seen % index.size, minlength=index.size)
                held[-1] += block.rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(held))), pa.array(held)], names=["word", "texts"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "word long, texts long")
    texts = np.zeros(index.size + 1)
    for row in counts.groupBy("word").agg(F.sum("texts").alias("texts")).collect():  # a row for each word of the index
        texts[row["word"]] = row["texts"]
    return np.log((1 + texts[-1]) / (1 + texts[:-1]))


def _scan_block(block: ta.Block, index: LicenseIndex) -> tuple[np.ndarray, list[list[dict]]]:
    """Number of words and licences found, for each row of a block."""
    spans = ta.words(block, ta.PUNCTUATION, lower=True)
    words = index.number_words(spans)
    sizes = np.bincount(spans.row, minlength=block.rows)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    found: list[list[dict]] = [[] for _ in range(block.rows)]
    starts = {text: index.phrase_starts(words, spans.row, phrase) for text, phrase in index.phrases.items()}
    for text, label in index.labels.items():
        for start in starts[text]:
            row = spans.row[start]
            found[row].append({"label": label, "phrase": text, "start": int(start - begins[row]), "score": MENTION_SCORE})
    for template in index.templates:
        done = -1
        for row, first in index.notice_starts(words, spans.row, template):
            low = max(first - SLACK, begins[row])
            high = min(first + len(template.words) + SLACK, ends[row])
            if first < done or not all(
                np.searchsorted(starts[key], low) < np.searchsorted(starts[key], high - len(index.phrases[key]) + 1)
                for key in template.keys
            ):
                continue
            done = first + len(template.words)
            present = np.bincount(words[low:high], minlength=index.size + 1)[:-1]
            share = np.minimum(present, template.counts).sum() / len(template.words)
            score = MENTION_SCORE + (1 - MENTION_SCORE) * float(share)
            place = max(first, int(begins[row])) - int(begins[row])
            found[row].append({"label": template.label, "phrase": None, "start": place, "score": score})
    return sizes, found


def scan(docs: DataFrame, keep: dict[str, Column], index: LicenseIndex | None = None) -> DataFrame:
    """``keep`` columns of every row of ``docs`` plus ``n_words`` and ``found``, the licences in its text.

    Each entry of ``found`` has the licence's ``label``, the ``phrase`` that names it (null for a notice),
    ``start``, the number of its first word from 0, and a ``score``. Phrases are all found, also where they
    overlap. Null and empty texts have no words and no licences; repeated rows are scanned one by one.
    """
    index = index or LicenseIndex()
    index.rarity = word_rarity(docs, index)
    names = [*keep, "n_words", "found"]
    narrow = docs.select(*[c.alias(name) for name, c in keep.items()], F.col("text").cast("string").alias("whole text"))
    schema = T.StructType(narrow.schema.fields[:-1]).add("n_words", "long").add("found", T.DataType.fromDDL(FOUND))
    entries = pa.list_(
        pa.struct([("label", pa.string()), ("phrase", pa.string()), ("start", pa.int64()), ("score", pa.float64())])
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.portions(batches, len(names) - 2):
            parts = [_scan_block(block, index) for block in ta.blocks(batch.column(len(names) - 2))]
            sizes = pa.array(np.concatenate([sizes for sizes, _ in parts]), pa.int64())
            found = pa.array([row for _, rows in parts for row in rows], entries)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sizes, found], names=names)

    return narrow.mapInArrow(search, schema)
