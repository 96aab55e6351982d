"""Find licences by a positional index of their rare words.

Each licence template is indexed by the words that are rarest in the documents
at hand. A document's licence words are looked up, rarest first by construction of the index, and the
positions at which they stand in the template say where in the document the
template would begin. Places on which enough words agree are verified against the
template's mandatory key phrases.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import alnum_words


@dataclass(frozen=True)
class Template:
    """A licence's label, its text, and the phrases without which a place doesn't count.

    Without key phrases the whole text must stand there word for word.
    """

    label: str
    text: str
    phrases: tuple[str, ...] = ()


PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# Public licence names and notices, as projects quote them.
TEMPLATES = (
    *PHRASES,
    Template("mit", "mit license"),
    Template("apache-2.0", "apache license version 2 0"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("mpl-2.0", "mozilla public license"),
    Template(
        "mit-notice",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ("permission is hereby granted free of charge", "to deal in the software without restriction"),
    ),
    Template(
        "apache-2.0-notice",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        "on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for "
        "the specific language governing permissions and limitations under the License.",
        ("unless required by applicable law", "without warranties or conditions of any kind"),
    ),
    Template(
        "bsd-notice",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
        ("redistribution and use in source and binary forms", "must retain the above copyright notice"),
    ),
    Template(
        "gpl-notice",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
        ("you can redistribute it and or modify it under the terms of", "free software foundation"),
    ),
)

ANCHORS = 6  # rarest words by which a template with key phrases is indexed
SLACK = 8  # words that a quoted notice may have more or fewer than its template
AGREE = 3  # of its anchors that must stand near each other

FOUND = "struct<n_words: bigint, places: array<struct<label: string, start: bigint, score: double>>>"
_FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("places", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("score", pa.float64())]))),
])


class RareWordIndex:
    """Postings (template, position) of each template's rarest words."""

    def __init__(self, templates: tuple[Template, ...], documents_with: dict[bytes, int], documents: int):
        self.templates = templates
        self.words = [alnum_words(t.text) for t in templates]
        self.phrases = [[alnum_words(p) for p in t.phrases] for t in templates]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, words in enumerate(self.words):
            rarest = sorted(set(words), key=lambda w: (-math.log((documents + 1) / (documents_with.get(w, 0) + 1)), w))
            anchors = set(rarest[: ANCHORS if self.phrases[number] else 1])
            for position, word in enumerate(words):
                if word in anchors:
                    self.postings[word].append((number, position))
        self.postings = dict(self.postings)

    def find(self, words: list[bytes]) -> list[dict]:
        """All places of templates in a document's words."""
        exact, near = set(), defaultdict(list)
        postings = self.postings
        for at, word in [(i, w) for i, w in enumerate(words) if w in postings]:
            for number, position in postings[word]:
                begin = at - position
                if self.phrases[number]:
                    near[number].append((begin, word))
                elif begin >= 0 and words[begin : begin + len(self.words[number])] == self.words[number]:
                    exact.add((begin, number))
        places = [(begin, number, 1.0) for begin, number in exact]
        for number, votes in near.items():
            places += self._verified(words, number, sorted(votes))
        return [{"label": self.templates[number].label, "start": begin, "score": score} for begin, number, score in sorted(places)]

    def _verified(self, words: list[bytes], number: int, votes: list[tuple[int, bytes]]) -> Iterator[tuple[int, int, float]]:
        """Places near which enough anchors agree and all key phrases stand."""
        template, done = self.words[number], -1
        for k, (begin, _) in enumerate(votes):
            if begin <= done:
                continue
            anchors, j = set(), k
            while j < len(votes) and votes[j][0] <= begin + SLACK:
                anchors.add(votes[j][1])
                j += 1
            if len(anchors) < AGREE:
                continue
            low = max(0, begin - SLACK)
            window = words[low : begin + len(template) + 2 * SLACK]
            joined = b" " + b" ".join(window) + b" "
            if all(b" " + b" ".join(phrase) + b" " in joined for phrase in self.phrases[number]):
                shared = sum((Counter(template) & Counter(window)).values())
                done = begin + SLACK
                yield max(0, begin), number, shared / len(template)


def _vocabulary(templates: tuple[Template, ...]) -> set[bytes]:
    return {word for t in templates for word in alnum_words(t.text)}


def document_frequencies(docs: DataFrame, text: str, templates: tuple[Template, ...]) -> tuple[dict[bytes, int], int]:
    """In how many of all documents each template word stands; one row per template word reaches the driver."""
    vocabulary = _vocabulary(templates)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, documents = Counter(), 0
        for batch in batches:
            for value in batch.column(0).to_pylist():
                documents += 1
                seen.update(vocabulary.intersection(alnum_words(value)))
        seen[b""] = documents
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

    counted = docs.select(text).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    frequencies = {bytes(row.word): row.n for row in counted.collect()}
    return frequencies, frequencies.pop(b"", 0)


def scan_licenses(docs: DataFrame, text: str = "text", templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Add ``licenses``: the number of words and every place of a template.

    A place has the template's label, the word at which it starts (from 0) and
    the share of the template's words found there. Words are lower-cased runs
    of digits, letters and non-ASCII characters. A null or empty text has none.
    """
    frequencies, documents = document_frequencies(docs, text, templates)
    index: list[RareWordIndex] = []

    @F.arrow_udf(FOUND)
    def places(texts: pa.Array) -> pa.Array:
        if not index:
            index.append(RareWordIndex(templates, frequencies, documents))
        found = []
        for value in texts.to_pylist():
            words = alnum_words(value)
            found.append({"n_words": len(words), "places": index[0].find(words)})
        return pa.array(found, _FOUND_ARROW)

    return docs.withColumn("licenses", places(F.col(text)))
