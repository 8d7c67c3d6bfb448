"""Find licence notices, also where they are misspelt or broken up.

Phrases are found as consecutive words.  Beyond them, short notices are
searched with errors: a notice that may have k errors is split into k + 1
pieces, of which at least one must stand in the text unchanged.  One automaton
finds the pieces of all notices in a single pass; around each find, a regular
expression with bounded errors decides, and tells the span and its errors.

Letters A-Z count as a-z.  Null and empty texts hold nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolab.config import read_input
from regiolab.llm.words import PUNCTUATION, Texts, lower, span_hasher, spans, text_pieces

#: Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices searched with errors, and their labels.
NOTICES = {
    "licensed under the gnu general public license": "gpl",
    "licensed under the apache license, version 2.0": "apache",
    "licensed under cc by": "cc-by",
    "licensed under a creative commons attribution": "cc-by",
    "released under the mit license": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "released into the public domain": "public-domain",
    "all rights reserved": "reserved",
}
#: One error is allowed for this many characters of a notice.
CHARACTERS_PER_ERROR = 10

_FOUND = (
    "doc_id long, n_words long, places array<struct<label: string, word: long>>, "
    "notices array<struct<label: string, start: long, end: long, errors: int, likeness: double>>"
)


def notice_pieces(notice: str, errors: int) -> list[tuple[int, str]]:
    """The notice in errors + 1 pieces of nearly equal length, each with its start."""
    ends = [round(k * len(notice) / (errors + 1)) for k in range(errors + 2)]
    return [(a, notice[a:b]) for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def _search():
    """The automaton over all notices' pieces, and each notice's pattern, built once per worker."""
    import ahocorasick
    import regex

    automaton, patterns, pieces = ahocorasick.Automaton(), [], {}
    for number, (notice, label) in enumerate(NOTICES.items()):
        errors = len(notice) // CHARACTERS_PER_ERROR
        patterns.append((regex.compile(f"(?b)(?:{regex.escape(notice)}){{e<={errors}}}"), label, len(notice), errors))
        for start, piece in notice_pieces(notice, errors):
            pieces.setdefault(piece, []).append((number, start + len(piece)))
    for piece, uses in pieces.items():
        automaton.add_word(piece, uses)
    automaton.make_automaton()
    return automaton, patterns


def find_notices(text: str) -> list[tuple[str, int, int, int, float]]:
    """(label, start, end, errors, likeness) of each notice in a lower-cased text; spans of one notice don't overlap."""
    automaton, patterns = _search()
    found, searched = {}, {}
    for last, uses in automaton.iter(text):
        for number, offset in uses:
            pattern, label, length, errors = patterns[number]
            start = last + 1 - offset
            if start - searched.get(number, -length) < 1 + errors // 2 and (number, searched.get(number)) in found:
                continue
            low = max(0, start - errors)
            match = pattern.search(text, low, start + length + errors)
            if match:
                begin, end = match.span()
                count = sum(match.fuzzy_counts)
                searched[number] = start
                found[number, start] = (label, begin, end, count, 1 - count / length)
    kept, ends = [], {}
    for (number, _), match in sorted(found.items(), key=lambda x: (x[0][0], x[1][1], x[1][3])):
        if match[1] >= ends.get(number, 0):
            kept.append(match)
            ends[number] = match[2]
    return sorted(kept, key=lambda m: (m[1], m[2], m[0]))


def find_phrases(texts: Texts) -> tuple[np.ndarray, list[list[tuple[str, int]]]]:
    """Word counts of lower-cased texts, and for each the (label, word number) of every phrase."""
    starts, ends, first = spans(texts, PUNCTUATION)
    hashes = span_hasher(texts.data)(starts, ends)
    places: list[list[tuple[str, int]]] = [[] for _ in range(len(texts))]
    for phrase, label in PHRASES.items():
        words = phrase.encode().split()
        joined = np.frombuffer(b"".join(words), np.uint8)
        at = np.cumsum([0, *map(len, words)])
        wanted = span_hasher(joined)(at[:-1], at[1:])
        hits = np.flatnonzero(hashes[: max(0, len(hashes) - len(words) + 1)] == wanted[0])
        for k in range(1, len(words)):
            hits = hits[hashes[hits + k] == wanted[k]]
        owner = np.searchsorted(first, hits, side="right") - 1
        for hit, text in zip(hits.tolist(), owner.tolist(), strict=True):
            if hit + len(words) <= first[text + 1]:
                places[text].append((label, hit - int(first[text])))
    return np.diff(first), places


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.schema([
        ("doc_id", pa.int64()), ("n_words", pa.int64()),
        ("places", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
        ("notices", pa.list_(pa.struct([
            ("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("errors", pa.int32()), ("likeness", pa.float64()),
        ]))),
    ])
    for batch in batches:
        counts, places, notices = [], [], []
        for _, texts in text_pieces(batch["text"]):
            texts = Texts(lower(texts.data), texts.bounds)
            words, found = find_phrases(texts)
            raw = texts.data.tobytes()
            counts += words.tolist()
            places += [[{"label": a, "word": w} for a, w in sorted(x, key=lambda p: p[1])] for x in found]
            for a, b in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist(), strict=True):
                names = ("label", "start", "end", "errors", "likeness")
                notices.append([dict(zip(names, m, strict=True)) for m in find_notices(raw[a:b].decode())])
        columns = [batch["doc_id"], counts, places, notices]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kinds, strict=True)], schema=kinds)


def find_licenses(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: doc_id, n_words, places of phrases, and notices with span and errors."""
    return docs.select("doc_id", "text").mapInArrow(_scan, _FOUND)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences every document names, and how surely."""
    found = find_licenses(read_input(spark, data_dir, "documents"))
    named, noted = F.array_distinct("places.label"), F.col("notices.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        F.array_join(F.array_sort(named), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(named, noted))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.likeness"), F.lit(0.0))).alias("score"),
    )
