"""Source terms, SentencePiece tokens and ranked search against brute-force versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from regiolab.llm import piece_tokens, ranked_search, source_terms

LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Columns beyond text, language and source carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, query int, term string, share string"


def found(pattern: re.Pattern, text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in pattern.findall(text or "")]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(8)
    vocabulary = ["a", "ab", "Ab", "übermäßig", "überm", "señor", "日本語日本語日本語", "donaudampfschifffahrtsgesellschaft"]
    vocabulary += ["".join(rng.choices("abcde", k=rng.randint(1, 14))) for _ in range(120)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) + rng.choice([".", " 42", ""]) for _ in range(150)]
    texts += [None, "", " \n", "!?", "x" * 90_000, " ".join(vocabulary) * 30, *texts[:9]]
    made = [(i, t, [None, "", "en", "de"][i % 4], [None, "web", "books", "hot", "hot"][i % 5], 1, "t", "s") for i, t in enumerate(texts)]
    return [*made, (999, None, "fr", "web", 1, "t", "s"), (998, "one", "fr", "books", 1, "t", "s")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def shares(counts: Counter, kept: list[str]) -> dict[str, int]:
    total = sum(counts[t] for t in kept)
    return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}


def test_source_terms(docs, rows, monkeypatch):
    # Several blocks of terms for each language.
    monkeypatch.setattr(source_terms, "BLOCK_CELLS", 100)
    uses, documents = {}, {}
    for _, text, lang, source, *_ in rows:
        words = found(LETTERS, text)
        uses.setdefault((lang or "", source or ""), Counter()).update(words)
        documents.setdefault(lang or "", Counter()).update(set(words))
    expected = {}
    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= 12]
        own = {s: c for (group, s), c in uses.items() if group == lang}
        whole, each = shares(sum(own.values(), Counter()), kept), {s: shares(c, kept) for s, c in own.items()}
        for source, share in each.items():
            apart = {o: sum(abs(share[t] - other[t]) for t in kept) for o, other in each.items() if o != source}
            above = {t: share[t] - whole[t] for t in kept if own[source][t] and share[t] > whole[t]}
            for part, values, shown in (("pair", apart, len(each)), ("term", above, 5)):
                order = sorted(values, key=lambda item: (-values[item], item.encode()))
                expected |= {(lang, source, part, item): (values[item], k) for k, item in enumerate(order[:shown], 1)}
    result = source_terms.source_terms(docs, least=12, shown=5).collect()
    assert {(r.lang, r.source, r.part, r["item"]): (r.value, r["rank"]) for r in result} == expected
    assert len(result) == len(expected) and any(part == "term" for _, _, part, _ in expected)


def test_rare_prefixes_are_discarded(spark):
    rows = [f"common{'ab'[i % 2]} rare{chr(97 + i)}{'z' * i} commonest" for i in range(20)]
    docs = spark.createDataFrame([(text, 1) for text in rows], "text string, lang_key long")
    sieves, terms = source_terms.frequent_prefixes(docs, 10)
    # "commo" goes on to 20 bytes, where its three terms are complete; no "rare" term passes the first level.
    assert [int(np.unpackbits(s).sum()) for s in sieves] == [1, 3]
    assert {r.term for r in terms.collect()} == {"commona", "commonb", "commonest"}


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=piece_tokens.vocabulary_path())


def test_backtracking_equals_merging(library):
    rng, pieces = random.Random(2), piece_tokens.Pieces(piece_tokens.vocabulary_path())
    made = ["".join(rng.choices("ab  \n\t", k=rng.randint(1, 50))) for _ in range(500)]
    made += ["".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 40))) for _ in range(500)]
    made += ["".join(chr(rng.choice([rng.randrange(1, 0x3000), 0x1F600])) for _ in range(20)) for _ in range(200)]
    made += [rng.choice("xa=-. 0") * rng.randint(1, 300) + "b" for _ in range(200)]
    for text in made:
        assert pieces.encode("▁" + text.replace(" ", "▁")) == library.encode(text)


def test_pieces_round_trip(spark, rows, library):
    odd = ["a  b   c\n\n d's", "<s> </s><unk><0x0A>", "日本語 ٣٤ ½ x  y", "\x00\x07 \x1c▁▁a", "😀é́ ñ'S", " ", "▁"]
    texts = dict(enumerate([r[1] for r in rows] + odd))
    docs = spark.createDataFrame([(i, t, "old") for i, t in texts.items()], "doc_id long, text string, piece_ids string")
    for r in piece_tokens.decode_pieces(piece_tokens.encode_pieces(docs)).collect():
        ids = library.encode(texts[r.doc_id] or "")
        assert r.piece_ids == ids and r.decoded_text == library.decode(ids)
    assert piece_tokens.decode_pieces(piece_tokens.encode_pieces(docs.limit(0))).count() == 0


@pytest.mark.parametrize("bits", [1, 12])
def test_bounds_are_never_below_scores(rows, monkeypatch, bits):
    # With one bit for each key, most bounds are far too high.
    monkeypatch.setattr(ranked_search, "BITS_PER_KEY", bits)
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", 16)
    queries = ranked_search.Queries.of([1, 2], [rows[3][1], "ab AB señor 42 42"])
    queries.weights = np.arange(len(queries.terms)) * 50 + 7
    queries.documents, queries.length = len(rows), 9000
    ((_, texts),) = ranked_search.text_pieces(pa.array([r[1] for r in rows]))
    terms = ranked_search.text_terms(texts)
    lengths = np.bincount(terms[0], weights=terms[2], minlength=len(rows)).astype(int)
    total, seen = np.zeros(2), []
    for places, slices in ranked_search.signature_blocks(terms, len(rows)):
        bounds = queries.bounds(lengths[places], slices)
        for column, place in enumerate(places):
            own = terms[0] == place
            scores = [queries.score(q, terms[1][own], terms[2][own], lengths[place]) if own.any() else 0 for q in (0, 1)]
            assert (bounds[:, column] >= scores).all()
            total += bounds[:, column].sum(), sum(scores)
        seen += places.tolist()
    assert sorted(seen) == list(range(len(rows))) and (total[0] < 1.3 * total[1]) == (bits == 12)


def test_ranked_search(spark, docs, rows, tmp_path):
    items = [(1, rows[3][1]), (2, "ab AB señor 42 42"), (3, None), (4, "unheard"), (5, " ".join(r[1] or "" for r in rows[:9])), (6, "one")]
    counted = {r[0]: Counter(found(WORDS, r[1])) for r in rows}
    counted = {i: c for i, c in counted.items() if c}
    size, length = len(counted), sum(c.total() for c in counted.values())
    expected = {}
    for item, text in items:
        scores = Counter()
        for term, repeats in Counter(found(WORDS, text)).items():
            having = {i: c for i, c in counted.items() if c[term]}
            weight = math.floor(1000 * math.log((2 * size + 2) / (2 * len(having) + 1)))
            for i, c in having.items():
                damping = 75 + 25 * c.total() * size // length
                scores[i] += repeats * weight * (10**9 * c[term] // (1000 * c[term] + 12 * damping))
        order = sorted((i for i in scores if scores[i] > 0), key=lambda i: (-scores[i], i))[:7]
        expected |= {(item, rank): (i, scores[i]) for rank, i in enumerate(order, 1)}
    ranked_search.signature_index(docs).write.parquet(f"{tmp_path}/index")
    index, queries = spark.read.parquet(f"{tmp_path}/index"), spark.createDataFrame(items, "item_id int, text string")
    best = ranked_search.best_documents(docs, index, queries, best=7).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in best} == expected and len(best) == len(expected)


def test_search_and_terms_of_empty_tables(spark, docs, tmp_path):
    empty, queries = docs.limit(0), spark.createDataFrame([(1, "ab")], "item_id long, text string")
    assert source_terms.source_terms(empty).count() == 0
    ranked_search.signature_index(empty).write.parquet(f"{tmp_path}/index")
    index = spark.read.parquet(f"{tmp_path}/index")
    assert ranked_search.best_documents(empty, index, queries).count() == 0
    assert ranked_search.best_documents(empty, index, queries.limit(0)).count() == 0
