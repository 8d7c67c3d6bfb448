"""Document operators against brute-force versions, round trips and held-out accuracy.

All texts, credentials and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from math import comb

import numpy as np
import pytest

import corpus_pipeline
from regiolab.llm import bpe, byte_model, components, exact_copies, licenses, lookup, mixing, near_copies, quality, secrets, sharding, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, __words string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    vocabulary = ["the", "of", "and", "über", "señor"] + ["".join(rng.choices("abdeilnorst", k=rng.randint(2, 8))) for _ in range(900)]
    made: list[str | None] = []
    for _ in range(60):
        made.append(" ".join(rng.choices(vocabulary, k=rng.randint(25, 160))) + ".")
    for base in made[:12]:
        words = base.split(" ")
        for _ in range(3):
            changed = list(words)
            changed[rng.randrange(len(words))] = "changed"
            made.append(" ".join(changed))
        made.append(base.upper())
    made += [None, "", " \t\n", "one", "one two three", "One Two Three", "same " * 90, "x" * 150_000, " ".join(vocabulary) * 8]
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 4}", None, "w", "k") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_exact_copies(docs, texts):
    groups: dict[str, list[int]] = {}
    for i, text in texts.items():
        groups.setdefault(lowered(text), []).append(i)
    for r in exact_copies.exact_copies(docs).collect():
        group = groups[lowered(texts[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))
        assert r.text_sha256 == hashlib.sha256(lowered(texts[r.doc_id]).encode()).hexdigest()
    assert exact_copies.drop_exact_copies(docs.unionByName(docs)).count() == len(groups)


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_near_copies(docs, texts, width, percent):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(lowered(text))
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i: int) -> int:
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    found = near_copies.near_copies(docs, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), find(i)) for i, s in sets.items()}


def test_tiles_find_links_across(monkeypatch):
    sets = [np.arange(k, k + 100, dtype=np.uint64) * np.uint64(977) for k in range(0, 60, 6)]
    ids, tiles = np.arange(10), np.array([0, 1] * 5)
    assert len(near_copies.tile_links(ids, tiles * 0, sets, 80)) == 9
    assert all(tiles[a] != tiles[b] for a, b in near_copies.tile_links(ids, tiles, sets, 80))


def test_components(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(90, 70), (70, 80), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in components.components(edges).collect()}
    assert found == dict.fromkeys(range(1, 41), 1) | {70: 70, 80: 70, 90: 70}


def test_mixture_meets_targets(docs, texts):
    rows = mixing.weighed(docs)
    found = mixing.copies_taken(rows, mixing.source_cuts(rows)).collect()
    total = sum(len(WORD.findall(t or "")) for t in texts.values())
    assert sum({r.source: r.target for r in found}.values()) == pytest.approx(total)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        taken, largest = sum(r.mix_copies * r.mix_size for r in own), max(r.mix_size for r in own)
        assert abs(taken - own[0].target) <= largest / 2 + 1 and own[0].target <= 3 * own[0].source_size + 1e-6
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.mix_copies for r in found)


def test_mixture_passes_over_documents_that_do_not_fit(spark):
    sizes = [4000, 3000, *(10 + k % 7 for k in range(300))]
    made = [(k, "w " * size, source) for k, size in enumerate(sizes) for source in ("a", "b", "c")]
    frame = spark.createDataFrame(made, "doc_id long, text string, source string")
    rows = mixing.weighed(frame)
    for source, own in mixing.copies_taken(rows, mixing.source_cuts(rows)).toPandas().groupby("source"):
        taken, target = (own.mix_copies * own.mix_size).sum(), own.target.iloc[0]
        # What the sample has left, the closing document included.
        left = own[(own.mix_copies == own.epochs) | (own.mix_key == own.last_key)].mix_size.min()
        assert abs(taken - target) <= max(0.01 * target, left), source


def test_large_draws_follow_the_exact_distribution():
    random, good, bad, sample = np.random.default_rng(5), 30, 50, 24
    exact = np.array([comb(good, k) * comb(bad, sample - k) / comb(good + bad, sample) for k in range(sample + 1)])
    for a, b, turned in ((good, bad, exact), (bad, good, exact[::-1])):
        found = np.bincount([sharding.draw_by_rejection(random, a, b, sample) for _ in range(20_000)], minlength=sample + 1)
        assert (abs(found / 20_000 - turned) < 5 * np.sqrt(turned / 20_000) + 1e-4).all()
    counts = {k: 3 * 10**10 + k for k in range(6)}
    matrix = sharding.communication_matrix(counts, 5, 1)
    assert {k: sum(sent) for k, sent in matrix.items()} == counts
    assert np.ptp(np.sum(list(matrix.values()), axis=0)) <= 1 and all(abs(x - 6 * 10**9) < 10**6 for sent in matrix.values() for x in sent)


def test_kept_rows_keep_columns_named_like_the_key(docs):
    more = docs.selectExpr("*", "3 as row_key", "4 as row_key_", "5 as __row_key")
    for kept in (exact_copies.drop_exact_copies(more), near_copies.drop_near_copies(more)):
        assert kept.columns == more.columns and kept.select("row_key", "row_key_", "__row_key").distinct().collect() == [(3, 4, 5)]


def test_shards_are_exact(docs):
    found = sharding.assign_shards(docs.select("doc_id"), ["doc_id"], shards=7).collect()
    sizes = Counter(r.shard for r in found)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(found) == docs.count()
    assert all({r.slot for r in found if r.shard == s} == set(range(n)) for s, n in sizes.items())


def test_tokens_equal_the_library(spark, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(bpe.tokenizer_path())
    odd = ["a  b   c\n\n  d's 'sx\"'s", "<|endoftext|> x<|endoftext|>", "日本語 ٣٤ ½ x  y", "\x07 \x1c\t'll!!'re", "😀é́ ñ'S"]
    rows = [*texts.items(), *enumerate(odd, 1000)]
    found = bpe.decode_documents(bpe.encode_documents(spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    for r in found:
        assert r.token_ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded_text == (r.text or "")


def test_repeated_words(docs, texts):
    for r in quality.judged(docs.drop("__words", "kept")).select("doc_id", "__n_words", "__n_repeat_words", "__kept").collect():
        words = WORD.findall(texts[r.doc_id] or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
        assert (r[1], r[2]) == (len(words), len(covered))
        assert not r[3] or len(words) >= 20


@pytest.fixture(scope="module")
def prose() -> list[str]:
    """Invented English prose, about a quarter of it common words."""
    rng = random.Random(11)
    other = ["".join(rng.choices("abdeilnorst", k=rng.randint(3, 9))) for _ in range(900)]

    def sentence() -> str:
        words = [rng.choice(quality.COMMON_WORDS["en"] if rng.random() < 0.25 else other) for _ in range(12)]
        return " ".join(words).capitalize() + "."

    return [" ".join(sentence() for _ in range(25)) for _ in range(40)]


def kept_beside(spark, prose: list[str], *others: str) -> list[bool]:
    """Whether the quality rules keep each of ``others`` in a collection of ``prose``; all prose is kept."""
    rows = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*prose, *others])], "doc_id long, text string, lang string")
    kept = {r[0]: r[1] for r in quality.judged(rows).select("doc_id", "__kept").collect()}
    assert all(kept[i] for i in range(len(prose)))
    return [kept[len(prose) + i] for i in range(len(others))]


def test_capitals_and_tables_of_digits_are_rejected(spark, prose):
    # Both texts are made up as junk, and too short for the rule of common words.
    rng = random.Random(3)
    capitals = " ".join("".join(rng.choices("ADEINORST", k=6)) + "!!" for _ in range(80))
    digits = "\n".join(" ".join(str(rng.randrange(10**6)) for _ in range(8)) for _ in range(10))
    assert kept_beside(spark, prose, capitals, digits) == [False, False]


def test_word_lists_and_other_languages_are_rejected(spark, prose):
    # Made up: a list without common words, and text in German labelled as English.
    rng = random.Random(4)
    listed = ["".join(rng.choices("abdeilnorst", k=rng.randint(5, 9))) for _ in range(250)]
    german = [rng.choice(quality.COMMON_WORDS["de"][:3]) if rng.random() < 0.25 else w for w in listed]
    assert kept_beside(spark, prose, ". ".join(listed), ". ".join(german)) == [False, False]


def test_no_toxic_feature_is_lost():
    # So many keys that some share a slot in a hash table of 2^18.
    keys = np.unique(np.random.default_rng(1).integers(1, 1 << 63, 4096).astype(np.uint64))
    words = b"bad awful"
    texts = toxicity.Texts(np.frombuffer(words, np.uint8), np.array([0, len(words)]))
    features = toxicity.word_features(texts)[0]
    chosen = np.unique(np.concatenate([keys, features[features != 0]]))
    hits, found, *_ = toxicity._featured(toxicity.FewKeys(chosen, np.arange(len(chosen))), texts)
    assert hits.tolist() == [0, 1] and (found.T == np.where(features == 0, -1, np.searchsorted(chosen, features))).all()
    values, missing = toxicity.FewKeys(keys[::-1], np.arange(4096)).find(keys)
    assert not missing.any() and values.tolist() == list(range(4095, -1, -1))


def test_every_frequent_key_is_found():
    # Half as many keys as slots, so that many share a slot.
    keys = np.unique(np.random.default_rng(4).integers(0, 1 << 56, 1 << 11).astype(np.uint64))
    values, missing = lookup.FrequentKeys(keys, np.arange(float(len(keys))), 12).find(np.append(keys, np.uint64(1 << 60)))
    assert not missing[:-1].any() and missing[-1] and values.tolist() == [*range(len(keys)), 0]


def test_context_tree_weighting_of_a_short_text():
    # Two contexts deep, the mixture over the whole tree by its definition.
    data = np.frombuffer(b"abababba" * 3, np.uint8)
    keys, _ = byte_model.byte_strings(byte_model.Texts(data, np.array([0, len(data)])), 1)
    keys, counts = np.unique(keys, return_counts=True)
    total, following = np.zeros(256), np.zeros(256)
    for recent in np.unique(keys >> np.uint64(8)):
        own = keys >> np.uint64(8) == recent
        mixed, logs, after = byte_model.weigh_tree(keys[own], counts[own], 1)
        total, following = total + logs, following + after
    share, one = byte_model.root_mixture([[*total, *following]])
    assert following.sum() == len(data) + 1 and ((share >= 0) & (share <= 1)).all() and ((one > 0) & (one < 1)).all()
    assert byte_model.block_log(np.array([1.0]), np.array([1.0]))[0] == pytest.approx(np.log(1 / 8))


def test_trees_of_two_recent_bytes_join_to_the_whole_tree(spark):
    data = np.frombuffer(b"the cat sat on the mat, that cat " * 9 + b"a hat", np.uint8)
    keys, _ = byte_model.byte_strings(byte_model.Texts(data, np.array([0, len(data)])), 3)
    keys, counts = np.unique(keys, return_counts=True)
    recent, chances, sums = keys >> np.uint64(24), np.empty((len(keys), 8)), []
    for r in np.unique(recent):
        chances[recent == r], total, following = byte_model.weigh_tree(keys[recent == r], counts[recent == r], 3)
        sums.append([*total, *following])
    share, one = byte_model.root_mixture(sums)
    table = spark.createDataFrame([(int(k), int(c)) for k, c in zip(keys, counts)], "key long, count long")
    found = {r["key"]: r["value"] for r in byte_model.string_values(table, 3).collect()}
    assert len(found) == len(keys)
    for key, mixed in zip(keys.tolist(), chances):
        value = 0.0
        for level in range(8):
            node, bit = (256 | key & 255) >> (8 - level), key >> (7 - level) & 1
            value += np.log10(share[node] * (one[node] if bit else 1 - one[node]) + (1 - share[node]) * mixed[level])
        assert found[key] == pytest.approx(value, abs=1e-5)


def test_byte_model_learns_from_six_bytes_back(spark):
    # What follows "12345" depends on the letter before it.
    rows = [(i, "p12345q r12345s " * 20, False) for i in range(10)] + [(50, "p12345q", True), (51, "p12345s", True)]
    found = {r.doc_id: r for r in byte_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert found[50].score > found[51].score + 1


def test_byte_model_prefers_what_it_has_seen(spark):
    rows = [(i, "the cat sat on the mat " * 5, False) for i in range(20)] + [(50, "the cat sat", True), (51, "xqz jkv wpy", True), (52, None, True)]
    found = {r.doc_id: r for r in byte_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert found[50].score > found[51].score + 5 and found[52].n_tokens == 1 and len(found) == 23
    assert (found[50].n_known, found[51].n_known) == (4, 1)


def test_secrets_and_licences(spark):
    rng = random.Random(3)
    key = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(40)]
    rows = [(i, f"some words é password: {k} then more words here") for i, k in enumerate(key)]
    rows += [(90, "AKIA" + "B7" * 8), (91, None), (92, "token = short"), (93, "Relaesed under the MIT Licence.")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(frame).collect()}
    assert found[0] == [("assign", 13, 63), ("hex", 23, 63)]
    assert found[90] == [("access", 0, 20)] and found[91] == found[92] == []
    noted = {r.doc_id: r for r in licenses.find_licenses(frame).collect()}
    assert [n.label for n in noted[93].notices] == ["mit"] and noted[93].places == [] and noted[91].notices == []


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abdeilnorst", k=5)) for _ in range(200)]
    made = [(i, " ".join(rng.choices(words, k=40) + ["vilewordx"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    frame = spark.createDataFrame([*made, (999, None, None)], "doc_id long, text string, toxic int")
    scores = {r.doc_id: r for r in toxicity.score_toxicity(frame, frame.where("doc_id < 300")).collect()}
    assert all((scores[i].score >= 0.5) == bool(label) for i, _, label in made)
    assert scores[999].score < 0.5 and made[0][1][scores[0].spans[0].start : scores[0].spans[0].end] == "vilewordx"


def test_stages_take_empty_tables_and_clashing_columns(spark, docs):
    more = docs.selectExpr("*", "1 as target", "2 as epochs", "3 as row_key")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        assert stage(spark, more.limit(0), "").count() == 0
        if number in (0, 3):
            kept = stage(spark, more, "")
            assert kept.columns == more.columns and set(kept.select("__words", "target").distinct().collect()) == {("w", 1)}


def test_registered_scale(spark):
    found = bpe.token_round_trip(spark, f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/odd")
    assert found.where("n_tokens is null").count() == 0


@pytest.mark.parametrize("percent", [80, 85])
def test_sets_at_the_threshold_share_a_key(percent):
    random, bands = np.random.default_rng(1), near_copies.size_bands(percent, 1 << 13)
    for union in (5, 20, 75, 150, 250, 400, 1000, 5000):
        same = -(-percent * union // 100)
        for _ in range(50):
            elements = random.integers(0, 2**64, union, dtype=np.uint64)
            cut = int(random.integers(same, union + 1))
            left = np.sort(elements[:cut])
            right = np.sort(np.concatenate([elements[:same], elements[cut:]]))
            keys = [near_copies.part_keys(s, percent, bands) for s in (left, right)]
            assert len(np.intersect1d(*keys)) > 0
