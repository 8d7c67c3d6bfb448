"""Find credentials by pattern and by learned format.

Three patterns find assigned secrets, access keys and long hexadecimal strings.
What they find are labelled examples of how credentials are written.  From the
examples of each kind a probabilistic automaton is inferred: their prefix tree
is folded by merging states whose outgoing symbols have statistically equal
frequencies.  A second such automaton learns ordinary words.  Every other long
run of credential characters with letters and digits is then scored by how much better the
best credential automaton explains it, per character, and runs above a
threshold are reported as kind ``format``.

The automata learn from a bounded sample of examples per kind.  The search and
the scoring cover every text.  Null and empty texts hold nothing.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolab.config import cut_lineage, read_input
from regiolab.llm.words import lower, spans, text_pieces

#: Kinds in report order, with the fewest characters of the matched part.
PATTERNS = {
    "assign": (re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 8),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f]+)"), 32),
}
_HINT = re.compile(rb"passw|secret|token|api_?key")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Examples per kind from which an automaton is inferred.
EXAMPLES = 400
#: Gain over ordinary words, in nats per character, from which a run is reported.
LEAST_GAIN = 0.7
#: Confidence of the test that keeps two states apart.
ALPHA = 0.05

_SPAN = "struct<kind: string, start: long, end: long, value: string>"


def _class(characters: bytes) -> np.ndarray:
    outside = np.ones(256, dtype=bool)
    outside[list(characters)] = False
    return outside


_HEX = _class(b"0123456789abcdef")
_RUN = _class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")


def find_patterns(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of every pattern match with enough characters, by start, then kind."""
    found = []
    for order, (kind, (pattern, fewest)) in enumerate(PATTERNS.items()):
        found += [(m.start(), order, kind, m.end(), m[1]) for m in pattern.finditer(text) if len(m[1]) >= fewest]
    return [(kind, start, end, value) for start, _, kind, end, value in sorted(found)]


def find_candidates(text: str, taken: list[tuple[str, int, int, str]]) -> list[tuple[str, int, int, str]]:
    """Other long runs with both letters and digits, clear of the matches ``taken``."""
    return [
        ("format", m.start(), m.end(), m[0])
        for m in CANDIDATE.finditer(text)
        if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]) and all(m.end() <= s or e <= m.start() for _, s, e, _ in taken)
    ]


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of patterns and candidates; only texts with a hint of one are searched by pattern."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())]))
    names = ("kind", "start", "end", "value")
    for batch in batches:
        rows: list[list[dict]] = [[] for _ in range(len(batch))]
        ordinary: list[str] = [""] * len(batch)
        for first, texts in text_pieces(batch["text"]):
            raw, lowered = texts.data.tobytes(), lower(texts.data).tobytes()
            hints = [m.start() for m in _HINT.finditer(lowered)] + [m.start() for m in re.finditer(b"AKIA", raw)]
            for outside, fewest in ((_HEX, 32), (_RUN, 16)):
                starts, ends, _ = spans(texts, outside)
                hints += starts[ends - starts >= fewest].tolist()
            for k in np.unique(np.searchsorted(texts.bounds, hints, side="right") - 1).tolist():
                text = raw[texts.bounds[k] : texts.bounds[k + 1]].decode()
                base = find_patterns(text)
                rows[first + k] = [dict(zip(names, s, strict=True)) for s in base + find_candidates(text, base)]
            for k in range(len(texts)):
                word = re.search(rb"[A-Za-z]{3,}", raw[texts.bounds[k] : texts.bounds[k + 1]])
                ordinary[first + k] = word[0].decode() if word else ""
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(rows, kind), pa.array(ordinary)], names=["doc_id", "found", "ordinary"]
        )


class Automaton:
    """A probabilistic automaton inferred from example strings by merging states of their prefix tree."""

    def __init__(self, examples: list[str], alpha: float = ALPHA):
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self.next: list[dict[str, int]] = [{}]
        self.seen: list[dict[str, int]] = [{}]
        self.ends, self.visits = [0], [0]
        for example in examples:
            state = 0
            self.visits[0] += 1
            for symbol in example:
                self.seen[state][symbol] = self.seen[state].get(symbol, 0) + 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.seen.append({})
                    self.ends.append(0)
                    self.visits.append(0)
                state = self.next[state][symbol]
                self.visits[state] += 1
            self.ends[state] += 1
        self.symbols = len({s for e in examples for s in e}) + 1
        self._merge_all()

    def _differ(self, n: int, of: int, m: int, out_of: int) -> bool:
        return of > 0 and out_of > 0 and abs(n / of - m / out_of) > self.bound * (of**-0.5 + out_of**-0.5)

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states and everything below them have compatible frequencies."""
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            if self._differ(self.ends[a], self.visits[a], self.ends[b], self.visits[b]):
                return False
            for symbol in self.seen[a].keys() | self.seen[b].keys():
                if self._differ(self.seen[a].get(symbol, 0), self.visits[a], self.seen[b].get(symbol, 0), self.visits[b]):
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    stack.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add a subtree's counts to a state, adopting branches that the state lacks."""
        stack = [(into, tree)]
        while stack:
            into, tree = stack.pop()
            self.ends[into] += self.ends[tree]
            self.visits[into] += self.visits[tree]
            for symbol, count in self.seen[tree].items():
                self.seen[into][symbol] = self.seen[into].get(symbol, 0) + count
                if symbol in self.next[into]:
                    stack.append((self.next[into][symbol], self.next[tree][symbol]))
                else:
                    self.next[into][symbol] = self.next[tree][symbol]

    def _merge_all(self) -> None:
        settled, states = {0}, [0]
        while True:
            border = [(s, c, t) for s in states for c, t in self.next[s].items() if t not in settled]
            if not border:
                return
            parent, symbol, state = max(border, key=lambda x: (self.visits[x[2]], -x[2]))
            twin = next((s for s in states if self._alike(s, state)), None)
            if twin is None:
                settled.add(state)
                states.append(state)
            else:
                self.next[parent][symbol] = twin
                self._fold(twin, state)

    def log_likelihood(self, text: str) -> float:
        """Log probability of a string and its end; unseen symbols get a small share and restart."""
        state, total = 0, 0.0
        for symbol in text:
            total += math.log((self.seen[state].get(symbol, 0) + 0.1) / (self.visits[state] + 0.1 * (self.symbols + 64)))
            state = self.next[state].get(symbol, 0)
        return total + math.log((self.ends[state] + 0.1) / (self.visits[state] + 0.1 * (self.symbols + 64)))


def infer_automata(found: DataFrame) -> tuple[list[Automaton], Automaton]:
    """Automata of the kinds found, and of ordinary words, from at most EXAMPLES strings of each."""
    spans_ = found.select(F.explode("found").alias("span")).select("span.kind", "span.value").where(F.length("value") <= 256)
    words = found.select(F.lit("ordinary").alias("kind"), F.col("ordinary").alias("value")).where("value != ''")
    examples = cut_lineage(spans_.where("kind != 'format'").unionByName(words).distinct())
    kinds = {}
    for kind in (*PATTERNS, "ordinary"):
        some = examples.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(EXAMPLES).collect()
        kinds[kind] = [r["value"] for r in some]
    ordinary = Automaton(kinds.pop("ordinary"))
    return [Automaton(v) for v in kinds.values() if v], ordinary


def gain(value: str, credentials: list[Automaton], ordinary: Automaton) -> float:
    """How much better, in nats per character, the best credential automaton explains a string."""
    best = max((a.log_likelihood(value) for a in credentials), default=-math.inf)
    return (best - ordinary.log_likelihood(value)) / max(1, len(value))


def find_secrets(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: doc_id and ``secrets``, spans (kind, start, end, value) by start.

    Positions count code points, the end exclusive.
    """
    slim = docs.select("doc_id", "text").mapInArrow(_extract, f"doc_id long, found array<{_SPAN}>, ordinary string")
    found = cut_lineage(slim)
    credentials, ordinary = infer_automata(found)

    @F.pandas_udf("array<boolean>")
    def passes(lists: pd.Series) -> pd.Series:
        return lists.map(
            lambda spans_: [s["kind"] != "format" or gain(s["value"], credentials, ordinary) >= LEAST_GAIN for s in spans_]
        )

    scored = found.withColumn("passes", F.when(F.size("found") > 0, passes("found")))
    kept = F.filter("found", lambda span, k: F.get("passes", k))
    order = F.array(*map(F.lit, (*PATTERNS, "format")))
    by_start = F.array_sort(
        F.transform(kept, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("order"), s.alias("span")))
    )
    return scored.select("doc_id", F.transform(by_start, lambda s: s["span"]).alias("secrets"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of credentials in every document."""
    found = find_secrets(read_input(spark, data_dir, "documents"))

    def written(spans_) -> Column:
        return F.array_join(F.transform(spans_, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "format")
    return found.select(
        "doc_id",
        *map(count, PATTERNS),
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
