"""How far the sources of each language differ in the words they use.

A term is a run of ASCII letters and characters beyond ASCII, its letters A-Z
lower-cased.  Only terms that stand in enough documents of a language count.
They are found by refining prefixes: the documents of every (language, first
bytes of a term) are counted, prefixes below the threshold are discarded with
all terms that start with them, and the next pass counts longer prefixes of the
rest, until only complete terms remain.  Rare terms, which are most of a
vocabulary, thus never leave the tasks that read them.

The prefixes that survive a pass go to the next one as a bitmap of fixed size,
whatever the number of prefixes.  Two prefixes may share a bit.  That keeps a
rare term for longer but changes no result, since the documents of complete
terms are counted by the terms themselves.

A null language or source counts as the empty string.  Null and empty texts
have no terms, but their source and language still appear.  Texts of any length
are read whole, rows that repeat count as often as they stand there, and equal
values rank by the term's or source's UTF-8 bytes.  An empty table gives no
rows.  Columns other than text, lang and source are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiolab.config import cut_lineage, read_input
from regiolab.llm.bpe import expand
from regiolab.llm.rows import if_small
from regiolab.llm.words import Texts, lower, mix, span_hasher, spans, text_pieces

#: Documents of a language that a term must stand in.
LEAST_DOCUMENTS = 30
#: Terms reported for each source, the most typical first.
TERMS_SHOWN = 50
#: Shares are counted in billionths, with this many occurrences added to every term.
SCALE, ADDED = 1_000_000_000, 5
#: Bytes of the shortest prefixes, and how many times longer those of the next pass are.
FIRST_PREFIX, LONGER = 5, 4
#: Bits of the bitmap of surviving prefixes, as a power of two.
SIEVE_LOG2 = 26
#: Rows that a task sums up before it hands them on.
ROWS_SUMMED = 2_000_000
#: Cells (terms x sources) that one task compares at once.
BLOCK_CELLS = 2_000_000

_NO_TERM = np.ones(256, dtype=bool)
_NO_TERM[65:91] = _NO_TERM[97:123] = _NO_TERM[128:] = False
_WHOLE = np.uint64(0xA5A5_1234_9E37_79B9)


def prefix_size(level: int) -> int:
    """Bytes of the prefixes that a pass counts."""
    return FIRST_PREFIX * LONGER**level


class Terms:
    """The terms of some texts that every pass so far has kept."""

    def __init__(self, texts: Texts, langs: np.ndarray, sieves: list[np.ndarray]):
        self.data = lower(texts.data)
        self.starts, self.ends, first = spans(texts, _NO_TERM)
        self.text = np.repeat(np.arange(len(texts)), np.diff(first))
        self.langs, self.hashed = langs, span_hasher(self.data)
        self.complete = np.zeros(len(self.starts), dtype=bool)
        for level, sieve in enumerate(sieves):
            at = self.keys(level) >> np.uint64(64 - SIEVE_LOG2)
            found = (sieve[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            self.keep(found | self.complete)
            self.complete = self.ends - self.starts <= prefix_size(level)

    def keep(self, chosen: np.ndarray) -> None:
        self.starts, self.ends, self.text, self.complete = (
            x[chosen] for x in (self.starts, self.ends, self.text, self.complete)
        )

    def keys(self, level: int) -> np.ndarray:
        """A hash of each term's language and prefix; a term that ends within the prefix differs from a longer one."""
        size = prefix_size(level)
        keys = self.hashed(self.starts, np.minimum(self.ends, self.starts + size))
        keys ^= np.where(self.ends - self.starts <= size, _WHOLE, np.uint64(0))
        return mix(keys + self.langs[self.text])


def documents_of(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct key, one place of it and the number of texts that have it; ``text`` must not decrease."""
    order = np.argsort(keys, kind="stable")
    keys, text = keys[order], text[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    other = new.copy()
    other[1:] |= text[1:] != text[:-1]
    first = np.flatnonzero(new)
    return order[first], np.add.reduceat(other.astype(np.int64), first) if len(first) else first


def summed(parts: Iterator[pa.Table], by: list[str], value: str) -> Iterator[pa.RecordBatch]:
    """Add up ``value`` by the columns ``by`` over as many rows as fit, to hand on fewer."""
    held: list[pa.Table] = []

    def total() -> list[pa.RecordBatch]:
        table = pa.concat_tables(held).group_by(by, use_threads=False).aggregate([(value, "sum")])
        return table.rename_columns([*by, value]).to_batches()

    for part in parts:
        held.append(part)
        if sum(map(len, held)) > ROWS_SUMMED:
            yield from total()
            held.clear()
    if held:
        yield from total()


def _prefix_counter(sieves) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the documents of every prefix of the level after ``sieves``; complete terms are spelled out."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        level = len(sieves.value)
        for batch in batches:
            langs = batch["lang_key"].to_numpy().view(np.uint64)
            for row, texts in text_pieces(batch["text"]):
                terms = Terms(texts, langs[row : row + len(texts)], sieves.value)
                terms.keep(~terms.complete)
                keys = terms.keys(level)
                place, documents = documents_of(keys, terms.text)
                starts, ends = terms.starts[place], terms.ends[place]
                longer = ends - starts > prefix_size(level)
                edges = np.stack([starts, np.where(longer, starts, ends)], axis=1).ravel()
                letters, at = expand(terms.data, edges, np.arange(0, len(edges), 2))
                spelled = pa.LargeStringArray.from_buffers(len(place), pa.py_buffer(at.astype(np.int64)), pa.py_buffer(letters))
                yield pa.table({"prefix": keys[place].view(np.int64), "term": spelled.cast(pa.string()), "documents": documents})

    return lambda batches: summed(counts(batches), ["prefix", "term"], "documents")


def frequent_prefixes(docs: DataFrame, least: int) -> tuple[list[np.ndarray], DataFrame]:
    """What stands in ``least`` documents of a language: a bitmap for each prefix length, and the complete terms.

    ``docs`` has text and lang_key; terms come as rows (prefix, term).  The
    driver receives bitmaps of fixed size only.
    """
    sc, sieves, terms, longer = docs.sparkSession.sparkContext, [], None, True
    slot = F.shiftrightunsigned("prefix", 64 - SIEVE_LOG2) + 1
    while longer:
        counted = docs.mapInArrow(_prefix_counter(sc.broadcast(sieves)), "prefix long, term string, documents long")
        documents = counted.groupBy("prefix", "term").agg(F.sum("documents").alias("documents"))
        frequent = cut_lineage(documents.where(F.col("documents") >= least).select("prefix", "term"))
        parts = (
            frequent.groupBy(F.bitmap_bucket_number(slot).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"), F.bool_or(F.col("term") == "").alias("longer"))
            .collect()
        )
        sieve = np.zeros((1 << SIEVE_LOG2) // 8, dtype=np.uint8)
        for part in parts:
            bits = np.frombuffer(part["bits"], dtype=np.uint8)
            sieve[(part["part"] - 1) * len(bits) : part["part"] * len(bits)] = bits
        sieves.append(sieve)
        longer = any(part["longer"] for part in parts)
        complete = frequent.where(F.col("term") != "")
        terms = complete if terms is None else terms.unionByName(complete)
    return sieves, terms


def _use_counter(sieves) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the uses of every term that passes all of ``sieves``, by language and source."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            langs, groups = (batch[c].to_numpy().view(np.uint64) for c in ("lang_key", "group_key"))
            for row, texts in text_pieces(batch["text"]):
                terms = Terms(texts, langs[row : row + len(texts)], sieves.value)
                terms.keep(terms.complete)
                keys = terms.keys(len(sieves.value) - 1).view(np.int64)
                yield pa.table({"group_key": groups[row + terms.text].view(np.int64), "prefix": keys, "uses": np.ones(len(keys), np.int64)})

    return lambda batches: summed(counts(batches), ["group_key", "prefix"], "uses")


def kept_terms(docs: DataFrame, groups: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Rows (lang, source, term, uses, lang_uses, first) of the terms that stand in ``least`` documents of their language.

    ``docs`` has text, lang_key and group_key; ``groups`` names the latter's
    lang and source.  ``first`` marks one row of each language's term.
    """
    sieves, terms = frequent_prefixes(docs.select("text", "lang_key"), least)
    counted = docs.mapInArrow(_use_counter(docs.sparkSession.sparkContext.broadcast(sieves)), "group_key long, prefix long, uses long")
    term = Window.partitionBy("prefix")
    return (
        counted.groupBy("group_key", "prefix")
        .agg(F.sum("uses").alias("uses"))
        .join(if_small(terms), "prefix")
        .withColumn("lang_uses", F.sum("uses").over(term))
        .withColumn("first", F.row_number().over(term.orderBy("group_key")) == 1)
        .join(if_small(groups), "group_key")
        .select("lang", "source", "term", "uses", "lang_uses", "first")
    )


def share(uses: str, total: str, terms: str) -> Column:
    """A term's share of all uses in billionths, rounded down, plus one; null where no term is kept."""
    whole = f"cast({SCALE} as decimal(10,0)) * cast({uses} + {ADDED} as decimal(20,0))"
    return F.expr(f"1 + ({whole}) div cast(nullif({total} + {ADDED} * {terms}, 0) as decimal(20,0))")


def _distances(block: pa.Table) -> pa.Table:
    """Sum of differences between all sources of a language over one block of terms.

    Rows without a term give a source's share of terms it never uses.
    """
    absent = block.filter(block["term"].is_null())
    present = block.filter(block["term"].is_valid())
    sources = absent["source"].combine_chunks()
    words = present["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(absent["share"].fill_null(0).to_numpy()[:, None], len(words.dictionary), axis=1)
    at = pc.index_in(present["source"], value_set=sources).to_numpy()
    shares[at, words.indices.to_numpy()] = present["share"].to_numpy()
    values = np.concatenate([np.abs(shares - own).sum(axis=1) for own in shares])
    n = len(sources)
    return pa.table(
        {
            "lang": pa.repeat(absent["lang"][0], n * n),
            "source": sources.take(pa.array(np.repeat(np.arange(n), n))),
            "item": sources.take(pa.array(np.tile(np.arange(n), n))),
            "value": pa.array(values, pa.int64()),
        }
    )


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    """Rows (lang, source, part, item, value, rank), the largest value of each source first."""
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS, shown: int = TERMS_SHOWN) -> DataFrame:
    """How far every source of a language is from every other, and the terms it uses more than its language.

    Rows (lang, source, part, item, value, rank): in part ``pair``, ``item`` is
    another source of the language and ``value`` the sum of differences between
    the shares of all kept terms, in billionths; in part ``term``, ``item`` is
    one of the ``shown`` terms whose share exceeds the language's the most.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    docs = docs.withColumns({"lang_key": F.xxhash64("lang"), "group_key": F.xxhash64("lang", "source")})
    named = cut_lineage(docs.select("lang", "source", "group_key").distinct())
    terms = cut_lineage(kept_terms(docs.select("text", "lang_key", "group_key"), named, least))
    langs = terms.groupBy("lang").agg(F.sum("uses").alias("lang_total"), F.count_if("first").alias("terms"))
    totals = terms.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    groups = cut_lineage(
        named.select("lang", "source")
        .join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .join(named.groupBy("lang").agg(F.count("source").alias("sources")), "lang")
        .fillna(0, ["total", "lang_total", "terms"])
        .withColumn("blocks", F.expr(f"1 + terms * sources div {BLOCK_CELLS}"))
    )
    used = terms.join(if_small(groups), ["lang", "source"]).withColumn("share", share("uses", "total", "terms"))

    above = used.select("lang", "source", F.col("term").alias("item"), (F.col("share") - share("lang_uses", "lang_total", "terms")).alias("value"))
    typical = _ranked(above.where("value > 0"), "term").where(F.col("rank") <= shown)

    absent = groups.select(
        "lang",
        "source",
        F.lit(None).cast("string").alias("term"),
        share("0", "total", "terms").alias("share"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
    )
    blocks = used.select("lang", "source", "term", "share", F.expr("pmod(xxhash64(term), blocks)").alias("block")).unionByName(absent)
    parts = blocks.groupBy("lang", "block").applyInArrow(_distances, "lang string, source string, item string, value long")
    apart = parts.where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return _ranked(apart, "pair").unionByName(typical)


def source_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of every language of the documents, and each source's typical terms."""
    return source_terms(read_input(spark, data_dir, "documents"))
