"""Byte-pair encoding and decoding by forced boundaries.

A byte pair that occurs inside no token of the vocabulary can never be merged
across.  Where a text has such a pair it is cut, each fragment is encoded on
its own, and the ids are concatenated.  Fragments are mostly single words, so
each distinct one is encoded once per task and looked up after that.

Three pairs are left uncut although no token holds them, because the
tokenizer's own word splitting looks across them: a pair whose first byte is
white space, one whose second byte is an apostrophe, and one that lies inside a
character.  The tokenizer's special strings are fragments of their own.

The vocabulary must be a byte-level one whose merges start from single bytes.
A null or empty text has no ids and decodes to the empty text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolab.config import read_input
from regiolab.llm.words import span_hasher, text_pieces

VOCABULARY = "byte_bpe_50k.json"
#: How a byte-level vocabulary splits a text into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Fragments of these characters (ASCII, and U+00C0 to U+04FF) mean the same to both tokenizer libraries.
USUAL = re.compile(rb"(?:[\x20-\x7E\n\t\r]|[\xC3-\xD3][\x80-\xBF])*")
#: Distinct fragments remembered per task; beyond it the memory starts afresh.
REMEMBERED = 400_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others follow from
    U+0100 on in byte order.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(other)}


class Codec:
    """A tokenizer file with its forced boundaries and its tokens' bytes."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        letters = byte_letters()
        special = {t["id"]: t["content"] for t in stated["added_tokens"]}
        plain = {i: bytes(letters[c] for c in word) for word, i in stated["model"]["vocab"].items() if i not in special}
        merged = [i for i, token in sorted(plain.items()) if len(token) > 1]
        merges = [m if isinstance(m, list) else m.split(" ") for m in stated["model"]["merges"]]
        if [stated["model"]["vocab"]["".join(m)] for m in merges] != merged:
            raise ValueError(f"{path}: the tokens of the vocabulary are not in the order of their merges")
        self.quick = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks={t: i for i, t in plain.items()}, special_tokens={})
        tokens = plain | {i: content.encode() for i, content in special.items()}
        self.special = re.compile(b"|".join(re.escape(c.encode()) for c in special.values()) or b"(?!)")
        size = max(tokens) + 1
        self.token_starts = np.concatenate([[0], np.cumsum([len(tokens.get(i, b"")) for i in range(size)])])
        self.token_bytes = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(size)), dtype=np.uint8)
        self.cut = self._forced(plain.values())
        self.forget()

    @staticmethod
    def _forced(tokens: Iterable[bytes]) -> np.ndarray:
        """For each byte pair, whether a text is certain to be cut between the two."""
        cut = np.ones((256, 256), dtype=bool)
        for token in tokens:
            for a, b in zip(token, token[1:]):
                cut[a, b] = False
        cut[[*b" \t\n\r\v\f", *range(0x1C, 0x20)], :] = False
        # White space beyond ASCII ends in one of these bytes.
        cut[0x80:0xC0, :] = False
        cut[:, ord("'")] = False
        cut[:, 0x80:0xC0] = False
        return cut.ravel()

    def forget(self) -> None:
        """Start the memory of fragments afresh: their hashes in order, and where each one's ids are."""
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode_fragment(self, fragment: bytes) -> list[int]:
        """The ids of one fragment; rare characters and special strings take the slower library."""
        if USUAL.fullmatch(fragment) and not self.special.search(fragment):
            return self.quick.encode_ordinary(fragment.decode())
        return self.tokenizer.encode(fragment.decode(), add_special_tokens=False).ids

    def _learn(self, hashes: np.ndarray, fragments: list[bytes]) -> None:
        found = [self.encode_fragment(f) for f in fragments]
        ends = self.starts[-1] + np.cumsum([len(x) for x in found])
        places = np.concatenate([self.places, len(self.starts) - 1 + np.arange(len(found))])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])
        self.starts = np.concatenate([self.starts, ends])
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.places = hashes[order], places[order]

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(0, len(self.hashes) - 1))
        return at, self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)

    def cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """All certain cuts of the texts, their bounds included, in order."""
        cuts = np.flatnonzero(self.cut[(data[:-1].astype(np.uint16) << np.uint16(8)) | data[1:]]) + 1
        spans = [m.span() for m in self.special.finditer(data.tobytes())]
        for start, end in spans:
            cuts = cuts[(cuts <= start) | (cuts >= end)]
        return np.unique(np.concatenate([cuts, bounds, *spans]).astype(np.int64))

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and each text's first position (one more at the end)."""
        if len(data) == 0:
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        if len(self.hashes) > REMEMBERED:
            self.forget()
        cuts = self.cuts(data, bounds)
        hashes, one, which = np.unique(span_hasher(data)(cuts[:-1], cuts[1:]), return_index=True, return_inverse=True)
        _, known = self._find(hashes)
        if not known.all():
            raw, new = data.tobytes(), one[~known]
            self._learn(hashes[~known], [raw[a:b] for a, b in zip(cuts[new].tolist(), cuts[new + 1].tolist(), strict=True)])
        ids, at = expand(self.ids, self.starts, self.places[self._find(hashes)[0]][which])
        first = at[np.searchsorted(cuts, bounds)]
        # Fragments are told apart by hash; that the ids spell the texts proves that none were mixed up.
        if self.decode(ids, first)[0] != data.tobytes():
            raise ValueError("two fragments share a hash")
        return ids, first

    def decode(self, ids: np.ndarray, first: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes of all texts, and each text's first byte (one more at the end)."""
        data, at = expand(self.token_bytes, self.token_starts, ids)
        return data.tobytes(), at[first]


def expand(values: np.ndarray, starts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``values[starts[k]:starts[k + 1]]`` for every k of ``which``; also where each begins."""
    lengths = (starts[1:] - starts[:-1])[which]
    at = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.arange(at[-1]) + np.repeat(starts[which] - at[:-1], lengths)], at


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a tokenizer file, loaded once per Python worker."""
    return Codec(path)


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_text(path: str):
    """A column function from text to the array of its token ids."""

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        ids, ends, total = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], 0
        for _, piece in text_pieces(texts):
            found, first = codec(path).encode(piece.data, piece.bounds)
            ids.append(found)
            ends.append(total + first[1:])
            total += len(found)
        return pa.ListArray.from_arrays(np.concatenate(ends).astype(np.int32), pa.array(np.concatenate(ids)))

    return encoded


def decode_ids(path: str):
    """A column function from an array of token ids to the text; broken characters become U+FFFD."""

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        out: list[str] = []
        for k in range(0, len(lists), 512):
            part = lists.slice(k, 512)
            lengths = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            first = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
            data, at = codec(path).decode(part.flatten().to_numpy(zero_copy_only=False), first)
            out += [data[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
        return pa.array(out, pa.string())

    return decoded


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids``; an existing column of that name is replaced."""
    return docs.withColumn("token_ids", encode_text(tokenizer_path(path))("text"))


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded_text``, the text that its ``token_ids`` spell."""
    return encoded.withColumn("decoded_text", decode_ids(tokenizer_path(path))("token_ids"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return decode_documents(encode_documents(docs)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )
