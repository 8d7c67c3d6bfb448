"""Encoding and decoding with a SentencePiece vocabulary of merged pieces.

Merging starts from single characters and always joins the neighbours whose
joint piece scores highest.  The same tokens are found from left to right: take
the longest piece that starts here (all of them come from one Aho-Corasick
pass), and accept it if it is compatible with the token before, that is, if
merging the two pieces' characters gives exactly these two.  Otherwise try the
next shorter piece, and if none is left, go back one token.  A position that was
given up is marked in a bitfield and never entered again, because what leads up
to it is always the same.  A text whose neighbouring tokens are all compatible
is the merged one.

Texts are cut wherever two bytes meet that stand together in no piece, since
nothing merges across them: before spaces and around most punctuation.  A task
encodes each distinct fragment once and looks it up after that.  Fragments are told apart by a 64-bit hash, and decoding every batch
again proves that none were mixed up.

A null or empty text has no ids and decodes to the empty text.  Characters
beyond the vocabulary become one id for each of their UTF-8 bytes.  The
character U+2581 means a space to such a vocabulary and comes back as one.
Texts of any length are encoded whole.  Other columns are passed on, except
that ``piece_ids`` and ``decoded_text`` are replaced where they exist; an empty
table stays empty.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolab.config import read_input
from regiolab.llm.bpe import expand
from regiolab.llm.words import span_hasher, text_pieces

VOCABULARY = "piece_bpe_32k.model"
#: How the vocabulary writes a space.
SPACE = "▁"
#: Distinct fragments and token pairs remembered per task; beyond it the memory starts afresh.
REMEMBERED = 1_000_000
#: Stands before the first token; no character has this code point.
NOTHING = ~(1 << 24)


class Pieces:
    """The pieces of a vocabulary and the tokens that merging makes of a string.

    Tokens are piece ids; a character without a piece is the complement of
    its code point and never merges.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.names = {i: model.id_to_piece(i) for i in ids if i not in special}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.ids = {name: i for i, name in self.names.items()}
        self.scores = {name: model.get_score(i) for name, i in self.ids.items()}
        if model.normalize(" Ａ  b ") != f"{SPACE * 2}Ａ{SPACE * 2}b{SPACE}" or len(self.bytes) < 256:
            raise ValueError(f"{path}: texts must be left as they are and unknown characters split into bytes")
        if any(c not in self.ids for name in self.ids for c in name):
            raise ValueError(f"{path}: every character of a piece must be a piece")
        self.search = ahocorasick.Automaton()
        for name, i in self.ids.items():
            self.search.add_word(name, (len(name) - 1, i))
        self.search.make_automaton()
        #: For each piece, the longest other piece that it starts with.
        self.shorter = {
            i: next((self.ids[name[:k]] for k in range(len(name) - 1, 0, -1) if name[:k] in self.ids), None)
            for name, i in self.ids.items()
        }
        self.sizes = [len(self.names.get(i, "")) for i in ids]
        #: Which tokens may follow which, as far as asked.
        self.pairs: dict[tuple[int, int], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Join neighbours by highest score, the leftmost first among equals, until no joint piece exists."""
        parts = list(text)
        while len(parts) > 1:
            joint = [(-self.scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not joint:
                break
            k = min(joint)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def compatible(self, before: int, token: int) -> bool:
        """Whether merging keeps the two tokens apart and each of them whole; NOTHING stands for no token before."""
        if len(self.pairs) > REMEMBERED:
            self.pairs.clear()
        if token < 0:
            kept = True
        else:
            names = [self.names[t] for t in (before, token) if t >= 0]
            kept = self.merge("".join(names)) == names
        self.pairs[before, token] = kept
        return kept

    def tokens(self, text: str) -> list[int]:
        """The tokens of ``text``, in which spaces are written as in the vocabulary."""
        longest = [~ord(c) for c in text]
        # Matches end further and further on, so the last one of a start is its longest.
        for end, (back, token) in self.search.iter(text):
            longest[end - back] = token
        sizes, pairs, found = self.sizes, self.pairs, [NOTHING]
        at, size, failed = 0, len(text), bytearray(len(text) // 8 + 1)
        while at < size:
            token = longest[at]
            while True:
                end = at + (sizes[token] if token >= 0 else 1)
                fits = not failed[end >> 3] >> (end & 7) & 1 and pairs.get((found[-1], token))
                if fits is None:
                    fits = self.compatible(found[-1], token)
                if fits:
                    break
                while (token := self.shorter.get(token)) is None:
                    # Nothing fits here: give this position up and shorten the token before it.
                    failed[at >> 3] |= 1 << (at & 7)
                    token = found.pop()
                    at -= sizes[token] if token >= 0 else 1
            found.append(token)
            at = end
        return found[1:]

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``, characters without a piece split into bytes."""
        ids: list[int] = []
        for token in self.tokens(text):
            ids += [token] if token >= 0 else [self.bytes[b] for b in chr(~token).encode()]
        return ids


class Memory:
    """Encodes many texts at once; fragments met before are looked up."""

    def __init__(self, path: str):
        self.pieces = Pieces(path)
        spelled = {i: name.replace(SPACE, " ").encode() for i, name in self.pieces.names.items()}
        spelled |= {i: bytes([b]) for b, i in self.pieces.bytes.items()}
        size = max(spelled) + 1
        self.spelled_at = np.concatenate([[0], np.cumsum([len(spelled.get(i, b"")) for i in range(size)])])
        self.spelled = np.frombuffer(b"".join(spelled.get(i, b"") for i in range(size)), dtype=np.uint8)
        #: For each two bytes, whether a text may be cut between them; never inside a character.
        self.apart = np.ones((256, 256), dtype=bool)
        self.apart[:, 0x80:0xC0] = False
        for name in spelled.values():
            self.apart[list(name[:-1]), list(name[1:])] = False
        self.forget()

    def forget(self) -> None:
        """Start afresh: hashes of fragments in order, where each one's ids are, and the ids."""
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def learn(self, hashes: np.ndarray, fragments: list[bytes]) -> None:
        """Encode new fragments."""
        found = [self.pieces.encode(f.decode().replace(" ", SPACE)) for f in fragments]
        places = np.concatenate([self.places, len(self.starts) - 1 + np.arange(len(found))])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(x) for x in found])])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes)
        self.hashes, self.places = hashes[order], places[order]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and each text's first position (one more at the end)."""
        if len(data) == 0:
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        if len(self.hashes) > REMEMBERED:
            self.forget()
        cuts = np.union1d(np.flatnonzero(self.apart[data[:-1], data[1:]]) + 1, bounds)
        hashes, one, which = np.unique(span_hasher(data)(cuts[:-1], cuts[1:]), return_index=True, return_inverse=True)
        new = np.isin(hashes, self.hashes, assume_unique=True, invert=True)
        if new.any():
            raw, at = data.tobytes(), one[new]
            self.learn(hashes[new], [raw[a:b] for a, b in zip(cuts[at].tolist(), cuts[at + 1].tolist(), strict=True)])
        ids, at = expand(self.ids, self.starts, self.places[np.searchsorted(self.hashes, hashes)][which])
        first = at[np.searchsorted(cuts, bounds)]
        if not np.array_equal(self.decode(ids, first)[0], data):
            raise ValueError("two fragments share a hash")
        return ids, first

    def decode(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts, and each text's first byte (one more at the end)."""
        data, at = expand(self.spelled, self.spelled_at, ids)
        return data, at[first]


@lru_cache(maxsize=2)
def memory(path: str) -> Memory:
    """The vocabulary of a file, loaded once per Python worker."""
    return Memory(path)


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_pieces(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` with ``piece_ids``, the ids of the column text."""
    path = vocabulary_path(path)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        ids, ends, total = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], 0
        for _, piece in text_pieces(texts):
            found, first = memory(path).encode(piece.data, piece.bounds)
            ids.append(found)
            ends.append(total + first[1:])
            total += len(found)
        return pa.ListArray.from_arrays(np.concatenate(ends).astype(np.int32), pa.array(np.concatenate(ids)))

    # Every text gets a space in front, so that its first word has the pieces of any other.
    spaced = F.when(F.col("text") != "", F.concat(F.lit(" "), F.replace("text", F.lit(SPACE), F.lit(" "))))
    return docs.withColumn("piece_ids", encoded(spaced))


def decode_pieces(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded_text``, the text that its ``piece_ids`` spell; broken characters become U+FFFD."""
    path = vocabulary_path(path)

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        out: list[str] = []
        for k in range(0, len(lists), 512):
            part = lists.slice(k, 512)
            first = np.concatenate([[0], np.cumsum(part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
            data, at = memory(path).decode(part.flatten().to_numpy(zero_copy_only=False), first.astype(np.int64))
            raw = data.tobytes()
            # The space in front goes again.
            starts = [a + raw.startswith(b" ", a, b) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            out += [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts, at[1:].tolist(), strict=True)]
        return pa.array(out, pa.string())

    return encoded.withColumn("decoded_text", decoded("piece_ids"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id count and digests of the ids and of the decoded text for every document."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return decode_pieces(encode_pieces(docs)).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("piece_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )
