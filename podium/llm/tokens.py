"""Byte-level BPE encoding and decoding as streaming transducers.

A byte-level BPE file holds a merge list. Which tokens a text gets depends, at any point, only on
a bounded stretch of text that follows: a merge can be pre-empted only by a merge of higher rank
that takes part of its right side, and so on up the ranks. `lookahead` computes that bound from
the merge list. The encoder feeds bytes through a window of a few such bounds, emits tokens once
they lie far enough behind the window's end, and keeps no more than the window. The decoder turns
tokens into bytes and bytes into text as they come, holding back at most an unfinished character.

Texts are first cut into pieces (words with the space before them, numbers, punctuation, white
space) across which no merge reaches. Short pieces repeat a lot, so each worker remembers them.

Defined results: null text counts as empty; empty text has no tokens; a special token's own string
in a text becomes that token; all other columns pass through unchanged.
"""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.tables import read

#: Contractions, words, numbers, other signs (each with one space before it) and white space.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
          r"|\s+(?!\S)|\s+")
REMEMBERED = 400_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: printable Latin-1 signs for
    themselves, the other bytes for the code points from 256 on, in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after a token's end that can still decide whether the token stands.

    For each merge (u, v): v itself must be present, and it may lose its end to a merge of higher
    rank whose left side ends v, which in turn needs its right side, and so on.
    """
    right_part = {u + v: v for u, v in merges}
    longest: dict[bytes, int] = {}
    most = 1
    for u, v in merges:
        reach, end = len(v), v
        while end is not None:
            reach = max(reach, len(v) + longest.get(end, 0))
            end = right_part.get(end)
        longest[u] = max(longest.get(u, 0), reach)
        most = max(most, reach)
    return most


class Vocabulary:
    """Merges, token ids and special tokens of one byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()

        def raw(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        merges = [(raw(a), raw(b)) for a, b in pairs]
        self.ranks = {pair: k for k, pair in enumerate(merges)}
        self.lookahead = lookahead(merges)
        self.bytes = {i: t for t, i in self.ids.items()}
        self.bytes |= {i: t.encode() for t, i in self.special.items()}


def merged(data: bytes, ranks: dict[tuple[bytes, bytes], int]) -> list[bytes]:
    """Tokens of a short stretch: apply the lowest-ranked merge present until none is left."""
    parts = [data[i:i + 1] for i in range(len(data))]
    none = len(ranks)
    order = [ranks.get(pair, none) for pair in zip(parts, parts[1:])]
    while order and (best := min(order)) < none:
        k = 0
        while k < len(order):
            if order[k] == best:
                parts[k:k + 2] = [parts[k] + parts[k + 1]]
                del order[k]
                if k:
                    order[k - 1] = ranks.get((parts[k - 1], parts[k]), none)
                if k < len(order):
                    order[k] = ranks.get((parts[k], parts[k + 1]), none)
            else:
                k += 1
    return parts


class Encoder:
    """Streaming transducer from the bytes of one piece to its tokens."""

    def __init__(self, vocabulary: Vocabulary, window: int | None = None):
        self._ranks = vocabulary.ranks
        self._reach = vocabulary.lookahead
        self._window = max(window or 0, 4 * self._reach)
        self._held = b""

    def feed(self, data: bytes) -> Iterator[bytes]:
        self._held += data
        while len(self._held) > self._window:
            stretch, done = self._held[:self._window], 0
            for token in merged(stretch, self._ranks):
                if done + len(token) > self._window - self._reach:
                    break
                done += len(token)
                yield token
            self._held = self._held[done:]

    def finish(self) -> Iterator[bytes]:
        yield from merged(self._held, self._ranks)
        self._held = b""


class Codec:
    """Encodes whole texts to packed little-endian 32-bit ids, and decodes them."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self._pieces = regex.compile(PIECES)
        self._special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.vocabulary.special, key=len,
                                                    reverse=True))) + ")"
            if self.vocabulary.special else r"(?!)")
        self._known: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        encoder, ids, data = Encoder(self.vocabulary), self.vocabulary.ids, piece.encode()
        found: list[int] = []
        for k in range(0, len(data), 4096):
            found.extend(ids[t] for t in encoder.feed(data[k:k + 4096]))
        found.extend(ids[t] for t in encoder.finish())
        packed = np.array(found, "<u4").tobytes()
        if len(piece) <= 64:
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            self._known[piece] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        known, out = self._known, []
        for part in self._special.split(text or ""):
            if part in self.vocabulary.special:
                out.append(np.uint32(self.vocabulary.special[part]).tobytes())
            else:
                out.extend(known.get(p) or self._piece(p) for p in self._pieces.findall(part))
        return b"".join(out)

    def forget(self) -> None:
        """Release the remembered pieces, since workers outlive their tasks."""
        self._known.clear()

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Text as it becomes certain; malformed bytes become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        table = self.vocabulary.bytes
        ids = list(ids)
        for k in range(0, len(ids), 65536):
            yield state.decode(b"".join([table[i] for i in ids[k:k + 65536]]))
        yield state.decode(b"", final=True)


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """One codec per worker process and file."""
    return Codec(path)


def default_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(docs: DataFrame, path: str, column: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as packed little-endian 32-bit integers. `path` is
    the vocabulary file, present on every machine."""
    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return texts.map(codec(path).encode)

    return docs.withColumn(column, encoded("text"))


def decode(frame: DataFrame, path: str, ids: str = "token_ids",
           column: str = "decoded") -> DataFrame:
    """Add the text that packed token ids stand for."""
    @F.pandas_udf("string")
    def decoded(packed: pd.Series) -> pd.Series:
        own = codec(path)
        return packed.map(lambda p: "".join(own.decode(np.frombuffer(p, "<u4").tolist())))

    return frame.withColumn(column, decoded(ids))


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document: number of tokens and digests of the ids and of the text decoded from them.
    Each text is encoded, decoded and digested before the next, so none of it leaves the task."""
    path = path or default_file()

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digests(texts: pa.Array) -> pa.Array:
        own, rows = codec(path), []
        for text in texts:
            ids, decoded = own.encode(text.as_py()), sha256()
            for part in own.decode(np.frombuffer(ids, "<u4").tolist()):
                decoded.update(part.encode())
            rows.append((len(ids) // 4, sha256(ids).hexdigest(), decoded.hexdigest()))
        own.forget()
        n_tokens, of_ids, of_text = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n_tokens, pa.int64()), pa.array(of_ids, pa.string()),
             pa.array(of_text, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("found")).select("doc_id", "found.*")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of every document, with the vocabulary that TOKENIZER_DIR holds."""
    return token_digests(read(spark, folder, "documents"))
