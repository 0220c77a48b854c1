"""Byte-level BPE encoding and decoding as a tree over each text.

A text is halved until the pieces are short. Short pieces are encoded
directly, and two neighbours are joined by encoding a window around their
border afresh. The window grows on both sides until it ends where a space
follows a non-space. No match of the split pattern ever runs across such a
place, and what a match looks at ends there too, so tokens outside the window
are those of the whole text. Decoding joins the bytes of both halves.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsmith.llm.text import bounded_slices

#: The split pattern that the rank files were made for.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
LEAF_CHARS = 4096


class TreeEncoder:
    """Encodes and decodes texts with byte-pair ranks; ids equal those of one pass."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int = LEAF_CHARS):
        import tiktoken

        self._codec = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._leaf = max(1, leaf_chars)

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, low: int, high: int) -> list[int]:
        if high - low <= self._leaf:
            return self._codec.encode_ordinary(text[low:high])
        middle = (low + high) // 2
        return self._join(
            text, low, middle, high, self._encode(text, low, middle), self._encode(text, middle, high)
        )

    def _join(
        self, text: str, low: int, middle: int, high: int, left: list[int], right: list[int]
    ) -> list[int]:
        direct = self._codec.encode_ordinary
        start, end = _cut_before(text, low, middle), _cut_after(text, middle, high)
        kept = len(left) - len(direct(text[start:middle]))
        skipped = len(direct(text[middle:end]))
        return left[:kept] + direct(text[start:end]) + right[skipped:]

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self._leaf:
            return self._codec.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _cut_before(text: str, low: int, middle: int) -> int:
    """The last place in (low, middle) where a space follows a non-space, else ``low``."""
    at = text.rfind(" ", low + 1, middle)
    while at > low and text[at - 1].isspace():
        at = text.rfind(" ", low + 1, at)
    return max(at, low)


def _cut_after(text: str, middle: int, high: int) -> int:
    """The first place in (middle, high) where a space follows a non-space, else ``high``."""
    at = text.find(" ", middle + 1, high)
    while at > 0 and text[at - 1].isspace():
        at = text.find(" ", at + 1, high)
    return at if at > 0 else high


def read_ranks(lines: list[bytes]) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of base64 text and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoder(ranks_path: str) -> TreeEncoder:
    with open(ranks_path, "rb") as lines:
        return TreeEncoder(read_ranks(lines.readlines()))


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_texts(
    docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, n_tokens long, ids binary``: one row per input row, in no order.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers. A
    null text counts as empty and has no tokens; repeated rows and null ids
    are kept as they are. The rank file must be at ``ranks_path`` on every
    executor.
    """
    path = ranks_path or default_ranks_path()
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for rows, texts in bounded_slices(batches, text_col):
            ids = [np.array(encoder.encode(t.decode()), dtype="<u4") for t in texts]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(map(len, ids), pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                [id_col, "n_tokens", "ids"],
            )

    return docs.select(id_col, text_col).mapInArrow(
        encode, f"`{id_col}` {id_type}, n_tokens long, ids binary"
    )


def decode_ids(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """The rows of :func:`encode_texts` with ``decoded binary``, the text's UTF-8 bytes."""
    path = ranks_path or default_ranks_path()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for rows, ids in bounded_slices(batches, "ids"):
            texts = [encoder.decode(np.frombuffer(x, dtype="<u4").tolist()) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(texts, pa.binary())], [*rows.schema.names, "decoded"]
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{fields}, decoded binary")


def round_trip_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: hashes of each text's ids and decoded bytes."""
    decoded = decode_ids(encode_texts(docs, ranks_path), ranks_path)
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
