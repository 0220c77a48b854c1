"""Token ids of a corpus, written as compressed blocks in document order and read back.

A token table is a folder with two Parquet tables. ``frequencies`` has the one
frequency table that all blocks share. ``blocks`` has a row for each block of
whole documents: their ids and lengths, the encoded words, the checkpoints and
a checksum of the token ids. Blocks are independent, so Spark decodes them in
parallel, and :class:`~ratingsmith.llm.entropy_code.LaneCoder` can start at any
checkpoint inside one.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratingsmith.functions.storage import new_work_dir
from ratingsmith.llm.byte_pairs import SPLIT_PATTERN
from ratingsmith.llm.entropy_code import LaneCoder, frequency_table
from ratingsmith.llm.text import bounded_slices

END_OF_DOCUMENT = 0
BLOCK_IDS = 1 << 21
CACHED_CHARS = 5 << 20
WORDS_AT_ONCE = 4096

#: White space that the split pattern may take as one: before a space, three in a row, or two at the end.
_WIDE_GAP = re.compile(r"\s(?: |\s(?:\s|\Z))")
_SPLIT = regex.compile(SPLIT_PATTERN)


def _visible_bytes() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it prints, else from 256 on."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)).difference(printed))
    return {b: chr(b) for b in printed} | {b: chr(256 + k) for k, b in enumerate(hidden)}


_VISIBLE = _visible_bytes()


def byte_level_tokens(path: str) -> list[bytes]:
    """The bytes that each id of a byte-level ``tokenizers`` file stands for."""
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_file(path).get_vocab()
    number = {c: b for b, c in _VISIBLE.items()}
    words = [b""] * (max(vocabulary.values()) + 1)
    for token, k in vocabulary.items():
        words[k] = bytes([number[c] for c in token]) if all(c in number for c in token) else token.encode()
    return words


class PieceTokenizer:
    """Encodes texts with a ``tokenizers`` file, each distinct piece between spaces once.

    A byte-level tokenizer never joins a non-space to a space or line feed
    after it, so the pieces of a text with single ones can be encoded apart.
    Words that are not known yet go
    straight to the library's model. Other texts, and other kinds of
    tokenizer, go to the library whole. Pieces with ``cached_chars`` characters
    in all are remembered from one call to the next.
    """

    def __init__(self, path: str, cached_chars: int = CACHED_CHARS):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import CharDelimiterSplit

        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        splitter = parts.get("pre_tokenizer") or {}
        self._pieces = parts.get("normalizer") is None and splitter.get("type") == "ByteLevel"
        self._pieces = self._pieces and not splitter.get("add_prefix_space") and splitter.get("use_regex", True)
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        # The same model for words that are spelled in visible characters, one a line.
        self._unsplit = Tokenizer(self._tokenizer.model)
        self._unsplit.pre_tokenizer = CharDelimiterSplit("\n")
        vocabulary = self._unsplit.get_vocab()
        # Without a token for every byte, some would be left out and ids could not be told apart by length.
        self._pieces = self._pieces and vocabulary.keys() >= set(_VISIBLE.values())
        if self._pieces:
            self._lengths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
            self._lengths[list(vocabulary.values())] = [len(x) for x in vocabulary]
        self._known: dict[str, bytes] = {}
        self._chars = 0
        self._cached_chars = cached_chars
        self.size = self._tokenizer.get_vocab_size()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if not self._pieces:
            return self._library(texts)
        parts = [[t] if _WIDE_GAP.search(t) else t.replace("\n", " \n").split(" ") for t in texts]
        heads = self._library([x[0] for x in parts])
        new = set().union(*(x[1:] for x in parts)).difference(self._known)
        self._known.update(self._learn(new))
        find = self._known.__getitem__
        found = [head + b"".join(map(find, x[1:])) for head, x in zip(heads, parts, strict=True)]
        size = sum(map(len, new))
        if self._chars + size > self._cached_chars:
            for piece in new:
                del self._known[piece]
        else:
            self._chars += size
        return found

    def _library(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _learn(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of each piece: after a space, unless it starts with a line feed."""
        split, known = _SPLIT.findall, self._known
        cut = {x: split(x if x[:1] == "\n" else f" {x}") for x in pieces if not x.isalpha()}
        words = set().union(*cut.values())
        ids = {x: known[x[1:]] for x in words if x[0] == " " and x[1:] in known}
        new = list(words.difference(ids).union([f" {x}" for x in pieces.difference(cut)]))
        for k in range(0, len(new), WORDS_AT_ONCE):
            ids.update(self._model(new[k : k + WORDS_AT_ONCE]))
        return {x: b"".join([ids[w] for w in cut[x]]) if x in cut else ids[f" {x}"] for x in pieces}

    def _model(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids; words are not split any further."""
        spelled = [x.encode().decode("latin-1").translate(_VISIBLE) for x in words]
        ids = self._unsplit.encode_batch_fast(["\n".join(spelled)], add_special_tokens=False)[0].ids
        ids = np.array(ids, dtype="<u4")
        ends = np.searchsorted(np.cumsum(self._lengths[ids]), np.cumsum([len(x) for x in spelled])) + 1
        data, ends = ids.tobytes(), [0, *(4 * ends).tolist()]
        return zip(words, [data[a:b] for a, b in pairwise(ends)], strict=True)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> PieceTokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceTokenizer(path)


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, packed binary``: each text's ids and the end id, as Zstandard frames."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = _tokenizer(tokenizer_path), np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        kind = "<u2" if tokenizer.size <= 1 << 16 else "<u4"
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for rows, texts in bounded_slices(batches, text_col):
            ids = (np.frombuffer(x + end, dtype="<u4") for x in tokenizer.encode([t.decode() for t in texts]))
            packed = pa.array([squeeze(x.astype(kind).tobytes()) for x in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column(0), packed], ["doc_id", "packed"])

    return docs.select(id_col, text_col).mapInArrow(encode, f"doc_id {id_type}, packed binary")


def write_token_table(
    docs: DataFrame, path: str, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text of ``docs`` and write a token table at ``path``, in ascending id order.

    A null text is empty and still gets its end id. Rows with a null id come
    first; rows with equal ids follow each other in no fixed order. An empty
    ``docs`` gives an empty table.
    """
    spark = docs.sparkSession
    tokenizer_path = tokenizer_path or default_tokenizer_path()
    size = _tokenizer(tokenizer_path).size
    kind = "<u2" if size <= 1 << 16 else "<u4"
    staged = new_work_dir(spark, "tokens")
    tokenize(docs, tokenizer_path, id_col, text_col).write.parquet(staged)
    tokens = spark.read.parquet(staged)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, seen = zstandard.ZstdDecompressor().decompress, np.zeros(size, dtype=np.int64)
        for _, frames in bounded_slices(batches, "packed"):
            seen += np.bincount(np.frombuffer(b"".join(map(unpack, frames)), dtype=kind), minlength=size)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["id", "n"])

    counted = tokens.select("packed").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts = np.zeros(size, dtype=np.int64)
    for row in counted.collect():  # one row for each id of the vocabulary at most
        counts[row["id"]] = row["n"]
    slots = frequency_table(counts)
    spark.createDataFrame([(slots.tolist(),)], "slots array<long>").write.parquet(f"{path}/frequencies")
    table = spark.sparkContext.broadcast(slots)
    id_type = tokens.schema["doc_id"].dataType.simpleString()

    schema = (
        f"part int, block int, doc_ids array<{id_type}>, lengths array<long>, n_ids long, words binary, "
        "states binary, offsets array<long>, checksum long"
    )
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, coder = TaskContext.get().partitionId(), LaneCoder(table.value)
        for number, (names, texts) in enumerate(_whole_documents(batches, kind)):
            ids = np.concatenate(texts)
            words, states, offsets = coder.encode(ids)
            cells = [
                [part], [number], [names], [[len(x) for x in texts]], [len(ids)], [words.tobytes()],
                [states.tobytes()], [offsets.tolist()], [zlib.crc32(ids.astype("<u4").tobytes())],
            ]
            columns = [pa.array(x, f.type) for x, f in zip(cells, fields, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, fields.names)

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, schema).write.parquet(f"{path}/blocks")


def _whole_documents(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Document ids and token ids, in order, until a block is full."""
    unpack = zstandard.ZstdDecompressor().decompress
    names, texts, n = [], [], 0
    for rows, frames in bounded_slices(batches, "packed"):
        for name, frame in zip(rows.column(0).to_pylist(), frames, strict=True):
            names.append(name)
            texts.append(np.frombuffer(unpack(frame), dtype=kind))
            n += len(texts[-1])
            if n >= BLOCK_IDS:
                yield names, texts
                names, texts, n = [], [], 0
    if names:
        yield names, texts


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start long, n_tokens long, ids binary``: a row for each document of a token table.

    ``start`` counts the ids of all documents before it. ``ids`` are
    little-endian unsigned 32-bit integers, the end id included. A block whose
    ids don't match its checksum raises ``ValueError``.
    """
    slots = np.array(spark.read.parquet(f"{path}/frequencies").first()["slots"])
    table = spark.sparkContext.broadcast(slots)
    blocks = spark.read.parquet(f"{path}/blocks")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start")
    )
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("block_start"))
    starts = starts.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("start"))
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = LaneCoder(table.value)
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                states = np.frombuffer(row["states"].as_py(), dtype=np.uint64)
                offsets = np.array(row["offsets"].as_py(), dtype=np.int64)
                words = np.frombuffer(row["words"].as_py(), dtype=np.uint32)
                ids = coder.decode(row["n_ids"].as_py(), words, states.reshape(len(offsets), -1), offsets).astype("<u4")
                if zlib.crc32(data := ids.tobytes()) != row["checksum"].as_py():
                    raise ValueError(f"block {row['block']} of part {row['part']} is damaged")
                lengths = np.array(row["lengths"].as_py(), dtype=np.int64)
                ends = np.cumsum(lengths)
                texts = pa.array([data[4 * (e - n) : 4 * e] for e, n in zip(ends, lengths, strict=True)], pa.binary())
                first = pa.array(row["start"].as_py() + ends - lengths)
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, first, pa.array(lengths), texts], ["doc_id", "start", "n_tokens", "ids"]
                )

    return blocks.join(starts, ["part", "block"]).mapInArrow(
        decode, f"doc_id {id_type}, start long, n_tokens long, ids binary"
    )


def stored_documents(docs: DataFrame, path: str, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: write a token table at ``path`` and describe what it holds."""
    write_token_table(docs, path, tokenizer_path)
    return read_token_table(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
