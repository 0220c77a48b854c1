"""Near-duplicate documents by SimHash, found through counts of set bits per segment.

A fingerprint of 64 bits is mapped to the numbers of set bits in its 32
segments of two. The Manhattan distance of two such points is never above the
Hamming distance of the fingerprints, so fingerprints that differ in at most
three bits lie within three steps. The segments form six bands. Points within
three steps are equal in at least three bands, so they share one of 20 grid
cells each. Inside a cell the Manhattan distance is tested first and the
Hamming distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsmith.functions.storage import checkpoint, new_work_dir
from ratingsmith.llm.components import connected_components
from ratingsmith.llm.text import bounded_slices, mix, row_and, struct_of

SHINGLE_WORDS = 3
MAX_BITS = 3

_LOW_BITS = np.uint64(0x5555555555555555)
_ONE = np.uint64(1)


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of the text's word shingles: bits that are set in over half of their XXH64 hashes."""
    parts = text.lower().split()
    if not parts:
        return 0
    hashed = partial(xxhash.xxh64_intdigest, seed=42)
    shingles = map(b" ".join, zip(*(parts[k:] for k in range(words)))) if len(parts) >= words else [b" ".join(parts)]
    hashes = np.fromiter(map(hashed, shingles), dtype=np.uint64)
    counts = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 16):
        block = hashes[k : k + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def segment_counts(fingerprints: np.ndarray) -> np.ndarray:
    """Each two-bit segment's number of set bits, written as 00, 01 or 11.

    The Manhattan distance of two points is then the number of bits in which
    they differ.
    """
    shifted = fingerprints >> _ONE
    return ((fingerprints | shifted) & _LOW_BITS) | ((fingerprints & shifted & _LOW_BITS) << _ONE)


def _cell_masks(max_bits: int) -> list[int]:
    """Bits of the points that decide each kind of cell: three of the bands, whatever the distance."""
    bands = max_bits + 3
    edges = [64 * k // (2 * bands) * 2 for k in range(bands)] + [64]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [a | b | c for a, b, c in combinations(masks, 3)]


def _near_in_cell(members: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Links that connect all members connected by near pairs: one for each member found.

    Each member found is compared with those not found yet, so a large group
    of near copies is used up quickly and never gives all its pairs.
    """
    left = members
    while len(left) > 1:
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            block, front = front[:64], front[64:]
            close = np.bitwise_count(segment_counts(block)[:, None] ^ segment_counts(left)) <= max_bits
            close &= np.bitwise_count(block[:, None] ^ left) <= max_bits
            found = close.any(axis=0)
            if found.any():
                yield np.stack([left[found], block[close[:, found].argmax(axis=0)]])
                front, left = np.concatenate([front, left[found]]), left[~found]


def near_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``node, near``: links among distinct ``fingerprint`` values that differ in ``max_bits`` bits at most.

    The links connect exactly what all near pairs would connect.
    """
    masks = np.array(_cell_masks(max_bits), dtype=np.uint64)
    kinds = mix(np.arange(1, len(masks) + 1, dtype=np.uint64))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            cells = mix((segment_counts(values)[:, None] & masks) ^ kinds)
            columns = [cells.reshape(-1).view(np.int64), np.repeat(values, len(masks)).view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["cell", "fingerprint"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(cells: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            edges = np.flatnonzero(np.diff(cells, prepend=cells[:1] - 1, append=cells[-1:] + 1))
            shared = np.flatnonzero(np.diff(edges) > 1)
            found = [x for k in shared for x in _near_in_cell(values[edges[k] : edges[k + 1]], max_bits)]
            pairs = np.concatenate([np.zeros((2, 0), dtype=np.uint64), *found], axis=1).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["node", "near"])

        cells, values = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        for batch in batches:
            cells = np.concatenate([cells, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
            last = np.searchsorted(cells, cells[-1])  # this cell may go on in the next batch
            if last:
                yield links(cells[:last], values[:last])
                cells, values = cells[last:], values[last:]
        if len(cells):
            yield links(cells, values)

    placed = fingerprints.select("fingerprint").mapInArrow(place, "cell long, fingerprint long")
    return placed.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "node long, near long")


def fingerprints_of(docs: DataFrame, keep: list[str], text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``row`` (a struct of the ``keep`` columns) and ``fingerprint long`` for every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in bounded_slices(batches, "text"):
            values = np.array([fingerprint(t, words) for t in texts], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(values)], ["row", "fingerprint"])

    rows = docs.select(struct_of(keep).alias("row"), F.col(text_col).alias("text"))
    return rows.mapInArrow(hashed, row_and(rows, "fingerprint long"))


def _group(
    docs: DataFrame, keep: list[str], id_col: str, text_col: str, words: int, max_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Every row with its ``place`` (unique) and ``fingerprint``, and each fingerprint's ``root`` and ``component_id``.

    Groups are told apart by their root: two may have the same smallest id.
    """
    staged = new_work_dir(docs.sparkSession, "fingerprints")
    hashed = fingerprints_of(docs, keep, text_col, words).withColumn("place", F.monotonically_increasing_id())
    hashed.write.option("compression", "zstd").parquet(staged)
    rows = docs.sparkSession.read.parquet(staged)
    owners = checkpoint(rows.groupBy("fingerprint").agg(F.min(F.col("row").getField(id_col)).alias("least")))
    roots = connected_components(near_pairs(owners, max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = checkpoint(
        owners.join(roots, "fingerprint", "left").select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "least")
    )
    least = checkpoint(grouped.groupBy("root").agg(F.min("least").alias("component_id")))
    return rows, checkpoint(grouped.join(least, "root").select("fingerprint", "root", "component_id"))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id among all documents that can be
    reached through fingerprints that differ in ``max_bits`` bits at most, the
    row itself included. Texts without words have fingerprint 0 and are linked
    like any other; a null text has no words. Null ids are never the smallest
    unless there is no other.
    """
    rows, groups = _group(docs, [id_col], id_col, text_col, words, max_bits)
    return rows.join(groups, "fingerprint").select(F.col("row").getField(id_col).alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the smallest id.

    Null ids come last, and of rows with one id any may stay. Documents that
    share an id, or have none, are no copies for that: each group keeps a row.
    """
    rows, groups = _group(docs, docs.columns, id_col, text_col, words, max_bits)
    ids = rows.select("place", "fingerprint", F.col("row").getField(id_col).alias("id")).join(groups, "fingerprint")
    roots = ids.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "place"))["place"].alias("place"))
    kept = rows.join(roots.select("place"), "place", "left_semi")
    return kept.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])


def describe_near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id``, the fingerprint as 16 hex digits."""
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
