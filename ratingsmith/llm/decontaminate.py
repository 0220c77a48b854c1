"""Benchmark passages inside documents, found with a phrase index per shard of texts.

A window is a run of consecutive words of a benchmark item. Each task turns a
shard of its texts into symbols, one for each word that the benchmark has,
leaves out stretches too short for any window, and searches the shard's
:class:`~ratingsmith.llm.phrase_index.PhraseIndex` for all windows together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingsmith.functions.storage import new_work_dir, stored
from ratingsmith.llm.phrase_index import PhraseIndex
from ratingsmith.llm.text import (
    LETTER_WORDS,
    bounded_slices,
    join_texts,
    ranges,
    row_and,
    struct_of,
    word_bounds,
    word_hashes,
)

WINDOW_WORDS = 10
PASS_BYTES = 16 << 20
SHARD_BYTES = 8 << 20


@dataclass
class Windows:
    """The distinct windows of some benchmark items, as symbols of a sorted vocabulary."""

    vocabulary: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    item_ends: np.ndarray
    items: np.ndarray
    names: list[str | None]


def benchmark_windows(items: list[tuple], words: int = WINDOW_WORDS) -> Windows:
    """Windows of ``words`` words of each (id, text); a shorter text is one window, an empty one none."""
    data, begins = join_texts([(text or "").encode() for _, text in items])
    starts, _ = word_bounds(data, LETTER_WORDS)
    vocabulary, symbols = np.unique(word_hashes(data, starts, LETTER_WORDS, lower=True), return_inverse=True)
    first = np.searchsorted(starts, begins)
    counts = np.diff(np.append(first, len(starts)))
    windows = np.where(counts == 0, 0, np.maximum(1, counts - words + 1))
    item = np.repeat(np.arange(len(items)), windows)
    at = ranges(first, windows)
    lengths = np.minimum(words, counts)[item]
    places = np.minimum(at[:, None] + np.arange(words), max(0, len(symbols) - 1))
    rows = np.where(np.arange(words) < lengths[:, None], symbols[places] + 1 if len(symbols) else 0, 0)
    distinct, same = np.unique(rows, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([same.reshape(-1), item], axis=1), axis=0)
    item_ends = np.searchsorted(pairs[:, 0], np.arange(len(distinct)), side="right")
    names = [None if name is None else str(name) for name, _ in items]
    return Windows(vocabulary, distinct, (distinct > 0).sum(axis=1), item_ends, pairs[:, 1], names)


def _search(texts: list[bytes], windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, whether each word is hit, and (text, item) of every window that occurs."""
    data, begins = join_texts(texts)
    starts, _ = word_bounds(data, LETTER_WORDS)
    first = np.searchsorted(starts, begins)
    n_words = np.diff(np.append(first, len(starts)))
    hit, none = np.zeros(len(starts), dtype=bool), np.zeros(0, dtype=np.int64)
    if not len(windows.lengths) or not len(starts):
        return n_words, hit, none, none
    hashes = word_hashes(data, starts, LETTER_WORDS, lower=True)
    place = np.minimum(np.searchsorted(windows.vocabulary, hashes), len(windows.vocabulary) - 1)
    symbols = np.where(windows.vocabulary[place] == hashes, place + 1, 0)
    # Stretches of known words within one text, each long enough for a window.
    edge = np.zeros(len(symbols) + 1, dtype=bool)
    known = symbols > 0
    edge[1:-1] = known[1:] != known[:-1]
    edge[[0, -1]] = True
    edge[first[n_words > 0]] = True
    bounds = np.flatnonzero(edge)
    begin, length = bounds[:-1], np.diff(bounds)
    fit = known[begin] & (length >= windows.lengths.min())
    begin, length = begin[fit], length[fit]
    if not len(begin):
        return n_words, hit, none, none
    word = ranges(begin, length + 1)
    sequence = symbols[np.minimum(word, len(symbols) - 1)]
    sequence[np.cumsum(length + 1) - 1] = 0
    window, position = PhraseIndex(sequence).find(windows.symbols, windows.lengths)
    start = word[position]
    cover = np.bincount(start, minlength=len(starts) + 1) - np.bincount(
        start + windows.lengths[window], minlength=len(starts) + 1
    )
    hit = np.cumsum(cover)[:-1] > 0
    text = np.searchsorted(first, start, side="right") - 1
    found = np.unique(np.stack([text, window], axis=1), axis=0)
    item_starts = np.concatenate([[0], windows.item_ends[:-1]])
    counts = (windows.item_ends - item_starts)[found[:, 1]]
    items = windows.items[ranges(item_starts[found[:, 1]], counts)]
    return n_words, hit, np.repeat(found[:, 0], counts), items


def _search_pass(docs: DataFrame, text_col: str, windows: Broadcast) -> DataFrame:
    """``docs`` with ``n_words long``, ``hit array<int>`` (word numbers) and ``items array<string>``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in bounded_slices(batches, text_col, SHARD_BYTES):
            n_words, hit, text, item = _search(texts, windows.value)
            ends = np.cumsum(n_words)
            hits = np.flatnonzero(hit)
            owner = np.searchsorted(ends, hits, side="right")
            offsets = np.searchsorted(owner, np.arange(len(texts) + 1))
            names: list[set] = [set() for _ in texts]
            for k, i in zip(text.tolist(), item.tolist(), strict=True):
                names[k].add(windows.value.names[i])
            numbers = (hits - (ends - n_words)[owner]).astype(np.int32)
            columns = [
                pa.array(n_words, pa.int64()),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(numbers)),
                pa.array([sorted(x - {None}) for x in names], pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays([*rows.columns, *columns], [*rows.schema.names, "n_words", "hit", "items"])

    found = StructType.fromDDL("n_words long, hit array<int>, items array<string>")
    return docs.mapInArrow(search, StructType([*docs.schema.fields, *found.fields]))


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, keep: list[str], text_col: str = "text", pass_bytes: int = PASS_BYTES
) -> DataFrame:
    """``row`` (a struct of the ``keep`` columns), ``n_words``, ``hit`` and ``items`` for every row.

    ``hit`` has the numbers of the words inside any occurrence of a benchmark
    window, ``items`` the sorted ids, as strings, of the items they come from.
    Words are runs of digits, letters and non-ASCII characters; A-Z count as
    a-z. A null text has no words. Items with a null id hit words but are not
    listed. The benchmark is broadcast ``pass_bytes`` at a time: a larger one
    takes several passes over the texts, one after another.
    """
    spark = docs.sparkSession
    item = benchmark.select("item_id", "text")
    total = item.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = total // pass_bytes + 1
    rows = docs.select(struct_of(keep).alias("row"), F.col(text_col).alias("searched"))
    if passes > 1:
        staged = new_work_dir(spark, "documents")
        rows.withColumn("place", F.monotonically_increasing_id()).write.parquet(staged)
        rows = spark.read.parquet(staged)
    found = []
    for number in range(passes):
        part = item.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        windows = benchmark_windows([tuple(x) for x in part.collect()])  # about pass_bytes
        shared = spark.sparkContext.broadcast(windows)
        hits = _search_pass(rows, "searched", shared).drop("searched")
        if passes == 1:
            return hits
        if number:
            hits = hits.select("place", "hit", "items")
        found.append(stored(hits, "benchmark-hits"))
        shared.destroy()
    merged = found[0]
    for other in found[1:]:
        more = other.select("place", F.col("hit").alias("more_hit"), F.col("items").alias("more_items"))
        merged = merged.join(more, "place").select(
            "row",
            "place",
            "n_words",
            F.array_sort(F.array_union("hit", "more_hit")).alias("hit"),
            F.array_sort(F.array_union("items", "more_items")).alias("items"),
        )
    return merged.drop("place")


def describe_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` for every document."""
    return find_benchmark(docs, benchmark, ["doc_id"]).select(
        "row.doc_id",
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"),
    )


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with benchmark passages cut out of its texts; all rows and columns stay.

    Neighbouring and overlapping occurrences are cut as one span, from the
    first word's start to the last word's end.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in bounded_slices(batches, "text"):
            kept = [
                None if text is None else _without(raw, np.array(hit, dtype=np.int64))
                for text, raw, hit in zip(rows.column(1), texts, rows.column(2).to_pylist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(kept, pa.string())], ["row", "kept"])

    found = find_benchmark(docs, benchmark, docs.columns, text_col)
    texts = found.select("row", F.col("row").getField(text_col).alias("text"), "hit")
    cleaned = texts.mapInArrow(cut, row_and(texts, "kept string"))
    return cleaned.select(
        *[F.col("kept").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns]
    )


def _without(text: bytes, hit: np.ndarray) -> str:
    if not len(hit):
        return text.decode()
    starts, ends = word_bounds(np.frombuffer(text, dtype=np.uint8), LETTER_WORDS)
    new = np.flatnonzero(np.diff(hit, prepend=-2) > 1)
    last = np.append(new[1:], len(hit)) - 1
    pieces, at = [], 0
    for first, end in zip(starts[hit[new]].tolist(), ends[hit[last]].tolist(), strict=True):
        pieces.append(text[at:first])
        at = end
    return b"".join([*pieces, text[at:]]).decode()
