"""Removal of every word inside a passage that occurs more than once.

A window is a run of consecutive words. Its minimiser is the smallest hash
among its short word runs. Neighbouring windows mostly share their minimiser
and travel together, as one packed string, to the bucket that the minimiser
names; equal windows have equal minimisers and meet there. A bucket sorts its
windows to count them.

A sentence that stands in many texts would send all their strings to one
bucket. Word runs are therefore counted first, and a common one names a bucket
only for windows that have no other run; these go by a longer run instead. A
string that a slice of texts has more than once is repeated for certain: it
travels once, and the places where it stands are not sent to its bucket.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsmith.llm.text import (
    SPACED_WORDS,
    bounded_slices,
    join_texts,
    mix,
    ranges,
    row_and,
    struct_of,
    word_bounds,
    word_hashes,
)

WINDOW_WORDS = 35
MINIMISER_WORDS = 4
#: Length of the runs that name the bucket of a window made of common runs only.
LONG_RUN_WORDS = 20
BUCKETS_PER_PARTITION = 4
#: Word runs are counted by hash in this many classes, and these summed in so many ranges.
RUN_CLASSES = 1 << 20
CLASS_RANGES = 64
SLICE_BYTES = 8 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each place on; the last places are left out."""
    total, done = np.zeros(max(0, len(words) - length + 1), dtype=np.uint64), 0
    power, factor = mix(words), int(_FACTOR)
    size = 1
    while size <= length:  # ``power`` hashes runs of ``size`` words
        if length & size:
            total = total * np.uint64(factor) + power[done : done + len(total)]
            done += size
        power = power[:-size] * np.uint64(factor) + power[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)
    return mix(total)


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each place on."""
    size = 1
    low = values
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    rest = width - size
    return np.minimum(low[: len(low) - rest], low[rest:])


def _common_runs(docs: DataFrame, length: int, buckets: int) -> np.ndarray:
    """True for the classes of word runs that are too frequent to name a bucket, packed as bits.

    Each task sends its counts as a few compressed ranges of classes, and each
    range is summed as it arrives, so no step holds more than ``RUN_CLASSES`` counts.
    """
    size = RUN_CLASSES // CLASS_RANGES
    frequent = max(3.0, RUN_CLASSES / (32 * buckets))  # times the mean; the second is about half of a bucket's strings

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(RUN_CLASSES, dtype=np.int64)
        for _, texts in bounded_slices(batches, "text"):
            data, _ = join_texts(texts)
            starts, _ = word_bounds(data, SPACED_WORDS)
            runs = _run_hashes(word_hashes(data, starts, SPACED_WORDS), min(MINIMISER_WORDS, length))
            totals += np.bincount(_class_of(runs), minlength=RUN_CLASSES)
        squeeze = zstandard.ZstdCompressor(level=1).compress
        blobs = [squeeze(part.tobytes()) for part in totals.reshape(CLASS_RANGES, size)]
        yield pa.RecordBatch.from_arrays([pa.array(range(CLASS_RANGES), pa.int32()), pa.array(blobs, pa.binary())], ["range", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: defaultdict = defaultdict(lambda: np.zeros(size, dtype=np.int64))
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for number, blob in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                totals[number] += np.frombuffer(unpack(blob.as_py()), dtype=np.int64)
        bits = [np.packbits(n > frequent * n.mean()).tobytes() for n in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(bits, pa.binary())], ["range", "common"])

    counted = docs.select("text").mapInArrow(count_runs, "range int, counts binary")
    found = dict(counted.repartition("range").mapInArrow(add, "range int, common binary").collect())
    return np.frombuffer(b"".join(found.get(k, bytes(size // 8)) for k in range(CLASS_RANGES)), dtype=np.uint8)


def _class_of(runs: np.ndarray) -> np.ndarray:
    return ((runs >> np.uint64(1)) % np.uint64(RUN_CLASSES)).astype(np.int64)


def _minimisers(words: np.ndarray, length: int, common: np.ndarray) -> np.ndarray:
    """What names the bucket of the window from each place on; equal windows have equal ones."""
    short, long = min(MINIMISER_WORDS, length), min(LONG_RUN_WORDS, length)
    runs = _run_hashes(words, short)
    last_choice = np.uint64(1 << 63)  # common runs are larger than all others
    low = _smallest_ahead((runs >> np.uint64(1)) | (common[_class_of(runs)] * last_choice), length - short + 1)
    only_common = low >= last_choice
    if only_common.any():
        low = np.where(only_common, _smallest_ahead(_run_hashes(words, long), length - long + 1), low)
    return low


def pack_windows(texts: list[bytes], length: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows that share a minimiser: minimiser, text, first word in it, number of words, and the packed strings."""
    data, begins = join_texts([b" ".join(t.split()) for t in texts])
    starts, ends = word_bounds(data, SPACED_WORDS)
    first = np.searchsorted(starts, begins)
    n_words = np.diff(np.append(first, len(starts)))
    n_windows = np.maximum(0, n_words - length + 1)
    if not n_windows.any():
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none, []
    low = _minimisers(word_hashes(data, starts, SPACED_WORDS), length, common)
    window, text = ranges(first, n_windows), np.repeat(np.arange(len(texts)), n_windows)
    minimiser = low[window]
    new = np.ones(len(window), dtype=bool)
    new[1:] = (minimiser[1:] != minimiser[:-1]) | (text[1:] != text[:-1])
    head = np.flatnonzero(new)
    last = window[np.append(head[1:], len(window)) - 1] + length - 1
    raw = data.tobytes()
    packed = [raw[a:b] for a, b in zip(starts[window[head]].tolist(), ends[last].tolist(), strict=True)]
    return minimiser[head], text[head], window[head] - first[text[head]], last + 1 - window[head], packed


def repeated_windows(words: np.ndarray, ends: np.ndarray, copies: np.ndarray, length: int) -> np.ndarray:
    """Places in ``words`` (exact word numbers) where a window starts that occurs more than once.

    The words are those of several strings, which end at ``ends`` and stand in
    the corpus ``copies`` times.
    """
    sizes = np.diff(ends, prepend=0)
    n_windows = np.maximum(0, sizes - length + 1)
    place = ranges(ends - sizes, n_windows)
    weight = np.repeat(copies, n_windows)
    hashes = _run_hashes(words.astype(np.uint64), length)[place]
    order = np.argsort(hashes, kind="stable")
    place, weight, hashes = place[order], weight[order], hashes[order]
    same = hashes[1:] == hashes[:-1]
    left, right = place[:-1][same], place[1:][same]
    equal = np.ones(len(left), dtype=bool)
    for k in range(length):
        equal &= words[left + k] == words[right + k]
    if not equal.all():  # different windows with one hash: sort the windows themselves
        rows = words[place[:, None] + np.arange(length)]
        order = np.lexsort(rows.T)
        place, weight, rows = place[order], weight[order], rows[order]
        same = (rows[1:] == rows[:-1]).all(axis=1)
    group = np.cumsum(np.append(True, ~same)) - 1 if len(place) else place
    return np.sort(place[np.bincount(group, weight)[group] > 1])


def _pack(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """The strings of slices of texts by bucket, and the stretches of text already known to be repeated.

    A row has the distinct strings that a slice sends to a bucket. ``copies`` is
    1 for a string that the slice has once, which stands at the next of ``ids``,
    ``versions`` and ``firsts``, and 2 for one that it has more often. Rows without strings have the
    places of the latter, up to ``lasts``. They are spread over all buckets.
    """
    id_type = docs.schema["id"].dataType.simpleString()
    common = docs.sparkSession.sparkContext.broadcast(_common_runs(docs, length, buckets))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3).compress
        is_common = np.unpackbits(common.value).astype(bool)
        for rows, texts in bounded_slices(batches, "text", SLICE_BYTES):
            minimiser, text, first, size, packed = pack_windows(texts, length, is_common)
            if not packed:
                continue
            numbers: defaultdict = defaultdict(count().__next__)
            string = np.fromiter(map(numbers.__getitem__, packed), dtype=np.int64, count=len(packed))
            strings, again = list(numbers), np.bincount(string) > 1
            _, heads = np.unique(string, return_index=True)
            bucket = (minimiser % np.uint64(buckets)).astype(np.int64)
            order = heads[np.argsort(bucket[heads], kind="stable")]  # one place of each string, by bucket
            edges = np.append(np.flatnonzero(np.diff(bucket[order], prepend=-1)), len(order))
            blobs = [squeeze(b"\n".join([strings[k] for k in string[order[a:b]].tolist()])) for a, b in zip(edges, edges[1:])]
            once = order[~again[string[order]]]
            places = np.append(0, np.cumsum(~again[string[order]]))[edges]
            known = np.flatnonzero(again[string])

            def lists(at: np.ndarray, ends: np.ndarray) -> list[pa.Array]:
                values = [rows.column(0).take(pa.array(text[at])), rows.column(1).take(pa.array(text[at])), pa.array(first[at].astype(np.int32))]
                return [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), x) for x in values]

            copies = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(again[string[order]].astype(np.int8) + np.int8(1)))
            none = pa.nulls(len(blobs), pa.list_(pa.int32()))
            columns = [pa.array(bucket[order[edges[:-1]]].astype(np.int32)), pa.array(blobs, pa.binary()), copies, *lists(once, places), none]
            yield pa.RecordBatch.from_arrays(columns, _PACKED)
            if len(known):
                ends = np.array([0, len(known)])
                lasts = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array((first + size)[known].astype(np.int32)))
                anywhere = pa.array([int(minimiser[known[0]] ^ np.uint64(len(known))) % buckets], pa.int32())
                columns = [anywhere, pa.nulls(1, pa.binary()), pa.nulls(1, copies.type), *lists(known, ends), lasts]
                yield pa.RecordBatch.from_arrays(columns, _PACKED)

    return docs.select("id", "version", "text").mapInArrow(
        pack,
        f"bucket int, strings binary, copies array<byte>, ids array<{id_type}>, versions array<long>, firsts array<int>, lasts array<int>",
    )


_PACKED = ["bucket", "strings", "copies", "ids", "versions", "firsts", "lasts"]
_STRETCH = ["id", "version", "first", "last"]


def _count_bucket(rows: list[dict], length: int) -> pa.RecordBatch:
    """``id, version, first, last``: the stretches of words that repeated windows of one bucket cover."""
    unpack, numbers = zstandard.ZstdDecompressor().decompress, defaultdict(count().__next__)
    words, sizes = [], []
    for row in rows:
        strings = unpack(row["strings"].as_py())
        words.append(np.fromiter(map(numbers.__getitem__, strings.split()), dtype=np.int32))
        sizes += [x.count(b" ") + 1 for x in strings.split(b"\n")]
    ends = np.cumsum(sizes)
    copies = np.concatenate([row["copies"].values.to_numpy() for row in rows]).astype(np.int64)
    place = repeated_windows(np.concatenate(words), ends, copies, length)
    string = np.searchsorted(ends, place, side="right")
    place, string = place[copies[string] == 1], string[copies[string] == 1]  # the others are known already
    new = np.ones(len(place), dtype=bool)
    new[1:] = (string[1:] != string[:-1]) | (place[1:] > place[:-1] + length)
    head = np.flatnonzero(new)
    last = place[np.append(head[1:], len(place))[: len(head)] - 1] + length
    string = string[head]
    begin = (ends - np.array(sizes))[string]
    at = (np.cumsum(copies == 1) - 1)[string]
    ids, versions, firsts = (pa.concat_arrays([row[x].values for row in rows]).take(pa.array(at)) for x in ("ids", "versions", "firsts"))
    offset = firsts.to_numpy().astype(np.int64) - begin
    columns = [ids, versions, pa.array(place[head] + offset), pa.array(last + offset)]
    return pa.RecordBatch.from_arrays(columns, _STRETCH)


def repeated_stretches(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """``id, version, first, last``: word ranges of ``docs`` (id, version, text) covered by repeated windows."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_type = docs.schema["id"].dataType.simpleString()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                if not row["strings"].is_valid:
                    values = [row[x].values for x in ("ids", "versions", "firsts", "lasts")]
                    yield pa.RecordBatch.from_arrays([*values[:2], *(x.cast(pa.int64()) for x in values[2:])], _STRETCH)
                    continue
                if held and row["bucket"] != held[0]["bucket"]:
                    yield _count_bucket(held, length)
                    held = []
                held.append(row)
        if held:
            yield _count_bucket(held, length)

    packed = _pack(docs, length, BUCKETS_PER_PARTITION * partitions)
    return (
        packed.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(counted, f"id {id_type}, version long, first long, last long")
    )


def remove_repeated_passages(
    docs: DataFrame, keep: list[str], id_col: str = "doc_id", text_col: str = "text", length: int = WINDOW_WORDS
) -> DataFrame:
    """``row`` (a struct of the ``keep`` columns), ``n_words``, ``n_removed`` and ``kept`` for every row.

    A word goes if a window of ``length`` words covers it whose words also
    start anywhere else, in the same text or another, whichever comes first;
    repeated rows are copies of each other. ``kept`` joins the words that stay
    by one space. Words end at ASCII white space; a null text has none, and a
    text shorter than a window keeps all.
    """
    texts = docs.select(
        struct_of(keep).alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text")
    )
    stretches = repeated_stretches(texts, length).groupBy("id", "version").agg(
        F.collect_set(F.struct("first", "last")).alias("stretches")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, raw in bounded_slices(batches, "text"):
            kept, n_words, n_removed = [], [], []
            for text, gone in zip(raw, rows.column(2).to_pylist(), strict=True):
                words, parts, at = text.split(), [], 0
                n_words.append(len(words))
                for stretch in sorted(gone or (), key=lambda x: x["first"]):
                    parts += words[at : stretch["first"]]
                    at = max(at, stretch["last"])
                parts += words[at:]
                n_removed.append(len(words) - len(parts))
                kept.append(b" ".join(parts).decode())
            columns = [rows.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "n_words", "n_removed", "kept"])

    same = texts["id"].eqNullSafe(stretches["id"]) & (texts["version"] == stretches["version"])
    found = texts.join(stretches, same, "left").select("row", "text", "stretches")
    return found.mapInArrow(cut, row_and(found, "n_words long, n_removed long, kept string"))


def describe_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` for every document."""
    return remove_repeated_passages(docs, ["doc_id"]).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
