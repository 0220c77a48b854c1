"""How much more a text looks like chosen texts than like the whole corpus.

Two n-gram models of the same order, smoothing and vocabulary are counted over
all texts: one over the chosen ones, one over everything. The mean difference
of their losses per token, against that of the whole corpus, is a text's score;
below zero, the text is nearer to the chosen ones than the corpus is. Tokens are words, numbers and punctuation marks, and every
n-gram of every text counts, so the models grow with the corpus.

No task holds a whole model. Texts are dealt out in slices. A slice sends each
of its n-grams once, with its counts, to the bucket of that n-gram's number,
and the bucket answers with the counts over the corpus for those that other
slices have too. The texts of a slice are then scored from the answers.
"""

from __future__ import annotations

import bz2
from collections.abc import Iterator
from struct import pack, unpack_from

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ratingsmith.functions.storage import new_work_dir
from ratingsmith.llm.text import SPACED_WORDS, bounded_slices, join_texts, mix, word_hashes

ORDER = 3
SMOOTHING = 4.0
#: Of ten billion n-grams, about one in a hundred thousand shares its number with another.
GRAM_BITS = 50
BUCKETS_PER_PARTITION = 4
BITMAP_BYTES = 4096
BROADCAST_BYTES = 64 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_ALNUM = np.zeros(256, dtype=bool)
for _first, _last in (b"09", b"AZ", b"az"):
    _ALNUM[_first : _last + 1] = True
_TWO_BYTES = np.zeros(256, dtype=bool)
_TWO_BYTES[0xC0:0xE0] = True
_ALONE = SPACED_WORDS & ~_ALNUM
_ALONE[0x80:0xE0] = False


def token_starts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts in one array, where their tokens start, and how many each text has.

    A token is a run of digits, ASCII letters (A-Z count as a-z) and two-byte
    characters, such as accented, Greek or Cyrillic letters, or any other
    single character: a punctuation mark, or one of a script without spaces.
    """
    data, begins = join_texts(texts)
    first_byte = _ALNUM[data] | _TWO_BYTES[data]
    after_word = np.zeros(len(data), dtype=bool)
    after_word[1:] = _ALNUM[data[:-1]]
    after_word[2:] |= _TWO_BYTES[data[:-2]]
    starts = np.flatnonzero(_ALONE[data] | (first_byte & ~after_word))
    counts = np.diff(np.append(np.searchsorted(starts, begins), len(starts)))
    return data, starts, counts


def tokens_in(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each token of the texts, one text after another, and the count of each text."""
    data, starts, counts = token_starts(texts)
    return word_hashes(data, starts, SPACED_WORDS, lower=True), counts


def grams_in(tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of 1 to ``ORDER`` tokens that end at each place, the place before it, and its text.

    Each text ends with ``ORDER - 1`` closing marks, and the place before its
    first token is its last mark. So every text starts after the same marks,
    and an n-gram occurs as often as it is the context of a token.
    """
    text = np.repeat(np.arange(len(counts)), counts + ORDER - 1)
    ends = np.cumsum(counts + ORDER - 1)
    before = np.arange(len(text)) - 1
    before[ends - counts - ORDER + 1] = ends - 1
    sequence = np.zeros(len(text), dtype=np.uint64)
    sequence[token_places(counts)] = tokens
    grams = np.empty((ORDER, len(sequence)), dtype=np.uint64)
    grams[0] = mix(sequence + np.uint64(1))
    for n in range(1, ORDER):
        grams[n] = mix(grams[n - 1][before] * _FACTOR + sequence)
    return grams >> np.uint64(64 - GRAM_BITS), before, text


def token_places(counts: np.ndarray) -> np.ndarray:
    """The places of the tokens among those of tokens and closing marks."""
    return np.arange(counts.sum()) + np.repeat(np.arange(len(counts)), counts) * (ORDER - 1)


def order_of(grams: np.ndarray) -> np.ndarray:
    """The stable order of n-gram numbers.

    Sorting plain numbers is many times faster than sorting places by them, so
    each place stands in the low bits of its n-gram's number. N-grams that only
    the bits lost to that tell apart are put in order afterwards.
    """
    width = len(grams).bit_length()
    low, free = np.uint64(width), np.uint64(64 - GRAM_BITS)
    keys = ((grams << free) >> low << low) | np.arange(len(grams), dtype=np.uint64)
    keys.sort()
    order = (keys & np.uint64((1 << width) - 1)).astype(np.int64)
    found, rest = grams[order], keys >> low
    alike = rest[1:] == rest[:-1]
    mixed = alike & (found[1:] != found[:-1])
    if mixed.any():
        run = np.concatenate([[0], np.cumsum(~alike)])
        again = np.flatnonzero(np.isin(run, run[1:][mixed]))
        order[again] = order[again][np.argsort(found[again], kind="stable")]
    return order


def _changes(*columns: np.ndarray) -> np.ndarray:
    """True where any column differs from the place before, and at the first place."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def log_probabilities(seen: np.ndarray, before: np.ndarray, base: np.ndarray) -> np.ndarray:
    """The log probability of tokens after their contexts, smoothed by shorter contexts and at last by ``base``.

    ``seen`` and ``before`` have a row for each order: how often the n-gram
    occurs, and how often its context does.
    """
    probability = base
    for with_token, context in zip(seen, before, strict=True):
        probability = (with_token + SMOOTHING * probability) / (context + SMOOTHING)
    return np.log(probability)


def mark_chosen(
    docs: DataFrame, chosen: DataFrame, broadcast_bytes: int = BROADCAST_BYTES, keep: tuple[str, ...] = ("text",)
) -> DataFrame:
    """The ``keep`` columns and ``chosen boolean`` for every row of ``docs``; a null id is never chosen.

    Whole-number ids that lie close together travel to the texts as bitmaps,
    one bit for each id, so that the texts stay where they are read. Ids of
    another type, or too many or too scattered for ``broadcast_bytes``, are
    joined instead.
    """
    ids = chosen.select("doc_id")
    both_whole = all(isinstance(x.schema["doc_id"].dataType, IntegralType) for x in (docs, ids))
    bucket = F.bitmap_bucket_number("doc_id").alias("bucket") if both_whole else None
    if both_whole and ids.select(bucket).distinct().count() * BITMAP_BYTES <= broadcast_bytes:
        position = F.bitmap_bit_position("doc_id")
        bitmaps = ids.dropna().groupBy(bucket).agg(F.bitmap_construct_agg(position).alias("bits"))
        byte = F.conv(F.hex(F.substring("bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        marked = docs.select("doc_id", "text", bucket).join(F.broadcast(bitmaps), "bucket", "left")
        is_chosen = F.getbit(byte, (position % 8).cast("int")) == 1
    else:
        marked = docs.select("doc_id", "text").join(ids.distinct().withColumn("found", F.lit(True)), "doc_id", "left")
        is_chosen = F.col("found")
    return marked.select(*keep, F.coalesce(is_chosen, F.lit(False)).alias("chosen"))


def _squeeze(*columns: np.ndarray) -> bytes:
    """Whole numbers, each column compressed by itself with bytes of one weight side by side."""
    planes = [np.ascontiguousarray(c, dtype="<u8").view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns]
    parts = [zstandard.ZstdCompressor(level=1).compress(x) for x in planes]
    return b"".join([np.array([len(x) for x in parts], dtype="<u4").tobytes(), *parts])


def _unsqueeze(blob: bytes, columns: int) -> np.ndarray:
    ends = np.cumsum([4 * columns, *np.frombuffer(blob, dtype="<u4", count=columns)]).tolist()
    planes = [zstandard.ZstdDecompressor().decompress(blob[a:b]) for a, b in zip(ends, ends[1:])]
    return np.stack([np.ascontiguousarray(np.frombuffer(x, dtype=np.uint8).reshape(8, -1).T).view("<u8")[:, 0] for x in planes])


def _pack_totals(own: np.ndarray, totals: np.ndarray) -> bytes:
    """What a slice must be told about its n-grams: which ones others have too, and the totals of these.

    ``own`` and ``totals`` have a row for counts in chosen texts and one for
    counts in all. An n-gram that no other slice has needs no answer but a bit.
    """
    shared = (own != totals).any(axis=0)
    bits = _squeeze(np.packbits(shared))
    return pack("<II", len(shared), len(bits)) + bits + _squeeze(*totals[:, shared])


def _unpack_totals(blob: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Which n-grams are shared, and the totals of those."""
    count, size = unpack_from("<II", blob)
    bits = _unsqueeze(blob[8 : 8 + size], 1)[0].astype(np.uint8)
    return np.unpackbits(bits, count=count).astype(bool), _unsqueeze(blob[8 + size :], 2).astype(np.int64)


def _slices(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, chosen) in slices: compressed texts, each one's id, mark and bytes, and the places in all."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for rows, texts in bounded_slices(batches, "text"):
            _, _, counts = token_starts(texts)
            sizes = pa.array([len(t) for t in texts], pa.int64())
            lists = [rows.column(0), rows.column(2), sizes]
            places = counts + ORDER - 1
            among = places[rows.column(2).to_numpy(zero_copy_only=False)].sum()
            ends = pa.array([0, len(texts)], pa.int32())
            blob = bz2.compress(b"".join(texts))  # stored and shuffled once each: size counts more than speed
            columns = [pa.array([number]), pa.array([blob]), *(pa.ListArray.from_arrays(ends, x) for x in lists)]
            columns += [pa.array([among]), pa.array([places.sum()])]
            yield pa.RecordBatch.from_arrays(columns, ["slice", "blob", "ids", "chosen", "sizes", "among", "every"])
            number += 1

    return docs.select("doc_id", "text", "chosen").mapInArrow(
        pack,
        f"slice long, blob binary, ids array<{id_type}>, chosen array<boolean>, sizes array<long>, among long, every long",
    )


def _tokens_of(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What :func:`tokens_in` finds in a slice, and whether each text is chosen."""
    data = bz2.decompress(row["blob"].as_py())
    ends = np.cumsum(row["sizes"].values.to_numpy()).tolist()
    texts = [data[a:b] for a, b in zip([0, *ends], ends)]
    return *tokens_in(texts), row["chosen"].values.to_numpy(zero_copy_only=False)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield {name: batch.column(name)[k] for name in batch.schema.names}


def _corpus_counts(slices: DataFrame) -> DataFrame:
    """``slice, bucket, blob``: how often each n-gram of a slice occurs in chosen texts and in all (see :func:`_pack_totals`).

    The n-grams of a slice stand in the order of their numbers, from bucket to bucket.
    """
    buckets = BUCKETS_PER_PARTITION * int(slices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = np.array([(b << GRAM_BITS) // buckets for b in range(buckets + 1)], dtype=np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            tokens, counts, chosen = _tokens_of(row)
            grams, _, text = grams_in(tokens, counts)
            distinct, every = np.unique(grams, return_counts=True)
            some, times = np.unique(grams[:, chosen[text]], return_counts=True)
            among = np.zeros(len(distinct), dtype=np.int64)
            among[np.searchsorted(distinct, some)] = times
            cuts = np.searchsorted(distinct, edges)
            used = np.flatnonzero(np.diff(cuts))
            blobs = [
                _squeeze(np.diff(distinct[a:b], prepend=edges[k]), among[a:b], every[a:b])
                for k, a, b in zip(used, cuts[used], cuts[used + 1], strict=True)
            ]
            columns = [pa.array([row["slice"].as_py()] * len(used), pa.int64()), pa.array(used, pa.int32()), pa.array(blobs, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["slice", "bucket", "blob"])

    def total(held: list[dict]) -> pa.RecordBatch:
        parts = [_unsqueeze(row["blob"].as_py(), 3) for row in held]
        grams = np.concatenate([np.cumsum(part[0], dtype=np.uint64) for part in parts])
        order = order_of(grams)
        new = _changes(grams[order])
        heads, same = np.flatnonzero(new), np.cumsum(new) - 1
        sums = np.empty((2, len(grams)), dtype=np.uint64)
        for k in (0, 1):
            sums[k, order] = np.add.reduceat(np.concatenate([part[k + 1] for part in parts])[order], heads)[same]
        ends = np.cumsum([part.shape[1] for part in parts]).tolist()
        blobs = [_pack_totals(part[1:], sums[:, a:b]) for part, a, b in zip(parts, [0, *ends], ends, strict=False)]
        columns = [pa.array([row[x].as_py() for row in held], kind) for x, kind in (("slice", pa.int64()), ("bucket", pa.int32()))]
        return pa.RecordBatch.from_arrays([*columns, pa.array(blobs, pa.binary())], ["slice", "bucket", "blob"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for row in _rows(batches):
            if held and row["bucket"] != held[0]["bucket"]:
                yield total(held)
                held = []
            held.append(row)
        if held:
            yield total(held)

    kind = "slice long, bucket int, blob binary"
    counted = slices.select("slice", "blob", "chosen", "sizes").mapInArrow(count, kind)
    return counted.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(answer, kind)


def _score_slice(
    row: dict, shared: np.ndarray, totals: np.ndarray, sizes: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each text of a slice, and the mean difference of their losses.

    ``shared`` marks the slice's distinct n-grams that others have too, and
    ``totals`` has the counts of these over chosen texts and over all. Those of
    the others are the slice's own. ``sizes`` has the number of places in these texts.
    """
    tokens, counts, chosen = _tokens_of(row)
    grams, before, text = grams_in(tokens, counts)
    order = order_of(grams.reshape(-1))
    found = grams.reshape(-1)[order]
    gram = np.cumsum(_changes(found)) - 1
    runs = np.flatnonzero(_changes(found, text[order % len(text)]))  # the places of one n-gram in one text
    times = np.diff(np.append(runs, len(order)))
    counted = np.stack([np.bincount(gram[chosen[text[order % len(text)]]], minlength=len(shared)), np.bincount(gram, minlength=len(shared))])
    counted[:, shared] = totals
    among, every, own = (np.empty(grams.shape, dtype=np.int64) for _ in range(3))
    for column, values in ((among, counted[0][gram]), (every, counted[1][gram]), (own, np.repeat(times, times))):
        column.reshape(-1)[order] = values
    at = token_places(counts)
    base = every[0, at] / sizes[1]
    length, is_chosen = (counts + ORDER - 1)[text], chosen[text]
    among, among_size = among - own * is_chosen, sizes[0] - length * is_chosen
    every, every_size = every - own, sizes[1] - length
    scale = among_size / np.maximum(1, every_size)
    logs = []
    for seen, size in ((among, among_size), (every * scale, every_size * scale)):
        contexts = np.stack([size, *seen[:-1, before]])
        logs.append(log_probabilities(seen[:, at], contexts[:, at], base))
    return counts, np.bincount(text[at], logs[1] - logs[0], minlength=len(counts)) / np.maximum(1, counts)


def score_likeness(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, score`` for every row of ``docs``: how its texts compare with the ``chosen`` ids.

    ``score`` is the mean loss difference per token in nats, less its mean over
    all tokens, since a model of fewer texts has the larger losses for any
    text; a null or empty text has no tokens and scores 0. A text is judged by what the other texts
    have: its own n-grams are taken out of both models, or a chosen text would
    only be recognised. The counts over all texts are scaled to the size of the
    chosen ones, so that both models are smoothed alike. Without chosen texts
    all scores are 0. Repeated rows and null ids are kept.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "likeness")
    _slices(mark_chosen(docs, chosen, keep=("doc_id", "text"))).write.option("compression", "none").parquet(path)
    slices = spark.read.parquet(path)
    sizes = tuple(x or 0 for x in slices.agg(F.sum("among"), F.sum("every")).first())

    def finish(row: dict, blobs: list[bytes]) -> pa.RecordBatch:
        shared, totals = zip(*map(_unpack_totals, blobs))
        counts, scores = _score_slice(row, np.concatenate(shared), np.concatenate(totals, axis=1), sizes)
        return pa.RecordBatch.from_arrays([row["ids"].values, pa.array(counts), pa.array(scores)], ["doc_id", "n_tokens", "score"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, blobs = None, []
        for row in _rows(batches):
            if row["bucket"].as_py() >= 0:
                blobs.append(row["blob"].as_py())
                continue
            if texts:
                yield finish(texts, blobs)
            texts, blobs = row, []
        if texts:
            yield finish(texts, blobs)

    texts = slices.select("slice", F.lit(-1).alias("bucket"), "blob", "ids", "chosen", "sizes")
    both = texts.unionByName(_corpus_counts(slices), allowMissingColumns=True)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = both.repartition("slice").sortWithinPartitions("slice", "bucket")
    path = new_work_dir(spark, "likeness")
    scored.mapInArrow(score, f"doc_id {id_type}, n_tokens long, score double").write.parquet(path)
    scores = spark.read.parquet(path)
    tokens, total = scores.agg(F.sum("n_tokens"), F.sum(F.col("score") * F.col("n_tokens"))).first()
    centred = F.when(F.col("n_tokens") > 0, F.col("score") - (total / tokens if tokens else 0.0)).otherwise(0.0)
    return scores.select("doc_id", "n_tokens", centred.alias("score"))
