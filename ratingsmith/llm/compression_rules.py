"""Quality rules on how far a text can be compressed.

Prose shrinks to a share of its size that depends mostly on its length.
Repeated words, menus and boilerplate shrink much further; encoded or random
bytes hardly at all. Each text is compressed whole and in fixed chunks, and
every ratio is held against a band for its length. Simple counts of words,
symbols, lines and repeated phrases stand beside the verdict.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingsmith.llm.passage_dedup import repeated_windows
from ratingsmith.llm.text import SPACED_WORDS, bounded_slices, join_texts, ranges, row_and, struct_of, word_bounds

MIN_WORDS = 20
PHRASE_WORDS = 8
MAX_REPEATED_PERCENT = 30
CHUNK_BYTES = 4096
#: From this many bytes on, the compressed size as a share of the text is at least and at most this.
BANDS = (
    (0, 0.30, 9.0),
    (128, 0.35, 1.10),
    (256, 0.30, 0.95),
    (1024, 0.25, 0.85),
    (4096, 0.20, 0.75),
)
#: The share of a text that may lie in chunks outside their band.
MAX_OUTSIDE = 0.2

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def in_band(ratio: Column, size: Column, bands: Sequence[tuple[int, float, float]] = BANDS) -> Column:
    """True where a text of ``size`` bytes that shrinks to ``ratio`` of it lies inside its band."""
    fits = F.lit(True)
    for smallest, low, high in bands:
        fits = F.when(size >= smallest, ratio.between(low, high)).otherwise(fits)
    return fits


def _per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many of ``flags`` are set between neighbouring ``edges``."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[edges])


def _repeated_words(texts: list[bytes], n_words: np.ndarray) -> np.ndarray:
    """Words of each text inside a phrase that the text has twice or more."""
    number, words = count(), []
    for text in texts:  # every text has word numbers of its own, so phrases never meet across texts
        known: defaultdict = defaultdict(number.__next__)
        words.append(np.fromiter(map(known.__getitem__, text.split()), dtype=np.int64))
    ends = np.cumsum(n_words)
    place = repeated_windows(np.concatenate(words), ends, np.ones(len(texts), dtype=np.int64), PHRASE_WORDS)
    covered = np.zeros(ends[-1], dtype=bool)
    covered[ranges(place, np.full(len(place), PHRASE_WORDS))] = True
    return _per_text(covered, np.append(0, ends))


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measure_texts(docs: DataFrame, keep: list[str], text_col: str = "text", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Counts and compression ratios of every row's whole text.

    Columns: ``row`` (a struct of the ``keep`` columns), ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``n_bytes``, ``ratio``, and ``chunks``, an array of ``n_bytes, ratio``. A
    null text counts as empty; an empty text has ratio 1 and no chunks.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3).compress
        for rows, texts in bounded_slices(batches, "text"):
            data, begins = join_texts(texts)
            edges = np.append(begins, len(data))
            starts, _ = word_bounds(data, SPACED_WORDS)
            n_words = np.diff(np.searchsorted(starts, edges))
            columns = [
                n_words,
                _per_text(SPACED_WORDS[data] & ((data & 0xC0) != 0x80), edges),
                _per_text(_SYMBOLS[data], edges),
                np.array([_repeated_lines(t) for t in texts]),
                _repeated_words(texts, n_words),
            ]
            sizes = np.diff(edges) - 1
            ratios = [len(squeeze(t)) / max(1, len(t)) if t else 1.0 for t in texts]
            parts = [[t[k : k + chunk_bytes] for k in range(0, len(t), chunk_bytes)] for t in texts]
            part_sizes = np.array([len(p) for x in parts for p in x], dtype=np.int64)
            part_ratios = np.array([len(squeeze(p)) for x in parts for p in x]) / np.maximum(1, part_sizes)
            chunk = pa.StructArray.from_arrays([pa.array(part_sizes), pa.array(part_ratios)], ["n_bytes", "ratio"])
            ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
            arrays = [rows.column(0), *(pa.array(x.astype(np.int64)) for x in [*columns, sizes]), pa.array(ratios)]
            yield pa.RecordBatch.from_arrays([*arrays, pa.ListArray.from_arrays(pa.array(ends), chunk)], names)

    rows = docs.select(struct_of(keep).alias("row"), F.col(text_col).alias("text"))
    schema = row_and(
        rows,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " n_bytes long, ratio double, chunks array<struct<n_bytes: long, ratio: double>>",
    )
    names = schema.fieldNames()
    return rows.mapInArrow(measure, schema)


def judge_texts(
    measured: DataFrame, bands: Sequence[tuple[int, float, float]] = BANDS, max_outside: float = MAX_OUTSIDE
) -> DataFrame:
    """``measured`` with ``outside`` (share of the text in chunks outside their band), ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than 20 words, or with over 30 % of
    them in repeated phrases. It is kept if it passes those, its own ratio lies
    in the band and no more than ``max_outside`` of it lies outside.
    """
    outside = F.aggregate(
        "chunks",
        F.lit(0).cast("long"),
        lambda total, c: total + F.when(in_band(c["ratio"], c["n_bytes"], bands), 0).otherwise(c["n_bytes"]),
    )
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    failed = (F.col("n_words") < MIN_WORDS) | repeated
    fits = in_band(F.col("ratio"), F.col("n_bytes"), bands) & (F.col("outside") <= max_outside)
    return measured.withColumns(
        {"outside": outside / F.greatest("n_bytes", F.lit(1)), "base_failed": failed}
    ).withColumn("kept", ~F.col("base_failed") & fits)


def describe_quality(docs: DataFrame) -> DataFrame:
    """Counts, compression figures and verdict of every document, dropped ones too."""
    return judge_texts(measure_texts(docs, ["doc_id"])).select(
        "row.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "ratio",
        "outside",
    )


def drop_poor_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns."""
    kept = judge_texts(measure_texts(docs, docs.columns)).filter("kept")
    return kept.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
