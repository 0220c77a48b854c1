"""Removal of repeated runs of lines, found by prefix doubling over line ids.

All lines stand in one sequence, by document id, with a gap after each
document. A place's rank is the first place with the same line. A doubling
step pairs a place's rank with the rank of the place that many lines further
on; the first place with the same pair is the new rank, now for runs of twice
the length. Places of one rank are the interval of suffixes that share this
prefix, and a rank before the place itself tells that the run occurred
earlier. Only places that still share their rank go on to the next step. A run
of any other length is known by the ranks of the two runs, of the longest
length that fits, at its start and at its end; these overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsmith.functions.storage import checkpoint, new_work_dir
from ratingsmith.llm.ordering import running_total
from ratingsmith.llm.text import bounded_slices, row_and

MIN_CHARS = 30


def _shared_ranks(places: DataFrame, keys: list[str]) -> DataFrame:
    """``at, row, number, rank, chars, known`` of the places that share their ``keys`` with others.

    The groups are materialised before the join, so that adaptive execution
    can split the partition of a very frequent line.
    """
    groups = places.groupBy(*keys).agg(F.min("at").alias("_first"), F.count("at").alias("_n"))
    repeated = checkpoint(groups.filter("_n > 1").drop("_n"))
    return checkpoint(places.join(repeated, keys).select("at", "row", "number", F.col("_first").alias("rank"), "chars", "known"))


def shortest_runs(chars: np.ndarray, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """First line and length of the runs of a text that have ``min_chars`` characters, but not without their first or last line.

    ``chars`` has the characters of each line. Any longer run is covered by such runs inside it.
    """
    ends = np.cumsum(chars)
    lines = np.arange(len(chars))
    last = np.searchsorted(ends, ends - chars + min_chars)  # of the shortest run that starts at each line
    first = np.searchsorted(ends - chars, ends - min_chars, side="right") - 1  # of the shortest that ends there
    starts = np.stack([lines, last - lines + 1])[:, last < len(chars)]
    stops = np.stack([first, lines - first + 1])[:, first >= 0]
    first, length = np.unique(np.concatenate([starts, stops], axis=1), axis=1)
    return first, length


def _uneven_runs(rows: DataFrame, min_chars: int) -> DataFrame:
    """``row, number, length``: the shortest runs of ``rows`` (row, text) whose length is no power of two."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((3, 0), dtype=np.int64)]
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                chars = np.array([len(x) + 1 for x in (text or "").split("\n")])
                if len(chars) > 2 and chars.min() < min_chars:
                    first, length = shortest_runs(chars, min_chars)
                    uneven = (length & (length - 1)) > 0
                    found.append(np.stack([np.full(uneven.sum(), row), first[uneven], length[uneven]]))
            row, number, length = np.concatenate(found, axis=1)
            columns = [pa.array(row), pa.array(number.astype(np.int32)), pa.array(length.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "number", "length"])

    return rows.mapInArrow(find, "row long, number int, length int")


def _uneven_copies(runs: DataFrame, ranks: DataFrame, width: int) -> DataFrame:
    """``row, number`` of the lines in later copies of ``runs`` longer than ``width`` and shorter than twice that."""
    ends = ranks.select(F.col("at").alias("last"), F.col("rank").alias("next"))
    ranked = checkpoint(
        runs.filter((F.col("length") > width) & (F.col("length") < 2 * width))
        .join(ranks.select("at", "rank"), "at")
        .withColumn("last", F.col("at") + F.col("length") - width)
        .join(ends, "last")
    )
    keys = ["rank", "next", "length"]
    groups = checkpoint(ranked.groupBy(*keys).agg(F.min("at").alias("_first"), F.count("at").alias("_n")).filter("_n > 1"))
    copies = ranked.join(groups, keys).filter("_first < at")
    return copies.select("row", F.explode(F.sequence("number", F.col("number") + F.col("length") - 1)).alias("number"))


def repeated_places(lines: DataFrame, runs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``row long, number int``: the lines that later copies of repeated runs cover.

    ``lines`` has ``at`` (the place in the whole sequence), ``row`` and
    ``number`` (its document and place there), ``line`` (its id) and ``chars``. A run
    of lines that also starts at an earlier place is a later copy if it has
    ``min_chars`` characters, line ends included. ``runs`` has ``at``, ``row``,
    ``number`` and ``length`` of the shortest such runs that are not 1, 2, 4, ...
    lines long.
    """
    width, found = 1, []
    ranks = _shared_ranks(lines.withColumn("known", F.lit(False)), ["line"])
    while True:
        copies = ranks.filter((F.col("rank") < F.col("at")) & (F.col("chars") >= min_chars) & ~F.col("known"))
        found.append(copies.select("row", F.explode(F.sequence("number", F.col("number") + width - 1)).alias("number")))
        if 1 < width < min_chars:  # a line has a character at least, so no shortest run has more lines
            found.append(_uneven_copies(runs, ranks, width))
        if ranks.filter(F.col("chars") < min_chars).isEmpty():
            break  # longer runs consist of runs that are long enough themselves
        ahead = ranks.select(
            (F.col("at") - width).alias("at"), F.col("rank").alias("next"), F.col("chars").alias("more")
        )
        pairs = ranks.join(ahead, "at").select(
            "at",
            "row",
            "number",
            "rank",
            "next",
            (F.col("chars") + F.col("more")).alias("chars"),
            ((F.col("chars") >= min_chars) & (F.col("more") >= min_chars)).alias("known"),
        )
        ranks = _shared_ranks(pairs, ["rank", "next"])
        width *= 2
    return reduce(DataFrame.union, found).distinct()


def _find(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """``doc`` (the row as given), ``text``, and ``removed``, the numbers of the lines to delete."""
    spark = docs.sparkSession
    staged = new_work_dir(spark, "lines")
    docs.select(
        F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row")
    ).write.option("compression", "zstd").parquet(staged)
    rows = spark.read.parquet(staged)
    text = F.col("doc").getField(text_col)
    n_lines = F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1
    sizes = rows.select("id", "row", (F.coalesce(n_lines, F.lit(0)) + 1).cast("long").alias("span"))
    starts = checkpoint(running_total(sizes, ["id", "row"], "span", "start").select("row", "start", "span"))
    lines = rows.select("row", F.posexplode(F.split(text, "\n")).alias("number", "line")).select(
        "row", "number", F.unhex(F.sha2("line", 256)).alias("line"), (F.length("line") + 1).alias("chars")
    )
    placed = lines.join(starts, "row").select((F.col("start") + F.col("number")).alias("at"), "row", "number", "line", "chars")
    uneven = _uneven_runs(rows.select("row", text.alias("text")), min_chars).join(starts, "row")
    runs = checkpoint(uneven.select((F.col("start") + F.col("number")).alias("at"), "row", "number", "length"))
    removed = repeated_places(placed, runs, min_chars).groupBy("row").agg(F.collect_list("number").alias("removed"))
    return rows.join(removed, "row", "left").select("doc", text.alias("text"), "removed")


def _rebuild(found: DataFrame) -> DataFrame:
    """``found`` with ``kept``, the text without its removed lines, and the numbers of lines."""

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in bounded_slices(batches, "text"):
            kept, lines, gone = [], [], []
            for text, removed in zip(rows.column(1).to_pylist(), rows.column(2).to_pylist(), strict=True):
                parts = [] if text is None else text.split("\n")
                drop = set(removed or ())
                lines.append(len(parts))
                gone.append(len(drop))
                kept.append("\n".join(x for k, x in enumerate(parts) if k not in drop) if drop else text)
            columns = [rows.column(0), pa.array(kept, pa.string()), pa.array(lines, pa.int64()), pa.array(gone, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "kept", "n_lines", "n_removed"])

    return found.mapInArrow(rebuild, row_and(found, "kept string, n_lines long, n_removed long", "doc"))


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS
) -> DataFrame:
    """``docs`` with the later copies of repeated line runs taken out of its texts.

    See :func:`repeated_places` for what counts. "Earlier" follows ``id_col``
    (nulls first; rows with one id follow each other in any order), then the
    line's place. All rows and columns stay: a text that is all copies becomes
    empty, and a null text stays null.
    """
    done = _rebuild(_find(docs, id_col, text_col, min_chars))
    return done.select(
        *[F.col("kept").alias(c) if c == text_col else F.col("doc").getField(c).alias(c) for c in docs.columns]
    )


def describe_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id, n_lines, n_removed, kept_sha256``: what :func:`remove_repeated_lines` does to each text.

    A null text has no lines and the hash of the empty text.
    """
    done = _rebuild(_find(docs, "doc_id", "text", min_chars))
    digest = F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256")
    return done.select(F.col("doc.doc_id").alias("doc_id"), "n_lines", "n_removed", digest)
