"""How far the word use of a language's sources differs, and which terms set each source apart.

Every language has a vocabulary of the terms that enough of its documents
have. A ``CountVectorizer`` turns each document into a sparse vector of exact
counts, and the vectors are summed by language and source. From the sums every
source gets a smoothed share for each term; two sources are compared term by
term, and each source with its language as a whole.

A fitted vocabulary lives on the driver and in every task. Terms are therefore
dealt out by hash into as many parts as keep each vocabulary small, and the
parts are fitted one after another, each on its own terms only.

Pairs of sources are evaluated sparsely. A term that a source lacks still has
a share there, the same for all such terms. So the sum over all terms is that
of two lacking sources, changed by the terms that one of them has (these are
summed by distinct share first) and by the terms that both have.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingsmith.functions.storage import checkpoint, new_work_dir
from ratingsmith.llm.text import bounded_slices, join_texts, lower_ascii, ranges, word_bounds, word_hashes

MIN_DOCUMENTS = 3
MAX_VOCABULARY = (1 << 31) - 1
#: About how many distinct terms are fitted at once.
TERMS_AT_ONCE = 3_000_000
TOP_TERMS = 200
SCALE = 1_000_000_000
PAIRS_AT_ONCE = 1 << 20
SLICE_BYTES = 2 << 20
#: A vocabulary's sums travel in so many blocks, and so many sums are added at once.
BLOCKS = 256
SUMS_AT_ONCE = 1 << 22

#: True for ASCII letters and every byte of a non-ASCII character.
_LETTERS = np.zeros(256, dtype=bool)
for _first, _last in (b"AZ", b"az", b"\x80\xff"):
    _LETTERS[_first : _last + 1] = True


def _estimated_terms(docs: DataFrame, terms_at_once: int) -> int:
    """About how many distinct terms the texts have, within a few percent near ``terms_at_once``."""
    # Of all texts' terms, those with one in so many hash values are counted.
    step = max(1, terms_at_once // 10_000)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in bounded_slices(batches, "text"):
            data, _ = join_texts(texts)
            starts, _ = word_bounds(data, _LETTERS)
            found = word_hashes(data, starts, _LETTERS, lower=True)
            found = np.unique(found[found % np.uint64(step) == 0])
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["term"])

    return step * docs.select("text").mapInArrow(hashes, "term long").distinct().count()


def _terms_by_part(docs: DataFrame, parts: int) -> DataFrame:
    """``lang, source, part, terms``: the terms of every text between spaces, those of each part in a row of their own.

    A term carries its language, so that one fit gives every language a
    vocabulary of its own. A colon stands between them; neither a term nor a
    quoted language has one, or a space.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in bounded_slices(batches, "text", SLICE_BYTES):
            data, begins = join_texts(texts)
            starts, ends = word_bounds(data, _LETTERS)
            text = np.searchsorted(begins, starts, side="right") - 1
            group = text * parts
            if parts > 1:
                group += (word_hashes(data, starts, _LETTERS, lower=True) % np.uint64(parts)).astype(np.int64)
                order = np.argsort(group, kind="stable")
                starts, ends, text, group = starts[order], ends[order], text[order], group[order]
            # Each term is its language's name and colon, its own letters, and a space unless it is a row's last.
            names = rows.column(0).dictionary_encode()
            tags, tag_begins = join_texts([quote(x, safe="").encode() for x in names.dictionary.to_pylist()])
            tags = np.where(tags == ord("\n"), ord(":"), tags).astype(np.uint8)
            tag_lengths = np.diff(np.append(tag_begins, len(tags)))
            tag = names.indices.to_numpy()[text]
            follows = np.diff(group, append=-1) == 0
            pieces = np.stack([tag_begins[tag], starts + len(tags)], axis=1).reshape(-1)
            lengths = np.stack([tag_lengths[tag], ends - starts + follows], axis=1)
            letters = np.concatenate([tags, lower_ascii(data)])[ranges(pieces, lengths.reshape(-1))]
            term_ends = np.cumsum(lengths.sum(axis=1))
            letters[term_ends[follows] - 1] = ord(" ")
            lasts = np.flatnonzero(~follows)
            offsets = np.append(0, term_ends[lasts]).astype(np.int32)
            terms = pa.StringArray.from_buffers(len(lasts), pa.py_buffer(offsets), pa.py_buffer(letters))
            row = pa.array(text[lasts])
            columns = [rows.column(0).take(row), rows.column(1).take(row), pa.array(group[lasts] % parts), terms]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "part", "terms"])

    return docs.select("lang", "source", "text").mapInArrow(split, "lang string, source string, part long, terms string")


def _sum_vectors(vectors: DataFrame) -> DataFrame:
    """``lang, source, block, total, index, n``: each batch's sparse vectors summed by source.

    A row has the sums of one block of the vocabulary as arrays, and their
    total. Blocks take terms in turn, so frequent ones are spread evenly.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, sources = batch.column(0).dictionary_encode(), batch.column(1).dictionary_encode()
            pair = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            pairs, group = np.unique(pair, return_inverse=True)
            found = batch.column(2)
            index, n = found.values.to_numpy().astype(np.int64), batch.column(3).values.to_numpy()
            if not len(index):
                continue
            # Sorted by source, block and place in the block.
            keys = np.repeat(group * BLOCKS, np.diff(found.offsets.to_numpy())) + index % BLOCKS
            keys = (keys << 31) | index
            order = np.argsort(keys)
            keys = keys[order]
            heads = np.flatnonzero(np.diff(keys, prepend=-1))
            keys, sums = keys[heads], np.add.reduceat(n[order], heads).astype(np.int64)
            firsts = np.flatnonzero(np.diff(keys >> 31, prepend=-1))
            offsets = pa.array(np.append(firsts, len(keys)).astype(np.int32))
            group, block = np.divmod(keys[firsts] >> 31, BLOCKS)
            lang, source = np.divmod(pairs[group], len(sources.dictionary))
            columns = [
                langs.dictionary.take(pa.array(lang)),
                sources.dictionary.take(pa.array(source)),
                pa.array(block),
                pa.array(np.add.reduceat(sums, firsts)),
                pa.ListArray.from_arrays(offsets, pa.array((keys & MAX_VOCABULARY).astype(np.int32))),
                pa.ListArray.from_arrays(offsets, pa.array(sums)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "block", "total", "index", "n"])

    vector = F.unwrap_udt("vector")
    return vectors.select("lang", "source", vector["indices"].alias("index"), vector["values"].alias("n")).mapInArrow(
        add, "lang string, source string, block long, total long, index array<int>, n array<long>"
    )


def _count_part(terms: DataFrame, min_documents: int) -> tuple[DataFrame, DataFrame]:
    """The stored sums of the terms' vectors (see ``_sum_vectors``), and the vocabulary as ``index, lang, term``."""
    spark = terms.sparkSession
    fit = CountVectorizer(inputCol="terms", outputCol="vector", minDF=min_documents, vocabSize=MAX_VOCABULARY).fit(terms)
    path = new_work_dir(spark, "vocabulary")
    fit.save(path)
    tagged = spark.read.parquet(f"{path}/data").select(F.posexplode("vocabulary").alias("index", "tagged"))
    lang, term = F.substring_index("tagged", ":", 1), F.substring_index("tagged", ":", -1)
    return checkpoint(_sum_vectors(fit.transform(terms))), tagged.select("index", F.url_decode(lang).alias("lang"), term.alias("term"))


def term_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, terms_at_once: int = TERMS_AT_ONCE) -> tuple[DataFrame, DataFrame]:
    """Occurrences, and the vocabulary: the terms that ``min_documents`` or more documents of their language have.

    The first table is ``part, lang, source, block, total, index, n``, with
    several rows to add up for each source, and arrays of vocabulary places and
    occurrences there. The second is ``part, index, lang, term``. A term is a
    run of ASCII letters, A-Z in lower case, and non-ASCII characters.
    """
    spark = docs.sparkSession
    parts = max(1, -(-_estimated_terms(docs, terms_at_once) // terms_at_once))
    staged = new_work_dir(spark, "terms")
    _terms_by_part(docs, parts).write.partitionBy("part").option("compression", "zstd").parquet(staged)
    terms = spark.read.schema("lang string, source string, terms string, part long").parquet(staged)
    terms = terms.withColumn("terms", F.split("terms", " "))
    counted = []
    for part in range(parts):
        tables = _count_part(terms.filter(F.col("part") == part), min_documents)
        counted.append([table.withColumn("part", F.lit(part).cast("long")) for table in tables])
    sums, vocabulary = (reduce(DataFrame.unionByName, tables) for tables in zip(*counted))
    return sums, vocabulary


def _shares_by_term(sums: DataFrame, top_terms: int) -> DataFrame:
    """``part, index, found``: each term with the ``group, p, lacking, above`` of every source that has it.

    ``above`` is how far the source's share lies above the language's. It is
    -1 where it does not, and where ``top_terms`` terms of the same task lie
    further above.
    """

    def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        # Long division in two steps, exact below 10^14 occurrences.
        high, rest = np.divmod((count + 1) * 31_250, total)
        return high * (SCALE // 31_250) + rest * (SCALE // 31_250) // total + 1

    def add(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
        part, index, group, n = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort([group, index, part])
        part, index, group, n = part[order], index[order], group[order], n[order]
        changes = (np.diff(part, prepend=-1) != 0) | (np.diff(index, prepend=-1) != 0) | (np.diff(group, prepend=-1) != 0)
        heads = np.flatnonzero(changes)
        return [part[heads], index[heads], group[heads], np.add.reduceat(n, heads)]

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size, limit, totals = [], 0, SUMS_AT_ONCE, {}
        for batch in batches:
            sizes = np.diff(batch.column(4).offsets.to_numpy())
            part, group = (np.repeat(batch.column(k).to_numpy(), sizes) for k in range(2))
            pending.append([part, batch.column(4).values.to_numpy().astype(np.int64), group, batch.column(5).values.to_numpy()])
            totals.update(zip(batch.column(1).to_pylist(), zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())))
            size += len(group)
            if size > limit:
                pending = [add(pending)]
                size = len(pending[0][0])
                limit = max(SUMS_AT_ONCE, 2 * size)
        if not size:
            return
        part, index, group, n = add(pending)
        known = np.array(sorted(totals))
        own, whole = np.array([totals[x] for x in known.tolist()]).T[:, np.searchsorted(known, group)]
        heads = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.diff(index, prepend=-1) != 0))
        sizes = np.diff(np.append(heads, len(n)))
        p, q = shares(n, own), np.repeat(shares(np.add.reduceat(n, heads), whole[heads]), sizes)
        above = np.where(p > q, (p - q) ** 2 // q, -1)
        order = np.lexsort([-above, group])
        firsts = np.flatnonzero(np.diff(group[order], prepend=-1))
        counts = np.diff(np.append(firsts, len(n)))
        least = above[order][firsts + np.minimum(counts, max(1, top_terms)) - 1]
        above[order] = np.where(above[order] >= np.repeat(least, counts), above[order], -1)
        columns = [pa.array(x) for x in (group, p, shares(np.zeros_like(n), own), above)]
        found = pa.StructArray.from_arrays(columns, ["group", "p", "lacking", "above"])
        lists = pa.ListArray.from_arrays(pa.array(np.append(heads, len(n)).astype(np.int32)), found)
        yield pa.RecordBatch.from_arrays([pa.array(part[heads]), pa.array(index[heads]), lists], ["part", "index", "found"])

    placed = sums.repartition("part", "block").select("part", "group", "total", "lang_total", "index", "n")
    return placed.mapInArrow(collect, "part long, index long, found array<struct<group: long, p: long, lacking: long, above: long>>")


def _share(count: Column, total: Column) -> Column:
    """1 + floor(SCALE * (count + 1) / total), exact for any whole numbers."""
    wide = (count + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", wide, total.cast("decimal(20,0)")) + 1


def _distance(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q)."""
    return F.call_function("div", (p - q) * (p - q), q)


def _shared_terms(by_term: DataFrame) -> DataFrame:
    """``one, other, value``: for terms that both sources have, what the sums over single sources get wrong."""

    def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0)
            group, share, lacking = (found.values.field(k).to_numpy() for k in range(3))
            groups, code = np.unique(group, return_inverse=True)
            offsets = found.offsets.to_numpy().astype(np.int64)
            sizes = np.repeat(np.diff(offsets), np.diff(offsets))
            begins = np.repeat(offsets[:-1], np.diff(offsets))
            steps = np.cumsum(sizes)
            first = 0
            while first < len(sizes):  # each source of a term with all sources of it, a bounded number at a time
                last = max(first + 1, int(np.searchsorted(steps, (steps[first - 1] if first else 0) + PAIRS_AT_ONCE)))
                one = np.repeat(np.arange(first, last), sizes[first:last])
                other = ranges(begins[first:last], sizes[first:last])
                one, other = one[one != other], other[one != other]
                value = distance(share[one], share[other]) - distance(share[one], lacking[other])
                value += distance(lacking[one], lacking[other]) - distance(lacking[one], share[other])
                pair = code[one] * len(groups) + code[other]
                order = np.argsort(pair)
                heads = np.flatnonzero(np.diff(pair[order], prepend=-1))
                sums = np.add.reduceat(value[order], heads) if len(heads) else value
                a, b = (groups[x] for x in np.divmod(pair[order][heads], max(1, len(groups))))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(sums)], ["one", "other", "value"])
                first = last

    return by_term.select("found").mapInArrow(compare, "one long, other long, value long")


def source_divergence(docs: DataFrame, top_terms: int = TOP_TERMS, **options) -> DataFrame:
    """Each source against the others of its language, and the terms it uses more than the language does.

    With N occurrences of the V vocabulary terms, a term that occurs n times
    has the share ``p = 1 + floor(10^9 (n + 1) / (N + V))``, and two shares lie
    ``floor((p - q)^2 / q)`` apart. Rows with part ``pair`` have another source
    as ``item`` and the sum over all terms as ``value``; there is one for every
    ordered pair, 0 without vocabulary. Rows with part ``term`` have a term
    whose share is above that of the whole language, up to ``top_terms`` for
    each source. ``rank`` orders each part by value, then item. Nulls count as
    empty strings, and sources without any term take part.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    sums, vocabulary = term_counts(docs, **options)
    counted = checkpoint(sums.groupBy("lang", "source").agg(F.sum("total").alias("n")))
    languages = vocabulary.groupBy("lang").agg(F.count("*").alias("v")).join(counted.groupBy("lang").agg(F.sum("n").alias("lang_n")), "lang")
    sources = docs.select("lang", "source").distinct().join(counted, ["lang", "source"], "left")
    totals = sources.join(languages, "lang", "left").select(
        "lang", "source", F.coalesce("v", F.lit(0)).alias("v"), (F.coalesce("n", F.lit(0)) + F.col("v")).alias("total"), (F.col("lang_n") + F.col("v")).alias("lang_total")
    )
    lacking = _share(F.lit(0), F.col("total"))
    groups = checkpoint(totals.select("*", F.monotonically_increasing_id().alias("group"), lacking.alias("lacking")))

    numbered = sums.drop("total").join(groups.select("lang", "source", "group", "total", "lang_total"), ["lang", "source"])
    by_term = checkpoint(_shares_by_term(numbered, top_terms).join(vocabulary, ["part", "index"]).select("term", "found"))
    terms = (
        by_term.select("term", F.explode("found").alias("x"))
        .filter("x.above >= 0")
        .select(F.col("x.group").alias("group"), F.lit("term").alias("part"), F.col("term").alias("item"), F.col("x.above").alias("value"))
    )

    named = groups.select("lang", F.col("source").alias("item"), F.col("group").alias("other"), F.col("lacking").alias("other_lacking"), "v")
    pairs = groups.select("lang", "group", "lacking").join(named, "lang").filter("group != other")
    neither = _distance(F.col("lacking"), F.col("other_lacking"))
    base = pairs.select("group", "other", (F.when(F.col("v") > 0, neither * F.col("v")).otherwise(0)).alias("value"))
    distinct = by_term.select(F.explode("found").alias("x")).groupBy("x.group", "x.p").agg(F.count("*").alias("n_terms"))
    single = distinct.join(pairs, "group")
    ahead = (_distance(F.col("p"), F.col("other_lacking")) - neither) * F.col("n_terms")
    behind = (_distance(F.col("other_lacking"), F.col("p")) - _distance(F.col("other_lacking"), F.col("lacking"))) * F.col("n_terms")
    sums = [
        base,
        single.select("group", "other", ahead.alias("value")),
        single.select(F.col("other").alias("group"), F.col("group").alias("other"), behind.alias("value")),
        _shared_terms(by_term).withColumnRenamed("one", "group"),
    ]
    summed = reduce(DataFrame.unionByName, sums).groupBy("group", "other").agg(F.sum("value").alias("value"))
    compared = summed.join(named, "other").select("group", F.lit("pair").alias("part"), "item", "value")

    order = Window.partitionBy("group", "part").orderBy(F.col("value").desc(), "item")
    best = terms.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms)
    ranked = compared.withColumn("rank", F.row_number().over(order)).unionByName(best)
    return ranked.join(groups, "group").select("lang", "source", "part", "item", "value", "rank")
