"""Operators on single texts: encoding, token tables, shards, toxicity and likeness scores."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratingsmith.functions.storage import new_work_dir
from ratingsmith.llm import byte_pairs, language_model, queries, sharding, token_files, toxicity
from ratingsmith.llm.entropy_code import CHECKPOINT_STEPS, LaneCoder, frequency_table, lanes_of

SCHEMA = "doc_id long, text string, ids string, n_tokens string, row string"
# Made-up texts with nulls, repeated rows and columns named like results.
ODD = [
    (1, "It's  a  test,\n\n isn't it? 'll 漢字 🙂", "x", "y", "z"),
    (2, None, None, None, None),
    (3, "", "x", None, None),
    (3, "", "x", None, None),
    (None, " ", None, None, None),
    (5, "abc" * 20_000, None, None, None),
    (6, "<|endoftext|> a\tb \n c ", None, None, None),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="ab' \n\tsl9.漢é", max_size=120), st.integers(1, 9))
def test_tree_encoding_equals_one_pass(text, leaf):
    encoder = byte_pairs._encoder(byte_pairs.default_ranks_path())
    encoder._leaf, usual = leaf, encoder._leaf
    ids = encoder.encode(text)
    assert ids == encoder._codec.encode_ordinary(text)
    assert encoder.decode(ids) == text.encode()
    encoder._leaf = usual


def test_every_row_is_encoded_and_decoded(odd):
    found = byte_pairs.round_trip_digests(odd).collect()
    assert sorted((str(x.doc_id), x.decoded_sha256) for x in found) == sorted(
        (str(x[0]), hashlib.sha256((x[1] or "").encode()).hexdigest()) for x in ODD
    )
    assert byte_pairs.round_trip_digests(odd.limit(0)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 255, 256, 5000, 300_000])
def test_lanes_decode_whole_and_from_every_checkpoint(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n) - 1, 999)
    coder = LaneCoder(frequency_table(np.bincount(ids, minlength=1000)))
    words, states, offsets = coder.encode(ids)
    assert (coder.decode(n, words, states, offsets) == ids).all()
    step = lanes_of(n) * CHECKPOINT_STEPS
    for part in range(len(offsets)):
        assert (coder.decode(n, words, states, offsets, part) == ids[part * step : (part + 1) * step]).all()


def test_token_table_keeps_ids_in_document_order(spark, odd):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(token_files.default_tokenizer_path())
    tokenizer.encode_special_tokens = True
    path = new_work_dir(spark, "tokens")
    token_files.write_token_table(odd, path)
    found = sorted(token_files.read_token_table(spark, path).collect(), key=lambda x: x.start)
    start = 0
    for row, given_row in zip(found, sorted(ODD, key=lambda x: x[0] or 0), strict=True):
        ids = [*tokenizer.encode(given_row[1] or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens) == (given_row[0], start, len(ids))
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)


def test_pieces_around_line_feeds_are_encoded_as_words(monkeypatch):
    tokenizer = token_files.PieceTokenizer(token_files.default_tokenizer_path())
    draw = random.Random(4)
    # Made-up texts of letters, marks and white space in any order.
    parts = ["a", "The", "é", "漢", "7", "²", "'s", "'", ".", ",", "\n", " ", "\t", "\r", "\x1c", "\xa0", "<|endoftext|>", "🙂"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(20_000)]
    library = tokenizer._library
    assert tokenizer.encode(texts) == library(texts)
    whole = []
    monkeypatch.setattr(tokenizer, "_library", lambda x: whole.extend(x) or library(x))
    text = "One line ends.\nAnother begins.\n\nA third \none"
    assert tokenizer.encode([text]) == library([text])
    assert whole == ["One"]


def test_empty_token_table(spark, odd):
    assert token_files.stored_documents(odd.limit(0), new_work_dir(spark, "tokens")).count() == 0


def test_one_more_shard_takes_rows_only_into_itself():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 50_000).astype(np.uint64)
    for shards in (1, 2, 16):
        old, new = sharding.jump_hash(keys, shards), sharding.jump_hash(keys, shards + 1)
        assert set(new[old != new]) == {shards}
        assert abs((old != new).mean() - 1 / (shards + 1)) < 0.01


def test_slots_have_no_gaps(spark, odd, tables_dir):
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    for rows in (odd, docs):
        placed = sharding.shard_documents(rows)
        groups = placed.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("d"), F.max("slot").alias("m"))
        assert all(x.n == x.d == x.m + 1 for x in groups.collect())
        assert placed.count() == rows.count()


def test_toxicity_on_labels_not_used(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet"))
    judged = queries.toxicity_scores(spark, tables).filter("held_out").join(labels, "doc_id")
    counts = {(x.toxic, x.predicted): x["count"] for x in judged.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 2 * counts.get((1, 0), 0)
    assert counts.get((0, 1), 0) < 0.01 * counts[0, 0]


def test_grams_are_characters_of_any_script():
    every = np.arange(1 << toxicity.BUCKET_BITS)
    texts = ["Привет, мир", "漢字漢字かな", "ПРИВЕТ", "abc", "", "abcd abcd"]
    text, found = toxicity.features_in([t.encode() for t in texts], every)
    grams = [{t.lower()[k : k + n] for n in (4, 6) for k in range(len(t) - n + 1)} for t in texts]
    assert np.bincount(text, minlength=len(texts)).tolist() == list(map(len, grams))
    assert set(found[text == 2]) < set(found[text == 0])


def test_toxicity_of_odd_rows(spark, odd):
    labels = spark.createDataFrame([(1, 1), (3, 0), (5, 0), (None, 1), (6, None)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0), labels.filter("toxic = 0")):
        scores = [x.score for x in toxicity.describe_toxicity(odd, known).collect()]
        assert len(scores) == len(ODD) and all(0 <= x <= 1 for x in scores)


def _tokens(text: str | None) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\u07ff]+|[^ \t\n\r\v\f]", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def _counts(texts: list[list[str]]) -> Counter:
    """How often each run of up to three tokens occurs, and (under the empty run) how many places there are."""
    marked = [["", "", *x, "", ""] for x in texts]
    return Counter(tuple(x[k - n + 1 : k + 1]) for x in marked for k in range(2, len(x)) for n in range(4))


def _probability(run: tuple, counts: Counter, scale: float, base: float) -> float:
    for n in range(1, 4):
        part = run[3 - n :]
        base = (scale * counts[part] + 4 * base) / (scale * counts[part[:-1]] + 4)
    return base


def test_scores_equal_two_word_models_in_plain_python(spark):
    draw = random.Random(2)
    words = ["a", "B", "b", "é", "ó", "12", "13", "x-y", "漢字", "end.", "\n"]
    rows = [(k, " ".join(draw.choice(words) for _ in range(draw.randrange(30)))) for k in range(40)] + [(3, "a b"), (None, "é"), (50, None)]
    ids = {k for k in range(0, 40, 3)}
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = language_model.score_likeness(docs, spark.createDataFrame([(k,) for k in ids], "doc_id long")).collect()
    texts, want = [_tokens(text) for _, text in rows], []
    corpus = _counts(texts)
    for k, (doc_id, _) in enumerate(rows):
        others = [(x, i in ids) for j, ((i, _), x) in enumerate(zip(rows, texts, strict=True)) if j != k]
        every, among = _counts([x for x, _ in others]), _counts([x for x, is_chosen in others if is_chosen])
        marked, total = ["", "", *texts[k]], 0.0
        for run in zip(marked, marked[1:], marked[2:]):
            base = corpus[run[2:]] / corpus[()]
            total += math.log(_probability(run, every, among[()] / every[()], base) / _probability(run, among, 1.0, base))
        want.append((str(doc_id), len(texts[k]), total))
    mean = sum(x[2] for x in want) / sum(x[1] for x in want)
    want = sorted((i, n, round(total / n - mean, 8) if n else 0) for i, n, total in want)
    assert sorted((str(x.doc_id), x.n_tokens, round(x.score, 8)) for x in found) == want
    tokens = {x for text in texts for x in text} | {""}
    for context in {tuple(x[:2]) for x in texts if len(x) > 1}:
        seen = np.array([[corpus[(*context, x)[3 - n :]] for x in tokens] for n in (1, 2, 3)])
        before = np.array([[corpus[context[3 - n :]]] * len(tokens) for n in (1, 2, 3)])
        assert np.isclose(np.exp(language_model.log_probabilities(seen, before, seen[0] / corpus[()])).sum(), 1)


def test_order_of_grams_that_differ_in_low_bits():
    grams = np.random.default_rng(4).integers(0, 40, 100_000).astype(np.uint64) * np.uint64(3)
    assert (language_model.order_of(grams) == np.argsort(grams, kind="stable")).all()


def test_words_numbers_and_accents_tell_texts_apart(spark):
    for good, other in (("été", "ótó"), ("1984", "2001"), ("listen", "silent"), ("漢", "字")):
        rows = [(k, f"{good if k % 2 else other} is here") for k in range(40)]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        scores = {x.doc_id: x.score for x in language_model.score_likeness(docs, docs.filter("doc_id % 2 = 1 and doc_id < 20")).collect()}
        assert scores[39] < 0 < scores[38]


def test_chosen_ids_are_marked_alike_by_bitmap_and_by_join(spark):
    ids = [None, -40_000, -1, 0, 1, 7, 8, 32_767, 32_768, 32_769, 65_536, 1 << 40, 7]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    for chosen in ([], [None], [-40_000, 0, 7, 7, 32_768, 1 << 40, 99], ids):
        table = spark.createDataFrame([(i,) for i in chosen], "doc_id long")
        expected = sorted((str(i), i is not None and i in chosen) for i in ids)
        for limit in (language_model.BROADCAST_BYTES, -1):
            marked = language_model.mark_chosen(docs, table, limit)
            assert sorted(map(tuple, marked.collect())) == expected


def test_good_documents_score_lower(spark, odd, tables_dir):
    labels = spark.read.parquet(os.path.join(tables_dir, "labels.parquet"))
    means = queries.likeness_to_good_documents(spark, tables_dir).join(labels, "doc_id").groupBy("quality").avg("score")
    found = {x[0]: x[1] for x in means.collect()}
    assert found[1] < 0 < found[0]
    assert language_model.score_likeness(odd, labels.limit(0)).filter("score = 0").count() == len(ODD)
