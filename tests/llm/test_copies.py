"""Operators that compare texts with each other or with a benchmark, against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ratingsmith.llm import decontaminate, exact_dedup, line_dedup, passage_dedup, simhash, toxicity
from ratingsmith.llm.components import connected_components
from ratingsmith.llm.phrase_index import PhraseIndex

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, row string, fingerprint string"


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    """Made-up texts of few words, so that much repeats, with odd rows among them."""
    draw = random.Random(7)
    words = ["A", "b", "Éa", "c-d", "7", "\n", "e  e", "f\tF"]
    rows = [(k, " ".join(draw.choice(words) for _ in range(draw.randrange(90)))) for k in range(50)]
    passage = " ".join(draw.choice("xyz") for _ in range(60))
    rows += [(100 + k, f"{k} q\n{passage}\nr{k}") for k in range(9)]
    return [*rows, (200, None), (201, ""), (202, " \n "), (100, rows[0][1]), (0, rows[0][1]), (0, rows[0][1])]


@pytest.fixture(scope="module")
def table(spark, docs):
    return spark.createDataFrame([(*x, "r", "f") for x in docs], SCHEMA)


@pytest.mark.parametrize("limit", [10, 100, 1 << 20])
def test_trie_finds_owners_however_much_it_spills(limit):
    draw, trie, members = random.Random(3), exact_dedup.PatriciaTrie(limit), defaultdict(list)
    for k in range(2000):
        text = b"common prefix " * (k % 2) + bytes(draw.choice(b"ab") for _ in range(draw.randrange(12)))
        members[text].append(k)
        trie.insert(text, exact_dedup._Owner((False, k, k), 1, [k]))
    found = sorted((x.smallest[1], x.copies, sorted(x.rows)) for x in trie.owners())
    assert found == sorted((min(x), len(x), x) for x in members.values())


def test_one_row_stays_of_equal_texts(table, docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    found = exact_dedup.find_copies(table).collect()
    want = sorted((k, min(ids), len(ids), _sha(text)) for text, ids in groups.items() for k in ids)
    assert sorted((x.doc_id, x.keep_id, x.group_size, x.text_sha256) for x in found) == want
    assert sum(x.kept for x in found) == len(groups)
    assert all(x.doc_id == x.keep_id for x in found if x.kept)


def _without_repeated_lines(rows: list[tuple], min_chars: int) -> list[tuple]:
    rows = sorted(rows, key=lambda x: x[0])
    lines = [[] if text is None else text.split("\n") for _, text in rows]
    gone, width = [set() for _ in rows], 1
    while width <= max(map(len, lines)):
        seen = set()
        for k, part in enumerate(lines):
            for n in range(len(part) - width + 1):
                run = tuple(part[n : n + width])
                if run in seen and sum(map(len, run)) + width >= min_chars:
                    gone[k].update(range(n, n + width))
                seen.add(run)
        width += 1
    kept = ["\n".join(x for n, x in enumerate(part) if n not in out) for part, out in zip(lines, gone, strict=True)]
    return sorted((k, len(part), len(out), _sha(t)) for (k, _), part, out, t in zip(rows, lines, gone, kept, strict=True))


@pytest.mark.parametrize("min_chars", [3, 12, 40])
def test_later_copies_of_line_runs_go(table, docs, min_chars):
    found = line_dedup.describe_repeated_lines(table, min_chars).collect()
    assert sorted(map(tuple, found)) == _without_repeated_lines(docs, min_chars)


def test_repeated_menu_of_short_lines_goes(spark):
    menu = "Home\nAbout\nContact\nLogin\nSearch"
    rows = [(k, f"{k} first\n{menu}\n{k} last") for k in range(3)]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: x.text for x in found} == {0: rows[0][1], 1: "1 first\n1 last", 2: "2 first\n2 last"}


def test_line_removal_keeps_rows_and_columns(table, docs):
    cleaned = line_dedup.remove_repeated_lines(table)
    assert cleaned.columns == table.columns and cleaned.count() == len(docs)
    assert cleaned.filter("text is null").count() == 1


@pytest.mark.parametrize("length", [1, 3, 35])
def test_words_in_repeated_windows_go(table, docs, length):
    texts = [SPACED.findall(text or "") for _, text in docs]
    counts = Counter(tuple(w[k : k + length]) for w in texts for k in range(len(w) - length + 1))
    want = []
    for (doc_id, _), words in zip(docs, texts, strict=True):
        gone = {k + j for k in range(len(words) - length + 1) if counts[tuple(words[k : k + length])] > 1 for j in range(length)}
        want.append((doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    found = passage_dedup.remove_repeated_passages(table, ["doc_id"], length=length)
    assert sorted(map(tuple, found.select("row.doc_id", "n_words", "n_removed", "kept").collect())) == sorted(want)


def test_sentence_in_many_texts_does_not_fill_one_bucket(spark):
    """Made-up texts: every third has the same sentence, with other words around it each time."""
    draw, sentence = random.Random(5), " ".join(f"common{k}" for k in range(12))
    texts = [[f"w{draw.randrange(10**6)}" for _ in range(80)] for _ in range(1500)]
    rows = [(k, k, " ".join(t[:40] + [sentence] * (k % 3 == 0) + t[40:])) for k, t in enumerate(texts)]
    packed = passage_dedup._pack(spark.createDataFrame(rows, "id long, version long, text string"), 35, 16)
    strings = packed.groupBy("bucket").agg(F.sum(F.size("copies")).alias("n")).toPandas()["n"]
    assert strings.max() < 2 * strings.mean()


def test_windows_with_one_hash_are_told_apart(monkeypatch):
    words = np.array([1, 2, 3, 4, 1, 2, 9], dtype=np.int32)
    monkeypatch.setattr(passage_dedup, "_run_hashes", lambda words, length: np.zeros(len(words) - length + 1, dtype=np.uint64))
    assert passage_dedup.repeated_windows(words, np.array([4, 7]), np.array([1, 1]), 2).tolist() == [0, 4]


def test_phrase_index_finds_every_occurrence():
    draw = np.random.default_rng(0)
    for size, kinds in ((1, 1), (50, 2), (400, 3), (2000, 40)):
        text = np.append(draw.integers(0, kinds + 1, size - 1), 0)
        lengths, phrases = draw.integers(1, 6, 30), draw.integers(1, kinds + 3, (30, 5))
        number, place = PhraseIndex(text).find(phrases, lengths)
        want = {
            (k, at)
            for k in range(30)
            for at in range(size - lengths[k] + 1)
            if (text[at : at + lengths[k]] == phrases[k, : lengths[k]]).all()
        }
        assert sorted(zip(number.tolist(), place.tolist(), strict=True)) == sorted(want)


@pytest.mark.parametrize("pass_bytes", [40, 1 << 20])
def test_benchmark_words_are_found_and_cut(spark, table, docs, pass_bytes):
    items = [(k, text and text[:40]) for k, text in docs[:6]] + [(7, None), (3, "b b"), (None, "7 7 7")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        words = LETTERS.findall((text or "").translate(LOWER))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k : k + 10])].add(item)
    want = []
    for doc_id, text in docs:
        words, hit, names = LETTERS.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(words) - size + 1):
                if (window := tuple(words[k : k + size])) in windows:
                    hit.update(range(k, k + size))
                    names |= windows[window]
        want.append((doc_id, len(words), sorted(hit), sorted(str(x) for x in names if x is not None)))
    found = decontaminate.find_benchmark(table, benchmark, ["doc_id"], pass_bytes=pass_bytes)
    assert sorted(map(tuple, found.select("row.doc_id", "n_words", "hit", "items").collect())) == sorted(want)
    cleaned = decontaminate.remove_benchmark(table, benchmark)
    assert cleaned.columns == table.columns and cleaned.count() == len(docs)


def _components(ids: list[int], values: list[int]) -> dict:
    """Smallest id reachable from each place, by comparing all pairs."""
    values, label = np.array(values, dtype=np.uint64), list(ids)
    near = [np.flatnonzero(np.bitwise_count(x ^ values) <= 3) for x in values]
    changed = True
    while changed:
        new = [min(label[j] for j in js) for js in near]
        changed, label = new != label, new
    return label


def _simhash(text: str | None) -> int:
    words = SPACED.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(x.encode(), seed=42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(table, docs):
    values = [_simhash(text) for _, text in docs]
    labels = _components([k for k, _ in docs], values)
    want = sorted((k, f"{v:016x}", c) for (k, _), v, c in zip(docs, values, labels, strict=True))
    assert sorted(map(tuple, simhash.describe_near_duplicates(table).collect())) == want
    kept = simhash.drop_near_duplicates(table)
    groups = defaultdict(list)
    for (k, _), group in zip(docs, _components(values, values), strict=True):
        groups[group].append(k)
    assert sorted(x.doc_id for x in kept.collect()) == sorted(map(min, groups.values())) and kept.columns == table.columns


def test_unrelated_texts_without_own_ids_all_stay(spark):
    draw = random.Random(1)
    texts = [" ".join(draw.choice("abcdefghij") * draw.randrange(1, 9) for _ in range(60)) for _ in range(5)]
    rows = list(zip([None, None, 5, 5, 6], texts, strict=True))
    kept = simhash.drop_near_duplicates(spark.createDataFrame([*rows, (7, texts[0])], "doc_id long, text string")).collect()
    assert {x.text for x in kept} == set(texts) and len(kept) == 5
    assert {x.doc_id for x in kept if x.text == texts[0]} == {7}


def test_any_column_name_and_text_ids(spark):
    """Made-up rows with text ids, an empty one among them, and column names that need quoting."""
    schema = "doc_id string, text string, `n-chars` int, `a.b c` string"
    rows = [("", "one\ntwo three four five six seven eight nine ten eleven", 1, "x"), ("b", "Other words", 2, None), (None, "Other  words", 3, "y")]
    docs = spark.createDataFrame(rows, schema)
    benchmark = spark.createDataFrame([("i", "other words")], "item_id string, text string")
    labels = spark.createDataFrame([("b", 1), ("", 0)], "doc_id string, toxic int")
    for found in (
        simhash.drop_near_duplicates(docs),
        line_dedup.remove_repeated_lines(docs),
        decontaminate.remove_benchmark(docs, benchmark),
        toxicity.drop_toxic(docs, labels),
    ):
        assert found.columns == docs.columns and {x["n-chars"] for x in found.collect()} <= {1, 2, 3}
    assert passage_dedup.remove_repeated_passages(docs, docs.columns).count() == 3
    assert {(x.doc_id, x.keep_id) for x in exact_dedup.find_copies(docs).collect()} == {("", ""), ("b", "b"), (None, "b")}


def test_chains_of_near_fingerprints(spark):
    draw, values = random.Random(5), set()
    for _ in range(40):
        value = draw.getrandbits(64)
        for _ in range(draw.randrange(1, 30)):
            values.add(value)
            for _ in range(draw.randrange(6)):
                value ^= 1 << draw.randrange(64)
    signed = {x: x - (1 << 64) * (x >> 63) for x in values}
    table = spark.createDataFrame([(x,) for x in signed.values()], "fingerprint long")
    roots = {x.node: x.root for x in connected_components(simhash.near_pairs(table)).collect()}
    order = sorted(values)
    pairs = {(roots.get(signed[v], signed[v]), c) for v, c in zip(order, _components(order, order), strict=True)}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_empty_tables(table):
    none = table.limit(0)
    for found in (
        exact_dedup.find_copies(none),
        line_dedup.remove_repeated_lines(none),
        passage_dedup.describe_repeated_passages(none),
        simhash.drop_near_duplicates(none),
        simhash.describe_near_duplicates(none),
    ):
        assert found.count() == 0
