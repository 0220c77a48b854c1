"""Quality rules and source divergence against plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest
import zstandard

from ratingsmith.llm import compression_rules as rules
from ratingsmith.llm import source_divergence as divergence

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = (
    "A river rises in the hills above the town and runs south past mills, meadows and an old stone bridge "
    "before it meets the sea near a small harbour where fishing boats lie at anchor through winter storms."
)
# Made-up texts: nulls, repeated rows, junk and columns named like results.
ODD = [
    (1, PROSE, "a", "b"),
    (2, None, None, None),
    (3, "", None, None),
    (3, "", None, None),
    (None, "# menu\n\n \nHome | About\n# menu\nHome | About\nHöme 漢字\n", None, None),
    (5, "buy now " * 900, None, None),
    (6, PROSE + " " + "go go " * 2000, None, None),
    (7, " ".join(f"{k * 7919 % 100003:05x}" for k in range(4000)), None, None),
    (8, (PROSE + "\n") * 2, None, None),
    (9, os.urandom(9000).hex(" ", 20), None, None),
]


def plain_counts(text):
    text = text or ""
    words = WORDS.findall(text)
    seen = defaultdict(list)
    for k in range(len(words) - 7):
        seen[tuple(words[k : k + 8])].append(k)
    repeated = {k + i for at in seen.values() if len(at) > 1 for k in at for i in range(8)}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
    return (*counts, len(repeated), failed)


def plain_verdict(text):
    def fits(data):
        _, low, high = [b for b in rules.BANDS if b[0] <= len(data)][-1]
        return low <= len(zstandard.ZstdCompressor(level=3).compress(data)) / len(data) <= high

    data = text.encode()
    chunks = [data[k : k + 4096] for k in range(0, len(data), 4096)]
    return fits(data) and sum(len(c) for c in chunks if not fits(c)) <= 0.2 * len(data)


def test_quality_rules_equal_plain_counts(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, `n-chars` string, ratio string")
    found = rules.describe_quality(docs).collect()
    expected = []
    for doc_id, text, *_ in ODD:
        counts = plain_counts(text)
        expected.append((str(doc_id), *counts, not counts[-1] and plain_verdict(text)))
    assert sorted((str(x[0]), *x[1:8]) for x in found) == sorted(expected)
    kept = {x.doc_id: x.kept for x in found}
    assert kept[1] and not kept[5] and not kept[6]
    assert sorted(x.doc_id for x in rules.drop_poor_texts(docs).collect()) == sorted(k for k, v in kept.items() if v)
    assert rules.drop_poor_texts(docs).columns == docs.columns
    assert rules.describe_quality(docs.limit(0)).count() == 0


def test_verdict_depends_on_outside_share(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, a string, b string")
    measured = rules.measure_texts(docs, ["doc_id"])
    strict = rules.judge_texts(measured, bands=((0, 2.0, 3.0),)).filter("kept").count()
    free = rules.judge_texts(measured, bands=((0, 0.0, 99.0),)).filter("kept != (not base_failed)").count()
    assert (strict, free) == (0, 0)


def plain_divergence(rows, min_documents, top):
    counts, documents, groups = Counter(), Counter(), set()
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        found = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower))
        groups.add((lang, source))
        for term, n in found.items():
            counts[lang, source, term] += n
            counts[lang, None, term] += n
            documents[lang, term] += 1
    result = []
    for lang, source in groups:
        terms = [t for (x, t), n in documents.items() if x == lang and n >= min_documents]

        def shares(which):
            total = sum(counts[lang, which, t] for t in terms) + len(terms)
            return {t: 1 + 10**9 * (counts[lang, which, t] + 1) // total for t in terms}

        own, whole = shares(source), shares(None)
        pairs = []
        for x, other in groups:
            if x == lang and other != source:
                q = shares(other)
                pairs.append((-sum((own[t] - q[t]) ** 2 // q[t] for t in terms), other.encode(), other))
        above = [
            (-((own[t] - whole[t]) ** 2 // whole[t]), t.encode(), t)
            for t in terms
            if counts[lang, source, t] and own[t] > whole[t]
        ]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(above)[:top])):
            result += [(lang, source, part, x, -value, k) for k, (value, _, x) in enumerate(items, 1)]
    return sorted(result)


@pytest.mark.parametrize("terms_at_once", [1000, 3])
def test_divergence_equals_plain_sums(spark, terms_at_once):
    # Made-up documents: null languages and sources, a source without terms, a language without vocabulary.
    vocabulary = ["The", "cat", "sat", "naïve", "漢字", "\U0001f642", "dog", "ran", "x"]
    rows = [
        (k, " 1, ".join(vocabulary[(k * j + j) % 9] for j in range(k % 13)), ["en", "de", None, "f\nr"][k % 4], ["a", "b", None, "ä"][k // 4 % 4])
        for k in range(90)
    ]
    rows += [(90, None, "en", "silent"), (90, None, "en", "silent"), (None, "once only", "rare", "a"), (92, "", "rare", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = divergence.source_divergence(docs, top_terms=4, terms_at_once=terms_at_once)
    assert sorted(map(tuple, found.collect())) == plain_divergence(rows, 3, 4)


def test_divergence_without_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert divergence.source_divergence(docs).count() == 0


def test_divergence_with_more_terms_than_blocks(spark, monkeypatch):
    # Made-up terms, and language names with the characters that part stored terms.
    monkeypatch.setattr(divergence, "SUMS_AT_ONCE", 50)
    letters = "abcdefghijklmnopqrst"
    terms = [x + y for x in letters for y in letters]
    rows = [
        (k, " ".join(terms[j] for j in range(400) if j * (k + 3) % 7 < 3), ["a b:c", "100%+é"][k % 2], "xyz"[k % 3])
        for k in range(24)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = divergence.source_divergence(docs, top_terms=5)
    assert sorted(map(tuple, found.collect())) == plain_divergence(rows, 3, 5)
