"""Token alignment against the tokenizer libraries and a plain count of all links."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingsmith.llm import token_alignment as alignment

# Made-up texts with nulls, repeated rows, text that a tokenizer changes, and columns named like results.
ODD = [
    (1, "It's  a  test,\n\n isn't it? 'll 漢字 🙂", "x", "y"),
    (2, None, None, None),
    (3, "", "x", None),
    (3, "the cat sat on the mat ", "x", None),
    (3, "the cat sat on the mat ", "x", None),
    (None, " ", None, None),
    (5, "a ▁ mark", None, None),
    (6, "<|endoftext|> <s> a\tb \n c　d\xa0 e", None, None),
    (7, "<0x41>", None, None),
]


def plain_alignment(texts):
    """Groups and links of each text, from the libraries' own tokens."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first_path, second_path = alignment.default_paths()
    first, second = Tokenizer.from_file(first_path), SentencePieceProcessor(model_file=second_path)
    first.encode_special_tokens = True
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printed]
    byte = {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(hidden)}
    found = []
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False) if text else None
        a = [(i, bytes(byte[c] for c in t)) for i, t in zip(a.ids, a.tokens)] if text else []
        b = second.encode(text) if text else []
        b = [
            (i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
            for i, p in zip(b, map(second.id_to_piece, b))
        ]
        if any(b"".join(x for _, x in side) != f" {text}".encode() for side in (a, b)):
            a, b = [], []
        ends = [list(accumulate(len(x) for _, x in side)) for side in (a, b)]
        groups, k, m = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            i, j = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(",".join(str(x) for x, _ in a[k:i]) + "|" + ",".join(str(x) for x, _ in b[m:j]))
            k, m = i, j
        links, i, j = [], 0, 0
        while i < len(a) and j < len(b):
            links.append((a[i][0], b[j][0]))
            x, y = ends[0][i], ends[1][j]
            i, j = i + (x <= y), j + (y <= x)
        found.append((len(a), len(b), groups, links))
    counts = Counter(link for *_, links in found for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return [
        (a, b, len(g), len(x), sum(counts[p] == best[p[1]] for p in x), sum(counts[p] for p in x), ";".join(g))
        for a, b, g, x in found
    ]


def check(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, `n-chars` string, groups string")
    found = alignment.align_tokens(docs, docs.columns, **options).collect()
    expected = plain_alignment([r[1] for r in rows])
    assert sorted((str(x[0][:2]), *x[1:]) for x in found) == sorted(
        (str(tuple(r[:2])), *e) for r, e in zip(rows, expected, strict=True)
    )


@pytest.mark.parametrize("chunk", [1 << 16, 16])
def test_alignment_equals_plain_count(spark, chunk):
    check(spark, ODD, chunk_bytes=chunk)


def test_long_texts_in_chunks(spark):
    draw = random.Random(5)
    words = ["the", "naïve", "don't", "  ", "\n", "漢字漢字", "Straße", "x" * 30, "1234567", "🙂", "ational"]
    long = "".join(draw.choice(words) + draw.choice(["", " "]) for _ in range(4000))
    rows = [(1, long, None, None), (2, long[:9000], None, None), (3, "y" * 5000, None, None), (4, "the naïve", None, None)]
    check(spark, rows, chunk_bytes=700)


def test_no_rows_and_digest(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, a string, b string")
    assert alignment.describe_alignment(docs.limit(0)).count() == 0
    found = {x.doc_id: x.groups_sha256 for x in alignment.describe_alignment(docs.filter("doc_id in (2, 7)")).collect()}
    assert found == {2: "", 7: hashlib.sha256(plain_alignment(["<0x41>"])[0][6].encode()).hexdigest()}


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=12), st.lists(st.integers(1, 3), min_size=1, max_size=12), st.data())
def test_joining_fragments_is_associative(a, b, data):
    lengths = (np.arange(4), np.arange(4))  # token k has k bytes
    sides = (np.array(a), np.array(b))
    parts, at = [], [0, 0]
    for step in range(3):
        taken = [data.draw(st.integers(0, len(x))) if step < 2 else len(x) for x in sides]
        parts.append(alignment.fragment_of(tuple(x[:n] for x, n in zip(sides, taken)), tuple(at), lengths))
        at = [p + int(x[:n].sum()) for p, x, n in zip(at, sides, taken)]
        sides = tuple(x[n:] for x, n in zip(sides, taken))
    join = alignment.join_fragments
    whole = alignment.fragment_of((np.array(a), np.array(b)), (0, 0), lengths).cuts.tolist()
    left = join(join(*parts[:2], lengths), parts[2], lengths).cuts.tolist()
    right = join(parts[0], join(*parts[1:], lengths), lengths).cuts.tolist()
    assert left == right
    # Ends that meet only across a seam longer than the open parts are found whichever side has them.
    assert left == whole


def test_many_words_are_encoded_in_turns(monkeypatch):
    pair = alignment.TokenizerPair(*alignment.default_paths())
    words, lengths, encode = [f" w{k}" for k in range(5000)], [], pair.encode
    monkeypatch.setattr(pair, "encode", lambda text: lengths.append(len(text)) or encode(text))
    ids, sizes = pair.encode_words(words)
    assert max(lengths) < len("".join(words)) / 2
    for side, n, expected in zip(ids, sizes, encode("".join(words)), strict=True):
        assert side.tolist() == expected.tolist()
        assert len(n) == len(words) and n.sum() == len(side)
