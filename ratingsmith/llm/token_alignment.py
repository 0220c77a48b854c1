"""How the tokens of two tokenizers line up, text by text and over a whole corpus.

Where a token of each tokenizer ends at the same byte, a text can be cut. The
tokens between neighbouring cuts are a group. A fragment holds the tokens of a
stretch of text: those before its first cut are an open prefix, those between
cuts are closed groups, those after the last are an open suffix. Joining two
fragments looks only at the open ends that meet, and it does not matter in
which order neighbours are joined. So a very long text is encoded in chunks by
many tasks, and a tree of joins puts the fragments together.

Each tokenizer has its own safe places to cut a text without changing its
tokens. That is why the open ends of a chunk are seldom empty.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from ratingsmith.functions.storage import checkpoint, new_work_dir
from ratingsmith.llm.text import bounded_slices, ranges, row_and, struct_of
from ratingsmith.llm.token_files import PieceTokenizer, byte_level_tokens

CHUNK_BYTES = 1 << 16
FRAGMENTS_PER_JOIN = 8
SLICE_BYTES = 1 << 20
CACHED_CHARS = 1 << 20
WORDS_AT_ONCE = 2048

_SPACE_MARK = "▁"
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
_WIDE_GAP = re.compile(r"\s ")
_SPACE_AHEAD = re.compile(r"(?<=\S) ")


class Spellings:
    """The bytes of numbered tokens, looked up for whole arrays of numbers."""

    def __init__(self, words: list[bytes]):
        self.lengths = np.array([len(w) for w in words], dtype=np.int64)
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._data = np.frombuffer(b"".join(words), dtype=np.uint8)

    def join(self, numbers: np.ndarray, block: int = 1 << 16) -> bytes:
        """The words with these numbers, one after another."""
        parts = (numbers[k : k + block] for k in range(0, len(numbers), block))
        return b"".join([self._data[ranges(self._starts[x], self.lengths[x])].tobytes() for x in parts])


class PieceModel:
    """A sentencepiece BPE model and the bytes of its pieces."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(k) for k in range(self._model.get_piece_size())]
        raw = [_BYTE.fullmatch(x) for x in pieces]
        whole = [x.replace(_SPACE_MARK, " ") for x in pieces]
        self.spelled = Spellings([bytes([int(b[1], 16)]) if b else x.encode() for x, b in zip(whole, raw, strict=True)])
        self._joined = {x[k : k + 2] for x, b in zip(whole, raw, strict=True) if not b for k in range(len(x) - 1)}

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text that starts with a space."""
        if text == " ":  # the model puts no space before an empty text
            return self.encode_inside(text)
        return np.array(self._model.encode(text[1:]), dtype=np.int64)

    def encode_inside(self, text: str) -> np.ndarray:
        """The ids of a later part of a text, which need not start with a space."""
        return np.array(self._model.encode("\n" + text)[2:], dtype=np.int64)

    def cut_after(self, text: str, place: int) -> int:
        """The first place from ``place`` on that no piece can cross: no piece has the two characters around it."""
        while 0 < place < len(text) and text[place - 1 : place + 1] in self._joined:
            place += 1
        return min(place, len(text))


class TokenizerPair:
    """The two tokenizers and the bytes that each of their tokens stands for."""

    def __init__(self, first_path: str, second_path: str):
        self.first = PieceTokenizer(first_path, CACHED_CHARS)
        self.second = PieceModel(second_path)
        self.spelled = (Spellings(byte_level_tokens(first_path)), self.second.spelled)
        size = max(len(x.lengths) for x in self.spelled)
        #: Each id followed by a comma, then by what ends a group's ids: a bar (first) or a semicolon (second).
        self.written = Spellings([f"{k}{end}".encode() for end in ",|;" for k in range(size)])
        self.size = size

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Both tokenizers' ids of a text that starts with a space."""
        return np.frombuffer(self.first.encode([text])[0], dtype="<u4").astype(np.int64), self.second.encode(text)

    def encode_words(self, words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of all ``words``, which start with a space, and how many each has (none if its bytes are not kept).

        The words are encoded as one text. If that gives back their bytes, and
        no token runs from one to the next, the ids are those of each word by
        itself. Otherwise both halves are tried apart. Both libraries need many
        times a text's size while they encode it, so many words go in turns.
        """
        if len(words) > WORDS_AT_ONCE:
            turns = [self.encode_words(words[k : k + WORDS_AT_ONCE]) for k in range(0, len(words), WORDS_AT_ONCE)]
            return tuple([np.concatenate(x) for x in zip(*side, strict=True)] for side in zip(*turns, strict=True))
        ids = self.encode("".join(words))
        raw = [w.encode() for w in words]
        borders = np.cumsum([len(x) for x in raw])
        ends = [np.cumsum(x.lengths[i]) for x, i in zip(self.spelled, ids, strict=True)]
        last = [np.searchsorted(e, borders) for e in ends]
        if all(
            len(e) and e[-1] == borders[-1] and (e[k] == borders).all() and x.join(i) == b"".join(raw)
            for x, i, e, k in zip(self.spelled, ids, ends, last, strict=True)
        ):
            return list(ids), [np.diff(k + 1, prepend=0) for k in last]
        if len(words) == 1:
            return [np.zeros(0, dtype=np.int64)] * 2, [np.zeros(1, dtype=np.int64)] * 2
        halves = self.encode_words(words[: len(words) // 2]), self.encode_words(words[len(words) // 2 :])
        return tuple([np.concatenate(x) for x in zip(*both, strict=True)] for both in zip(*halves, strict=True))


@lru_cache(maxsize=2)
def _pair(first_path: str, second_path: str) -> TokenizerPair:
    return TokenizerPair(first_path, second_path)


def default_paths() -> tuple[str, str]:
    """The byte-level and the sentencepiece tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@dataclass
class Fragment:
    """Tokens of a stretch of text by both tokenizers.

    ``ids`` has each tokenizer's tokens, ``begins`` the byte at which the first
    of them starts, and ``cuts`` (2 x n) how many of them end at or before each
    shared end.
    """

    ids: tuple[np.ndarray, np.ndarray]
    begins: tuple[int, int]
    cuts: np.ndarray


def fragment_of(ids: tuple[np.ndarray, np.ndarray], begins: tuple[int, int], lengths: tuple[np.ndarray, np.ndarray]) -> Fragment:
    """The fragment of some neighbouring tokens; ``lengths`` has the bytes of every token id."""
    first, second = (begin + np.cumsum(size[x]) for begin, size, x in zip(begins, lengths, ids, strict=True))
    place = np.searchsorted(second, first)
    shared = np.flatnonzero(np.append(second, -1)[place] == first)
    return Fragment(ids, begins, np.stack([shared, place[shared]]) + 1)


def join_fragments(left: Fragment, right: Fragment, lengths: tuple[np.ndarray, np.ndarray]) -> Fragment:
    """The fragment of two that follow each other: only the open ends between them are compared."""
    closed = left.cuts[:, -1] if left.cuts.size else np.zeros(2, dtype=np.int64)
    until = right.cuts[:, 0] if right.cuts.size else [len(x) for x in right.ids]
    seam = tuple(np.concatenate([x[a:], y[:b]]) for x, y, a, b in zip(left.ids, right.ids, closed, until, strict=True))
    begins = tuple(int(at + size[x[:a]].sum()) for at, size, x, a in zip(left.begins, lengths, left.ids, closed, strict=True))
    before = np.array([[len(x)] for x in left.ids])
    cuts = [left.cuts, fragment_of(seam, begins, lengths).cuts + closed[:, None], right.cuts[:, 1:] + before]
    ids = tuple(np.concatenate(x) for x in zip(left.ids, right.ids, strict=True))
    return Fragment(ids, left.begins, np.concatenate(cuts, axis=1))


def _squeeze(numbers: np.ndarray) -> bytes:
    """Whole numbers below 2**32, compressed with bytes of one weight side by side."""
    planes = np.ascontiguousarray(numbers, dtype="<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.ZstdCompressor(level=3).compress(planes.tobytes())


def _unsqueeze(blob: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), dtype=np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4")[:, 0].astype(np.int64)


def _links(ids: tuple[np.ndarray, np.ndarray], lengths: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every pair of tokens whose bytes overlap, as a number made of both ids.

    Each end of a token closes one overlap. First come those at the ends of
    first tokens, then those at ends that only second tokens have; the last
    array has the places of these.
    """
    ends = [np.cumsum(size[x]) for size, x in zip(lengths, ids, strict=True)]
    over = np.searchsorted(ends[1], ends[0])
    alone = np.ones(len(ids[1]), dtype=bool)
    alone[over[ends[1][over] == ends[0]]] = False
    alone = np.flatnonzero(alone)
    under = np.searchsorted(ends[0], ends[1][alone])
    return (ids[0] << 32) | ids[1][over], (ids[0][under] << 32) | ids[1][alone], alone


def words_of(text: str) -> list[str]:
    """``text``, after a space, cut at every space that follows another character than white space."""
    if _WIDE_GAP.search(f" {text}"):
        places = [0, *(x.start() for x in _SPACE_AHEAD.finditer(f" {text}")), len(text) + 1]
        return [f" {text}"[a:b] for a, b in zip(places, places[1:])]
    return [f" {x}" for x in text.split(" ")]


_SLICE = (
    "n_words array<long>, sequence binary, words binary, first binary, second binary, groups binary,"
    " pairs array<long>, times array<long>"
)


def _slice_arrays(
    rows: pa.Array, n_words: np.ndarray, sequence: np.ndarray, words: np.ndarray, fragment: Fragment, lengths: tuple[np.ndarray, np.ndarray]
) -> list[pa.Array]:
    """One row: the ``rows`` of some texts, the words of each, the tokens of distinct words, and the pairs these link.

    ``words`` has how many tokens of each tokenizer, and how many groups, each distinct word has.
    """
    own, other, alone = _links(fragment.ids, lengths)
    often = np.bincount(sequence, minlength=words.shape[1])
    times = np.concatenate([np.repeat(often, words[0]), np.repeat(often, words[1])[alone]])
    codes = np.concatenate([own, other])
    order = np.argsort(codes)
    heads = np.flatnonzero(np.diff(codes[order], prepend=-1))
    sums = np.add.reduceat(times[order], heads) if len(heads) else times
    blobs = [sequence, words.reshape(-1), *fragment.ids, np.diff(fragment.cuts, prepend=0).reshape(-1)]
    whole = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)
    count, *lists = (pa.array([x], pa.list_(pa.int64())) for x in (n_words, codes[order][heads], sums))
    return [whole, count, *(pa.array([_squeeze(x)], pa.binary()) for x in blobs), *lists]


def _short_texts(rows: DataFrame, paths: tuple[str, str], schema: StructType) -> DataFrame:
    """Slices of texts whose distinct words are encoded once each."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(*paths)
        lengths = tuple(x.lengths for x in pair.spelled)
        for batch, raw in bounded_slices(batches, "text", SLICE_BYTES):
            number: defaultdict = defaultdict(count().__next__)
            found = [[number[w] for w in words_of(t.decode())] if t else [] for t in raw]
            # Words that end in white space could share a token with the next one.
            inner, last = [], []
            for w in number:
                (last if w[-1].isspace() else inner).append(w)
            parts = [pair.encode_words(x) for x in ([inner] if inner else []) + [[w] for w in last]]
            ids = tuple(np.concatenate([np.zeros(0, dtype=np.int64), *(p[0][k] for p in parts)]) for k in (0, 1))
            sizes = np.stack([np.concatenate([np.zeros(0, dtype=np.int64), *(p[1][k] for p in parts)]) for k in (0, 1)])
            place = np.empty(len(number), dtype=np.int64)
            place[[number[w] for w in [*inner, *last]]] = np.arange(len(number))
            sequence = [place[x] if x and sizes[0][place[x]].all() else place[:0] for x in found]
            fragment = fragment_of(ids, (0, 0), lengths)
            n_groups = np.diff(np.searchsorted(fragment.cuts[0], np.cumsum(sizes[0]), side="right"), prepend=0)
            words = np.concatenate([sizes, n_groups[None]])
            n_words = np.array([len(x) for x in sequence])
            arrays = _slice_arrays(batch.column(0), n_words, np.concatenate(sequence), words, fragment, lengths)
            yield pa.RecordBatch.from_arrays(arrays, names)

    names = schema.fieldNames()
    return rows.mapInArrow(encode, schema)


def _long_texts(rows: DataFrame, paths: tuple[str, str], schema: StructType, chunk_bytes: int) -> DataFrame:
    """The same for texts encoded in chunks by several tasks, each in a slice of its own."""
    spark = rows.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(*paths)
        for batch, raw in bounded_slices(batches, "text", 1):
            text = " " + raw[0].decode()
            first, second = [0], [0]
            for place in range(chunk_bytes, len(text), chunk_bytes):
                ahead = _SPACE_AHEAD.search(text, max(place, first[-1]))
                first.append(ahead.start() if ahead else len(text))
                second.append(pair.second.cut_after(text, max(place, second[-1])))
            at = [0, 0]
            for number, (a, b, c, d) in enumerate(zip(first, second, [*first[1:], len(text)], [*second[1:], len(text)])):
                parts = text[a:c], text[b:d]
                row = batch.column(0) if number == 0 else pa.nulls(1, batch.column(0).type)
                columns = [row, batch.column(2), *(pa.array([x]) for x in (number, *parts, *at))]
                yield pa.RecordBatch.from_arrays(columns, chunk_names)
                at = [x + len(part.encode()) for x, part in zip(at, parts, strict=True)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(*paths)
        lengths = tuple(x.lengths for x in pair.spelled)
        for batch in batches:
            for k in range(batch.num_rows):
                chunk = {name: batch.column(name)[k].as_py() for name in chunk_names[1:]}
                texts = chunk["first"], chunk["second"]
                second = pair.second.encode_inside if chunk["number"] else pair.second.encode
                ids = np.frombuffer(pair.first.encode([texts[0]])[0], dtype="<u4").astype(np.int64), second(texts[1])
                whole = all(x.join(i) == t.encode() for x, i, t in zip(pair.spelled, ids, texts, strict=True))
                fragment = fragment_of(ids, (chunk["first_at"], chunk["second_at"]), lengths)
                head = [batch.column("row").slice(k, 1), *(pa.array([chunk[x]]) for x in ("place", "number"))]
                yield pa.RecordBatch.from_arrays([*head, *_fragment_arrays(fragment, whole)], fragment_names)

    def join(fragments: pa.Table) -> pa.Table:
        lengths = tuple(x.lengths for x in _pair(*paths).spelled)
        fragments = fragments.sort_by("number")
        joined, whole = None, True
        for x in fragments.select(fragment_names[3:]).to_pylist():
            part = Fragment((_unsqueeze(x["first"]), _unsqueeze(x["second"])), tuple(x["begins"]), _unsqueeze(x["cuts"]).reshape(2, -1))
            joined, whole = join_fragments(joined, part, lengths) if joined else part, whole and x["whole"]
        head = fragments.slice(0, 1)
        arrays = [head["row"], head["place"], pa.array([head["number"][0].as_py() // FRAGMENTS_PER_JOIN])]
        return pa.table([*arrays, *_fragment_arrays(joined, whole)], names=fragment_names)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = tuple(x.lengths for x in _pair(*paths).spelled)
        for batch in batches:
            for k in range(batch.num_rows):
                x = {name: batch.column(name)[k].as_py() for name in fragment_names[3:]}
                ids, cuts = (_unsqueeze(x["first"]), _unsqueeze(x["second"])), _unsqueeze(x["cuts"]).reshape(2, -1)
                words = np.array([[len(ids[0])], [len(ids[1])], [cuts.shape[1]]])  # the whole text is one word
                sequence = np.zeros(int(x["whole"]), dtype=np.int64)
                arrays = _slice_arrays(
                    batch.column("row").slice(k, 1), np.array([len(sequence)]), sequence, words, Fragment(ids, (0, 0), cuts), lengths
                )
                yield pa.RecordBatch.from_arrays(arrays, names)

    names = schema.fieldNames()
    chunks = row_and(rows, "place long, number long, first string, second string, first_at long, second_at long")
    fragments = row_and(
        rows, "place long, number long, first binary, second binary, begins array<long>, cuts binary, whole boolean"
    )
    for kind in (chunks, fragments):
        kind["row"].nullable = True
    chunk_names, fragment_names = chunks.fieldNames(), fragments.fieldNames()
    staged = new_work_dir(spark, "text-chunks")
    rows.withColumn("place", F.monotonically_increasing_id()).mapInArrow(cut, chunks).write.parquet(staged)
    stored = spark.read.parquet(staged)
    most = (stored.agg(F.max("number")).first()[0] or 0) + 1
    spread = stored.repartition("place", "number")
    # The last step of a stage also finishes: a step of its own would double the Python processes and their tokenizers.
    if most == 1:
        return spread.mapInArrow(lambda batches: finish(encode(batches)), schema)
    found = spread.mapInArrow(encode, fragments)
    while most > FRAGMENTS_PER_JOIN:
        found = found.groupBy("place", F.expr(f"number div {FRAGMENTS_PER_JOIN}")).applyInArrow(join, fragments)
        most = -(-most // FRAGMENTS_PER_JOIN)
    return found.groupBy("place").applyInArrow(lambda x: pa.Table.from_batches(finish(join(x).to_batches())), schema)


def _fragment_arrays(fragment: Fragment, whole: bool) -> list[pa.Array]:
    first, second = (pa.array([_squeeze(x)], pa.binary()) for x in fragment.ids)
    return [first, second, pa.array([fragment.begins], pa.list_(pa.int64())), pa.array([_squeeze(fragment.cuts.reshape(-1))], pa.binary()), pa.array([whole])]


def _write_groups(pair: TokenizerPair, ids: tuple[np.ndarray, np.ndarray], sizes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups as ``a1,a2|b1;`` and so on, and how long each is."""
    ends = [np.cumsum(x) for x in sizes]
    written = np.empty(len(ids[0]) + len(ids[1]), dtype=np.int64)
    last = [np.zeros(len(x), dtype=np.int64) for x in ids]
    for k in (0, 1):
        last[k][ends[k] - 1] = (k + 1) * pair.size
        # The first tokenizer's ids of a group stand before the second one's.
        ahead = ends[1] - sizes[1] if k == 0 else ends[0]
        written[np.arange(len(ids[k])) + np.repeat(ahead, sizes[k])] = ids[k] + last[k]
    long = np.concatenate([[0], np.cumsum(pair.written.lengths[written])])
    return pair.written.join(written), np.diff(long[np.append(0, ends[0] + ends[1])])


def align_tokens(
    docs: DataFrame,
    keep: list[str],
    text_col: str = "text",
    paths: tuple[str, str] | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """How the tokens of each text line up under a byte-level and a sentencepiece tokenizer.

    Both encode the text with a space before it. Columns: ``row`` (a struct of
    the ``keep`` columns), ``n_first`` and ``n_second`` (tokens), ``n_groups``,
    ``n_links`` (pairs of tokens whose bytes overlap), ``n_best`` (links whose
    pair of ids is linked most often in the corpus of all with that second id,
    ties included), ``count_sum`` (over the links, how often the corpus has
    their pair) and ``groups``, such as ``5,17|9;3|4,4``.

    Null and empty texts have no tokens, nor have texts that one of the
    tokenizers does not give back byte for byte. Repeated rows all count.
    """
    paths = paths or default_paths()
    spark = docs.sparkSession
    rows = docs.select(struct_of(keep).alias("row"), F.col(text_col).alias("text"))
    schema = StructType([StructField("rows", ArrayType(rows.schema["row"].dataType)), *StructType.fromDDL(_SLICE).fields])
    is_long = F.coalesce(F.octet_length("text") > chunk_bytes, F.lit(False))
    short = _short_texts(rows.filter(~is_long), paths, schema)
    long = _long_texts(rows.filter(is_long), paths, schema, chunk_bytes)
    staged = new_work_dir(spark, "token-slices")
    numbered = short.unionByName(long).withColumn("slice", F.monotonically_increasing_id())
    numbered.write.option("compression", "zstd").parquet(staged)
    slices = spark.read.parquet(staged)

    linked = slices.select("slice", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "slice", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")
    )
    totals = linked.groupBy("pair").agg(F.sum("times").alias("count"))
    # One second id is linked with no more ids than the first tokenizer has.
    same_second = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))
    totals = checkpoint(totals.withColumn("best", F.col("count") == F.max("count").over(same_second)))
    answers = linked.join(totals, "pair").groupBy("slice").agg(F.sort_array(F.collect_list(F.struct("pair", "count", "best"))).alias("known"))
    both = slices.drop("times", "pairs").join(answers, "slice", "left").select(
        "rows", "n_words", "sequence", "words", "first", "second", "groups",
        F.col("known.pair").alias("pairs"), F.col("known.count").alias("counts"), F.col("known.best").alias("best"),
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(*paths)
        lengths = tuple(x.lengths for x in pair.spelled)
        for batch in batches:
            for k in range(batch.num_rows):
                x = {name: batch.column(name)[k] for name in batch.schema.names}
                ids = tuple(_unsqueeze(x[name].as_py()) for name in ("first", "second"))
                words, sizes = _unsqueeze(x["words"].as_py()).reshape(3, -1), _unsqueeze(x["groups"].as_py()).reshape(2, -1)
                edges = np.concatenate([np.zeros((3, 1), dtype=np.int64), np.cumsum(words, axis=1)], axis=1)
                sums, written = np.zeros((3, words.shape[1]), dtype=np.int64), [b""] * words.shape[1]
                if x["pairs"].is_valid:
                    pairs, counts = x["pairs"].values.to_numpy(), x["counts"].values.to_numpy()
                    best = x["best"].values.to_numpy(zero_copy_only=False).astype(np.int64)
                    own, other, alone = _links(ids, lengths)
                    for codes, at in ((own, edges[0]), (other, np.searchsorted(alone, edges[1]))):
                        # Words of texts that count for nothing may link pairs that no other text has.
                        found = np.minimum(np.searchsorted(pairs, codes), len(pairs) - 1)
                        for n, values in enumerate((np.ones(len(codes), dtype=np.int64), best[found], counts[found])):
                            sums[n] += np.diff(np.concatenate([[0], np.cumsum(values)])[at])
                    text, group_bytes = _write_groups(pair, ids, sizes)
                    ends = np.concatenate([[0], np.cumsum(group_bytes)])[edges[2]].tolist()
                    written = [text[a:b] for a, b in zip(ends, ends[1:])]
                sequence = _unsqueeze(x["sequence"].as_py())
                at = np.concatenate([[0], np.cumsum(x["n_words"].values.to_numpy())])
                totals = [np.diff(np.concatenate([[0], np.cumsum(n[sequence])])[at]) for n in (*words, *sums)]
                order = sequence.tolist()
                groups = [b"".join(map(written.__getitem__, order[a:b]))[:-1].decode() for a, b in zip(at, at[1:])]
                arrays = [x["rows"].values, *map(pa.array, totals), pa.array(groups, pa.string())]
                yield pa.RecordBatch.from_arrays(arrays, names)

    result = row_and(
        rows, "n_first long, n_second long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    )
    names = result.fieldNames()
    return both.mapInArrow(score, result)


def describe_alignment(docs: DataFrame) -> DataFrame:
    """Token counts, groups and links of every document, the groups as a hash."""
    hashed = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return align_tokens(docs, ["doc_id"]).select(
        "row.doc_id",
        F.col("n_first").alias("n_a"),
        F.col("n_second").alias("n_b"),
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        hashed.alias("groups_sha256"),
    )
