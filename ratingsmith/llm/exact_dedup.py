"""Exact deduplication of texts with compressed radix tries.

Each task first folds its own equal texts into one row. These rows are dealt
out by text length and content hash, and every partition inserts its texts
into a Patricia trie. The node where a text ends holds the smallest id of all
its copies, and their number. Equal texts are found by comparing their bytes;
the hash only decides where they meet.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsmith.functions.storage import new_work_dir
from ratingsmith.llm.text import bounded_slices

TRIE_BYTES = 128 << 20
FOLDED_BYTES = 32 << 20


def normalise_spaces(text: bytes) -> bytes:
    """``text`` with each run of ASCII white space replaced by one space."""
    inner = b" ".join(text.split())
    if not inner:
        return b" " if text else b""
    return b" " * text[:1].isspace() + inner + b" " * text[-1:].isspace()


@dataclass(slots=True)
class _Node:
    """A node below an edge labelled ``label``; ``owner`` is set where a text ends."""

    label: bytes
    below: dict[int, _Node | _Spill] = field(default_factory=dict)
    owner: _Owner | None = None


@dataclass(slots=True)
class _Owner:
    """The smallest (id, row) of the copies of a text, their number and their rows."""

    smallest: tuple
    copies: int
    rows: list[int]

    def add(self, other: _Owner) -> None:
        self.smallest = min(self.smallest, other.smallest)
        self.copies += other.copies
        self.rows += other.rows


class _Spill:
    """A subtree kept as a temporary file of what remains of its texts below it."""

    def __init__(self, limit: int):
        self._file, self._limit = tempfile.TemporaryFile(), limit

    def write(self, rest: bytes, owner: _Owner) -> None:
        pickle.dump((rest, owner.smallest, owner.copies, owner.rows), self._file)

    def texts(self) -> Iterator[tuple[bytes, _Owner]]:
        """What was written; the file is gone afterwards."""
        with self._file as file:
            file.seek(0)
            while True:
                try:
                    rest, *owner = pickle.load(file)
                except EOFError:
                    return
                yield rest, _Owner(*owner)

    def owners(self) -> Iterator[_Owner]:
        trie = PatriciaTrie(self._limit)
        for rest, owner in self.texts():
            trie.insert(rest, owner)
        yield from trie.owners()


def _shared(label: bytes, text: bytes, at: int) -> int:
    """How many bytes of ``label`` also stand at ``text[at:]``."""
    low, high = 0, len(label)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[:middle], at):
            low = middle
        else:
            high = middle - 1
    return low


class PatriciaTrie:
    """A compressed radix trie over full byte strings, which spills its largest subtrees.

    Once the edges hold more than ``limit`` bytes, the heaviest subtree of the
    first node that branches moves to a temporary file. Later texts that
    belong there follow it, and get a trie of their own when owners are read.
    """

    def __init__(self, limit: int = TRIE_BYTES):
        self._root, self._limit, self._held = _Node(b""), limit, 0

    def insert(self, text: bytes, owner: _Owner) -> None:
        node, at = self._root, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                node.below[text[at]] = _Node(text[at:], owner=owner)
                self._held += len(text) - at
                if self._held > self._limit:
                    self._spill()
                return
            if isinstance(child, _Spill):
                child.write(text[at:], owner)
                return
            if not text.startswith(child.label, at):
                shared = _shared(child.label, text, at)
                upper = node.below[text[at]] = _Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.below[child.label[0]] = child
                child = upper
            node, at = child, at + len(child.label)
        if node.owner:
            node.owner.add(owner)
        else:
            node.owner = owner

    def _spill(self) -> None:
        node = self._root
        while len(node.below) == 1 and isinstance(child := next(iter(node.below.values())), _Node) and child.below:
            node = child
        held = {
            key: sum(len(n.label) for n in _nodes(child))
            for key, child in node.below.items()
            if isinstance(child, _Node)
        }
        if len(node.below) > 1 and held:  # a text alone stays, however long
            heaviest = max(held, key=held.get)
            spill = _Spill(self._limit)
            for rest, owner in _texts(node.below[heaviest]):
                spill.write(rest, owner)
            node.below[heaviest] = spill
        self._held = sum(len(n.label) for n in _nodes(self._root))

    def owners(self) -> Iterator[_Owner]:
        """One owner for each distinct text."""
        for node in _nodes(self._root):
            if node.owner:
                yield node.owner
            for child in node.below.values():
                if isinstance(child, _Spill):
                    yield from child.owners()


def _nodes(top: _Node) -> Iterator[_Node]:
    waiting = [top]
    while waiting:
        node = waiting.pop()
        yield node
        waiting += [x for x in node.below.values() if isinstance(x, _Node)]


def _texts(top: _Node) -> Iterator[tuple[bytes, _Owner]]:
    """The texts that end below ``top``'s edge, that edge included."""
    waiting = [(top.label, top)]
    while waiting:
        text, node = waiting.pop()
        if node.owner:
            yield text, node.owner
        for child in node.below.values():
            if isinstance(child, _Node):
                waiting.append((text + child.label, child))
            else:
                yield from ((text + rest, owner) for rest, owner in child.texts())


def fold_copies(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row for each distinct text of a slice of a task's rows, with the ids that have it.

    ``row`` is unique, ``ids`` ascend with nulls last, and ``text`` has its
    white space normalised.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for rows, texts in bounded_slices(batches, text_col, FOLDED_BYTES):
            found: dict[bytes, list] = {}
            for name, text in zip(rows.column(0).to_pylist(), texts, strict=True):
                found.setdefault(normalise_spaces(text), []).append(name)
            ids = [sorted(x, key=lambda i: (i is None, i)) for x in found.values()]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(range(row, row + len(found)), pa.int64()),
                    pa.array(map(len, found), pa.int64()),
                    pa.array([xxhash.xxh64_intdigest(t) >> 1 for t in found], pa.int64()),
                    pa.array([hashlib.sha256(t).hexdigest() for t in found], pa.string()),
                    pa.array(ids, pa.list_(rows.schema.field(0).type)),
                    pa.array(found, pa.binary()),
                ],
                ["row", "length", "hash", "text_sha256", "ids", "text"],
            )
            row += len(found)

    return docs.select(id_col, text_col).mapInArrow(
        fold, f"row long, length long, hash long, text_sha256 string, ids array<{kind}>, text binary"
    )


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, keep_id, group_size, kept, text_sha256``: which row stays of each group of equal texts.

    Texts are equal when they are identical after white space is normalised;
    null counts as empty. The row with the smallest id stays (null ids rank
    last), and of repeated rows with that id one stays. All rows are returned,
    dropped ones too. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    staged = new_work_dir(spark, "texts")
    fold_copies(docs, id_col, text_col).write.option("compression", "zstd").parquet(staged)
    folded = spark.read.parquet(staged)

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, id_type = PatriciaTrie(), None
        for rows, texts in bounded_slices(batches, "text"):
            id_type = rows.schema.field("smallest").type
            columns = (rows.column(name).to_pylist() for name in ("row", "smallest", "copies"))
            for text, row, smallest, copies in zip(texts, *columns, strict=True):
                trie.insert(text, _Owner((smallest is None, () if smallest is None else (smallest,), row), copies, [row]))
        found: list[tuple] = []
        for owner in trie.owners():
            absent, smallest, first = owner.smallest
            found += [(row, None if absent else smallest[0], owner.copies, first) for row in owner.rows]
            if len(found) >= 10_000:
                yield _owner_rows(found, id_type)
                found = []
        if found:
            yield _owner_rows(found, id_type)

    owners = (
        folded.select("row", F.col("ids")[0].alias("smallest"), F.size("ids").cast("long").alias("copies"), "length", "hash", "text")
        .repartition("length", "hash")
        .mapInArrow(own, f"row long, keep_id {kind}, group_size long, first_row long")
    )
    return (
        folded.select("row", "text_sha256", F.posexplode("ids").alias("place", "id"))
        .join(owners, "row")
        .select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            ((F.col("row") == F.col("first_row")) & (F.col("place") == 0)).alias("kept"),
            "text_sha256",
        )
    )


def _owner_rows(found: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    rows, smallest, copies, first = zip(*found, strict=True)
    columns = [pa.array(rows, pa.int64()), pa.array(smallest, id_type), pa.array(copies, pa.int64()), pa.array(first, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["row", "keep_id", "group_size", "first_row"])
