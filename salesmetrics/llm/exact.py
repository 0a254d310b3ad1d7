"""Exact deduplication: documents whose texts are equal but for white space.

Texts go to partitions by length and content hash. There each whole text is
inserted into a Patricia trie whose terminal nodes keep the smallest doc_id and
the number of copies. The leading bytes of a trie key are the length and the
hash, and rows arrive in that order. So when a trie reaches its memory limit,
every subtree but the last is complete: it is written out and dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of keys that one trie holds before its complete subtrees are written out.
TRIE_BYTES = 32_000_000
PREFIX = 16


class Node:
    """An edge label, the branches below it by their first byte, and (smallest id, copies) where a text ends."""

    __slots__ = ("below", "label", "owner")

    def __init__(self, label: bytes, owner: tuple | None = None) -> None:
        self.label, self.owner, self.below = label, owner, {}


def smaller(a: tuple, b: tuple) -> tuple:
    """Merge two (id, copies); a null id is larger than any other."""
    return (a[0] if b[0] is None or (a[0] is not None and a[0] <= b[0]) else b[0]), a[1] + b[1]


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the shared start of two byte strings."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if a[low:mid] == b[low:mid] else (low, mid - 1)
    return low


class PatriciaTrie:
    """A compressed radix trie from byte strings to (smallest id, copies)."""

    def __init__(self) -> None:
        self.root, self.size = Node(b""), 0

    def insert(self, key: bytes, owner: tuple) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.below.get(key[at])
            if child is None:
                node.below[key[at]] = Node(key[at:], owner)
                self.size += len(key) - at + 200
                return
            if not key.startswith(child.label, at):
                n = common_prefix(child.label, key[at:at + len(child.label)])
                middle = Node(child.label[:n])
                child.label = child.label[n:]
                middle.below[child.label[0]] = child
                node.below[key[at]] = child = middle
            at += len(child.label)
            node = child
        node.owner = smaller(node.owner, owner) if node.owner else owner

    def items(self) -> Iterator[tuple[bytes, tuple]]:
        """Every key with its owner, in byte order."""
        stack = [(self.root, b"")]
        while stack:
            node, before = stack.pop()
            key = before + node.label
            if node.owner:
                yield key, node.owner
            stack.extend((node.below[x], key) for x in sorted(node.below, reverse=True))


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null counts as empty."""
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", " " * 5)
    return F.regexp_replace(spaced, " {2,}", " ")


def _key(length: int, content_hash: int, text: bytes) -> bytes:
    return length.to_bytes(8, "big") + (content_hash + 2**63).to_bytes(8, "big") + text


def _combine(batches: Iterator[pa.RecordBatch], ordered: bool) -> Iterator[list[tuple[bytes, tuple]]]:
    """Insert rows (length, hash, text, id, copies) into tries and give back what each held.

    ``ordered``: rows come by (length, hash), and no (length, hash) is split between two tries.
    """
    trie, last = PatriciaTrie(), None
    for b in batches:
        for length, content_hash, text, doc_id, copies in zip(*(c.to_pylist() for c in b.columns), strict=True):
            if trie.size > TRIE_BYTES and not (ordered and last == (length, content_hash)):
                yield list(trie.items())
                trie = PatriciaTrie()
            trie.insert(_key(length, content_hash, text), (doc_id, copies))
            last = length, content_hash
    yield list(trie.items())


def _columns(held: list[tuple[bytes, tuple]], id_type: pa.DataType) -> Iterator[tuple[list[bytes], list[pa.Array]]]:
    for at in range(0, len(held), 2000):
        keys, owners = zip(*held[at:at + 2000], strict=True)
        yield keys, [pa.array([x[0] for x in owners], id_type), pa.array([x[1] for x in owners], pa.int64())]


def text_owners(docs: DataFrame) -> DataFrame:
    """(text_sha256, keep_id, group_size) for every distinct normalised text of ``docs``.

    Tasks first combine the copies that they hold, so a text that makes up a third of all rows is
    shuffled once per task.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def before_shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = None
        def seen() -> Iterator[pa.RecordBatch]:
            nonlocal ids
            for b in batches:
                ids = b.column(3).type
                yield b
        for held in _combine(seen(), ordered=False):
            for keys, owners in _columns(held, ids):
                yield pa.record_batch([
                    pa.array([int.from_bytes(k[:8], "big") for k in keys], pa.int64()),
                    pa.array([int.from_bytes(k[8:PREFIX], "big") - 2**63 for k in keys], pa.int64()),
                    pa.array([k[PREFIX:] for k in keys], pa.binary()), *owners],
                    names=["length", "content_hash", "text", "doc_id", "copies"])

    def after_shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = None
        def seen() -> Iterator[pa.RecordBatch]:
            nonlocal ids
            for b in batches:
                ids = b.column(3).type
                yield b
        for held in _combine(seen(), ordered=True):
            for keys, owners in _columns(held, ids):
                digests = [hashlib.sha256(memoryview(k)[PREFIX:]).hexdigest() for k in keys]
                yield pa.record_batch([pa.array(digests, pa.string()), *owners],
                                      names=["text_sha256", "keep_id", "group_size"])

    text = normalised(F.col("text"))
    rows = docs.select(F.octet_length(text).cast("long").alias("length"), F.xxhash64(text).alias("content_hash"),
                       F.encode(text, "UTF-8").alias("text"), "doc_id", F.lit(1).cast("long").alias("copies"))
    combined = rows.mapInArrow(before_shuffle, f"length long, content_hash long, text binary, doc_id {id_type}, copies long")
    return combined.repartition("length", "content_hash").sortWithinPartitions("length", "content_hash").mapInArrow(
        after_shuffle, f"text_sha256 string, keep_id {id_type}, group_size long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    ``keep_id`` is the smallest doc_id among rows of equal text, null only if all are null. Null and
    empty texts are equal. Rows that repeat both the doc_id and the text all have ``kept`` set.
    """
    rows = docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    return rows.join(text_owners(docs), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicate_groups(spark, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
