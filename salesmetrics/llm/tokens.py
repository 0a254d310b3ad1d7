"""Token id files with an index for keyed reads.

Documents are encoded in order of doc_id and written to shard files. A shard
holds the raw ids of its documents one after another, a record for each
document, and a minimal perfect hash index from doc_id to record. A reader
finds a document's ids with two hash functions, one stored fingerprint and one
read, however many documents the shard has.

    ids | records | slots | seeds | footer

Files are written and read through ``pyarrow.fs``, so the folder may be on any
shared store that it supports.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmetrics.session import saved, work_dir

#: Bytes of ids after which a task starts its next shard file.
SHARD_BYTES = 64_000_000
#: Documents after which it does so, however short they are.
SHARD_DOCUMENTS = 1_000_000
#: Encoded words that a worker remembers: the first ones that it meets, which hold the common ones.
REMEMBERED = 1_000_000
RECORD = np.dtype([("doc_id", "<i8"), ("null", "u1"), ("start", "<u8"), ("tokens", "<u8")])
SLOT = np.dtype([("fingerprint", "<u4"), ("record", "<u4"), ("records", "<u4")])
FOOTER = np.dtype([("id_bytes", "<u8"), ("records", "<u8"), ("slots", "<u8"), ("seeds", "<u8"), ("width", "<u8"), ("magic", "S8")])
MAGIC = b"tokids01"
#: A space before a character that is not white space always starts a new piece for byte-level tokenizers.
WORD_START = re.compile(r" (?=\S)")
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
#: A run of letters that such tokenizers keep in one piece whatever stands around it: no other letter,
#: no apostrophe and no longer white space before it.
LETTER_RUN = re.compile(rf"((?: |(?<![^\W\d_])(?<!')(?<!\s\s))[{LETTERS}]++(?![^\W\d_]))")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: printable ones stay, others count on from 256."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*plain}))}


class TextEncoder(dict):
    """Encodes whole texts with a byte-level BPE tokenizer, remembering the ids of words.

    Such a tokenizer never merges across the start of a word or of a letter run. The ids of a text
    are therefore those of its words in turn, and those of a word come from its letter runs, which go
    straight to the tokenizer's model, and from what stands between.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.letters = self.tokenizer.model.tokenize, _byte_letters()
        self.other = lru_cache(50_000)(lambda x: self.tokenizer.encode(x, add_special_tokens=False).ids)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.width = array(self.code).itemsize

    def __missing__(self, word: str) -> bytes:
        ids = self._ids(" " + word)
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def _ids(self, text: str) -> bytes:
        out = array(self.code)
        for n, piece in enumerate(LETTER_RUN.split(text)):
            if n % 2:
                piece = piece.replace(" ", "Ġ") if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
                out.extend([t.id for t in self.model(piece)])
            elif piece:
                out.extend(self.other(piece))
        return out.tobytes()

    def encode(self, text: str) -> bytes:
        """The raw ids of a text. One that spells out an added token goes through the tokenizer whole."""
        if any(t in text for t in self.added):
            return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        first, *words = WORD_START.split(text)
        return self._ids(first) + b"".join(map(self.__getitem__, words))


@cache
def encoder(path: str) -> TextEncoder:
    """One encoder for each worker."""
    return TextEncoder(path)


def mix(x: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    """Scramble 64-bit keys; each seed gives another function."""
    with np.errstate(over="ignore"):
        x = (x ^ (np.asarray(seed).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def doc_keys(doc_id: np.ndarray, null: np.ndarray) -> np.ndarray:
    """Hash keys of ids, with one of its own for null."""
    return np.where(null.astype(bool), np.uint64(0x6E756C6C), mix(doc_id.astype(np.int64).view(np.uint64), 1))


def perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(seeds, slot of each key) of a minimal perfect hash of distinct keys.

    Keys fall into as many buckets as there are keys. The largest buckets first look for a seed that
    sends all their keys to free slots. A bucket of one key names its slot outright, as -1 - slot.
    """
    n = len(keys)
    seeds, slots, free = np.zeros(n, np.int64), np.zeros(n, np.int64), np.ones(n, bool)
    bucket = (mix(keys, 2) % np.uint64(max(n, 1))).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    names, starts, sizes = np.unique(bucket[order], return_index=True, return_counts=True)
    for i in np.argsort(-sizes, kind="stable"):
        if sizes[i] == 1:
            break
        own, seed = order[starts[i]:starts[i] + sizes[i]], 3
        while True:
            at = (mix(keys[own], seed) % np.uint64(n)).astype(np.int64)
            if free[at].all() and len(set(at.tolist())) == len(at):
                break
            seed += 1
        free[at], slots[own], seeds[names[i]] = False, at, seed
    alone = order[starts[sizes == 1]]
    slots[alone] = np.flatnonzero(free)
    seeds[bucket[alone]] = -1 - slots[alone]
    return seeds, slots


def bucket_of(keys: np.ndarray, n: int) -> np.ndarray:
    """Which of the ``n`` seeds of a perfect hash is that of each key."""
    return (mix(keys, 2) % np.uint64(n)).astype(np.int64)


def slot_by(seeds: np.ndarray, keys: np.ndarray, n: int) -> np.ndarray:
    """The slot of each key, given its own seed."""
    return np.where(seeds < 0, -1 - seeds, (mix(keys, seeds) % np.uint64(n)).astype(np.int64))


def slot_of(seeds: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The slots that a hash of :func:`perfect_hash` gives to keys."""
    return slot_by(seeds[bucket_of(keys, len(seeds))], keys, len(seeds))


def _store(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path within it; Hadoop writes local paths as file:/folder."""
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def write_shard(path: str, doc_ids: list[int | None], ids: list[bytes], width: int) -> None:
    """Write one shard file; rows of the same doc_id stand together."""
    records = np.zeros(len(ids), RECORD)
    records["null"] = [x is None for x in doc_ids]
    records["doc_id"] = [x or 0 for x in doc_ids]
    records["tokens"] = [len(x) // width for x in ids]
    records["start"] = np.cumsum(records["tokens"]) - records["tokens"]
    keys, first, count = np.unique(doc_keys(records["doc_id"], records["null"]), return_index=True, return_counts=True)
    seeds, at = perfect_hash(keys)
    slots = np.zeros(len(keys), SLOT)
    slots["fingerprint"][at], slots["record"][at], slots["records"][at] = mix(keys, 0).astype(np.uint32), first, count
    footer = np.array([(sum(map(len, ids)), len(records), len(slots), len(seeds), width, MAGIC)], FOOTER)
    fs, name = _store(path)
    fs.create_dir(name.rpartition("/")[0], recursive=True)
    with fs.open_output_stream(name) as f:
        for part in (*ids, records.tobytes(), slots.tobytes(), seeds.tobytes(), footer.tobytes()):
            f.write(part)


class Shard:
    """A shard file open for reading."""

    def __init__(self, path: str) -> None:
        fs, name = _store(path)
        self.path, self.file = path, fs.open_input_file(name)
        end = self.file.size() - FOOTER.itemsize
        footer = np.frombuffer(self.file.read_at(FOOTER.itemsize, end), FOOTER)[0]
        if footer["magic"] != MAGIC:
            raise ValueError(f"{path} is not a token shard")
        self.dtype, at, self.parts = np.dtype(f"<u{footer['width']}"), int(footer["id_bytes"]), {}
        for name, kind in (("records", RECORD), ("slots", SLOT), ("seeds", np.dtype("<i8"))):
            self.parts[name] = kind, at, int(footer[name])
            at += int(footer[name]) * kind.itemsize

    def part(self, name: str, first: int = 0, count: int | None = None) -> np.ndarray:
        """``count`` entries of the records, slots or seeds, or all from ``first`` on."""
        kind, at, size = self.parts[name]
        count = size - first if count is None else count
        return np.frombuffer(self.file.read_at(count * kind.itemsize, at + first * kind.itemsize), kind)

    def ids(self, record: np.void) -> np.ndarray:
        """The token ids of a record's document."""
        width = self.dtype.itemsize
        return np.frombuffer(self.file.read_at(int(record["tokens"]) * width, int(record["start"]) * width), self.dtype)

    def find(self, doc_id: int | None) -> list[np.ndarray]:
        """The token ids of each document with this id; none if the shard has no such id.

        It reads one seed, one slot and the id's own records, however many documents the shard has.
        """
        size = self.parts["seeds"][2]
        if not size:
            return []
        key = doc_keys(np.array([doc_id or 0]), np.array([doc_id is None]))
        seed = self.part("seeds", int(bucket_of(key, size)[0]), 1)
        slot = self.part("slots", int(slot_by(seed, key, size)[0]), 1)
        if slot["fingerprint"][0] != mix(key, 0).astype(np.uint32)[0]:
            return []
        own = self.part("records", int(slot["record"][0]), int(slot["records"][0]))
        if bool(own["null"][0]) != (doc_id is None) or int(own["doc_id"][0]) != (doc_id or 0):
            return []
        return [self.ids(r) for r in own]

    def indexed(self) -> np.ndarray:
        """The number of every record in turn, as the index finds it by its doc_id."""
        records, slots = self.part("records"), self.part("slots")
        named = records[["doc_id", "null"]]
        own = named[np.flatnonzero(np.concatenate([[True], named[1:] != named[:-1]]))] if len(named) else named
        if len(own) != len(slots):
            raise ValueError(f"{self.path}: the index has {len(slots)} ids, the shard {len(own)}")
        if not len(own):
            return np.zeros(0, np.int64)
        keys = doc_keys(own["doc_id"], own["null"])
        slot = slots[slot_of(self.part("seeds"), keys)]
        count = slot["records"].astype(np.int64)
        found = np.repeat(slot["record"] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        right = (slot["fingerprint"] == mix(keys, 0).astype(np.uint32)).all() and len(found) == len(records)
        if not right or (named[found] != np.repeat(own, count)).any():
            raise ValueError(f"{self.path}: the index misses documents")
        return found


def write_token_shards(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int) -> DataFrame:
    """Encode ``docs(doc_id, text)`` into shard files under ``folder`` and return their manifest.

    The manifest has (path, first_id, last_id, documents, tokens, start) for each file, ``start`` being
    the number of ids in all files before it. Documents stand in order of doc_id, null last; equal
    ids follow their text hash and may span files. A null text is an empty one, which has the end
    id only. A task that is run again writes new files, and only files in the manifest count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part = encoder(tokenizer_path), TaskContext.get().partitionId()
        end, width = array(tokens.code, [end_id]).tobytes(), tokens.width
        doc_ids, ids, shards = [], [], []

        def close() -> None:
            path = f"{folder}/part-{part:06d}-{len(shards):04d}-{uuid.uuid4().hex}.ids"
            write_shard(path, doc_ids, ids, width)
            shards.append({"part": part, "file": len(shards), "path": path, "first_id": doc_ids[0], "last_id": doc_ids[-1],
                           "documents": len(ids), "tokens": sum(map(len, ids)) // width})

        held = 0
        for b in batches:
            for doc_id, text in zip(*b.columns, strict=True):
                doc_ids.append(doc_id.as_py())
                ids.append(tokens.encode(text.as_py() or "") + end)
                held += len(ids[-1])
                if held >= SHARD_BYTES or len(ids) >= SHARD_DOCUMENTS:
                    close()
                    doc_ids, ids, held = [], [], 0
        if ids:
            close()
        if shards:
            yield pa.RecordBatch.from_pylist(shards, pa.schema([
                ("part", pa.int64()), ("file", pa.int64()), ("path", pa.string()), ("first_id", pa.int64()), ("last_id", pa.int64()),
                ("documents", pa.int64()), ("tokens", pa.int64())]))

    order = F.col("doc_id").asc_nulls_last(), F.col("text_hash")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    written = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text").mapInArrow(
        run, "part long, file long, path string, first_id long, last_id long, documents long, tokens long"), "token_manifest")
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return written.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0))).drop("part", "file")


def read_token_shards(manifest: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, path, record) of every document in the shard files.

    Each is found by its doc_id through the shard's index; an index that misses one is an error.
    ``start`` counts the ids of all documents before it. ``ids_crc32`` is taken over the ids as
    little-endian 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path, start in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                shard = Shard(path)
                found = shard.indexed()
                r = shard.part("records")[found]
                crc = [zlib.crc32(shard.ids(x).astype("<u4").tobytes()) for x in r]
                yield pa.record_batch([
                    pa.array(r["doc_id"], mask=r["null"].astype(bool)), pa.array(r["start"].astype(np.int64) + start),
                    pa.array(r["tokens"].astype(np.int64)), pa.array(crc, pa.int64()), pa.array([path] * len(r), pa.string()),
                    pa.array(found, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32", "path", "record"])

    files = manifest.select("path", "start")
    return files.repartition(max(1, files.count()), "path").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long, path string, record long")


def find_document(manifest: DataFrame, doc_id: int | None) -> list[np.ndarray]:
    """The token ids of each document with this id. Only files whose range of ids holds it are opened."""
    null_last = F.col("last_id").isNull()
    holds = null_last if doc_id is None else (F.col("first_id") <= doc_id) & (null_last | (F.col("last_id") >= doc_id))
    return [ids for r in manifest.where(holds).orderBy("start").select("path").collect() for ids in Shard(r.path).find(doc_id)]


def tokenized(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Write ``docs`` as token shards in a new shared folder and list what the files hold.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names, unless a path is given.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_shards(write_token_shards(docs, path, work_dir(docs.sparkSession, "tokens"), end_id))


def token_files(spark, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files of the whole corpus."""
    return tokenized(spark.read.parquet(f"{data_dir}/documents.parquet"))
