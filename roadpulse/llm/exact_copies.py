"""Groups of equal texts, found with an extendible hash index on shared files.

Texts are equal if they differ in nothing but the case of A-Z.  A text's key is a hash of it, and
a directory tells from the key's first bits which bucket it belongs to.  The directory
starts with one bucket and is doubled, by one more bit, as long as a bucket is overfull;
only overfull buckets are split.  Each bucket has one owner task, which goes through its
range of keys in order, chains different texts under one key and compares them byte
by byte.  The entries are written to the shared folder, where documents look them up.

A task sends a text once per batch with a count, however often it occurs there, and the
few groups that hold a large share of all rows are looked up without a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import stored, texts_as_bytes

#: Different keys that a bucket may hold before it is split.
BUCKET_KEYS = 10_000
#: Largest number of leading bits in the directory, so its size is bounded; later buckets just grow.
MOST_BITS = 16
#: A group with more than one in so many rows is frequent; there cannot be more than so many.
FREQUENT_GROUPS = 1000
KEY_BITS = 64

_ENTRY = "bucket int, key long, digest binary, keep_id long, group_size long"


def digest_of(text: bytes) -> bytes:
    """SHA-256 of a text with A-Z lower-cased; bytes beyond ASCII stay as they are."""
    return hashlib.sha256(text.lower()).digest()


def keys_of(digests: list[bytes], key_bits: int) -> np.ndarray:
    """Index keys: the first ``key_bits`` bits of the digests, the rest zero."""
    keys = np.frombuffer(b"".join(digest[:8] for digest in digests), ">u8").astype(np.uint64)
    return keys >> np.uint64(64 - key_bits) << np.uint64(64 - key_bits)


def fingerprints(docs: DataFrame, key_bits: int) -> DataFrame:
    """``doc_id``, ``digest``, ``key`` and its first ``MOST_BITS`` bits as ``slot``, one row per document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [digest_of(text.as_py()) for text in batch["text"]]
            keys = keys_of(digests, key_bits)
            slots = pa.array((keys >> np.uint64(64 - MOST_BITS)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(digests, pa.binary()), pa.array(keys.view(np.int64)), slots], ["doc_id", "digest", "key", "slot"]
            )

    return texts_as_bytes(docs).mapInArrow(scan, "doc_id long, digest binary, key long, slot int")


def directory_of(slot_keys: np.ndarray, bucket_keys: int) -> np.ndarray:
    """The bucket of each value of the keys' first bits, given the number of keys in each finest slot."""
    directory, buckets = np.zeros(1, np.int32), 1
    while len(directory) < len(slot_keys):
        overfull = slot_keys.reshape(len(directory), -1).sum(axis=1) > bucket_keys
        if not overfull.any():
            break
        # Both halves of a doubled slot still lead to its bucket; those of overfull ones part.
        directory = np.repeat(directory, 2)
        parted = 2 * np.flatnonzero(overfull) + 1
        directory[parted] = buckets + np.arange(len(parted))
        buckets += len(parted)
    return directory


def _sent(docs: DataFrame, directory: np.ndarray, key_bits: int) -> DataFrame:
    """Every text once per batch, lower-cased, with its bucket, key, largest ``doc_id`` and number of rows."""
    shared = docs.sparkSession.sparkContext.broadcast(directory)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[bytes, list] = {}
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                entry = found.setdefault(text.as_py().lower(), [None, 0])
                if doc_id is not None and (entry[0] is None or doc_id > entry[0]):
                    entry[0] = doc_id
                entry[1] += 1
            keys = keys_of([digest_of(text) for text in found], key_bits)
            buckets = shared.value[(keys >> np.uint64(32) >> np.uint64(33 - len(shared.value).bit_length())).astype(np.int64)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(buckets),
                    pa.array(keys.view(np.int64)),
                    pa.array(list(found), pa.binary()),
                    pa.array([entry[0] for entry in found.values()], pa.int64()),
                    pa.array([entry[1] for entry in found.values()], pa.int64()),
                ],
                ["bucket", "key", "text", "keep_id", "group_size"],
            )

    return texts_as_bytes(docs).mapInArrow(send, "bucket int, key long, text binary, keep_id long, group_size long")


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries of an owner's rows, which come in order of bucket and key; texts that occur once need none."""
    place, chain = None, []

    def entries(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done, strict=True)) or [()] * 5
        kinds = (pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["bucket", "key", "digest", "keep_id", "group_size"]
        )

    def closed() -> list[tuple]:
        return [(*place, digest_of(text), keep_id, size) for text, keep_id, size in chain if size > 1]

    for batch in batches:
        done = []
        numbers = (batch[name].to_pylist() for name in ("bucket", "key", "keep_id", "group_size"))
        for bucket, key, keep_id, size, text in zip(*numbers, batch["text"], strict=True):
            if place != (bucket, key):
                done += closed()
                place, chain = (bucket, key), []
            text = text.as_py()
            for entry in chain:
                if entry[0] == text:
                    entry[1] = max((i for i in (entry[1], keep_id) if i is not None), default=None)
                    entry[2] += size
                    break
            else:
                chain.append([text, keep_id, size])
        yield entries(done)
    yield entries(closed())


def copy_groups(docs: DataFrame, bucket_keys: int = BUCKET_KEYS, key_bits: int = KEY_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``digest`` of its text, ``keep_id`` and ``group_size``.

    ``keep_id`` is the largest ``doc_id`` among equal texts, the document's own if no other
    text equals it.  Missing texts count as empty ones.  Rows that repeat an id each count; a
    row without an id belongs to its group like any other, and ``keep_id`` is missing only
    where no row of the group has an id.
    """
    prints = stored(fingerprints(docs, key_bits))
    slots = prints.groupBy("slot").agg(F.approx_count_distinct("key").alias("keys"), F.count("*").alias("rows")).collect()
    slot_keys, rows = np.zeros(1 << MOST_BITS, np.int64), sum(slot["rows"] for slot in slots)
    slot_keys[[slot["slot"] for slot in slots]] = [slot["keys"] for slot in slots]
    sent = _sent(docs, directory_of(slot_keys, bucket_keys), key_bits)
    entries = stored(sent.repartition("bucket").sortWithinPartitions("bucket", "key").mapInArrow(_chained, _ENTRY))
    groups = entries.select("digest", "keep_id", "group_size")
    frequent = F.col("group_size") * FREQUENT_GROUPS > rows
    prints, few = prints.select("doc_id", "digest"), F.broadcast(groups.where(frequent))
    others = prints.join(few, "digest", "left_anti").join(groups.where(~frequent), "digest", "left")
    found = prints.join(few, "digest").unionByName(others)
    alone = F.col("group_size").isNull()
    return found.select(
        "doc_id",
        "digest",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
    )


def copy_report(docs: DataFrame) -> DataFrame:
    """The group of each document, whether it is the one that stays, and the digest of its text in hexadecimal."""
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull())
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return copy_groups(docs).select("doc_id", "keep_id", "group_size", kept.alias("kept"), digest)


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, one of each group of equal texts, with all their columns; rows without an id stay."""
    copies = copy_report(docs).where("not kept").select(F.col("doc_id").alias("_copy_id"))
    return docs.join(copies, F.col("_copy_id") == docs["doc_id"], "left_anti")
