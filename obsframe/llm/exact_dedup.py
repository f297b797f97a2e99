"""Exact deduplication: fingerprint counts find what may repeat, whole texts decide.

Every partition counts its texts' 48-bit fingerprints in counting quotient
filters, one per region of the first 12 bits. Of the remaining bits, the first
ones (the quotient) are told by the place of an entry's bit in a row of bits,
so only the last ones (the remainder) are stored, in order: some four bytes an
entry. Filters of one region merge without loss, in order and without sorting.
Only texts whose merged fingerprint occurs more than once are compared byte for
byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.llm.text import read_documents, slices, with_texts
from obsframe.sources.scratch import materialize

#: Bits of a fingerprint, and how many of them name a region. Different texts with one fingerprint only cost a comparison.
FINGERPRINT_BITS, REGION_BITS = 48, 12
ENTRY_BITS = FINGERPRINT_BITS - REGION_BITS

#: Distinct values in order, and how often each occurs.
Counted = tuple[np.ndarray, np.ndarray]

FILTERS = pa.schema([("region", pa.int32()), ("size", pa.int32()), ("quotients", pa.binary()),
                     ("remainders", pa.binary()), ("repeated", pa.binary())])


def _fingerprints(hashes: list) -> np.ndarray:
    """The first 48 bits of each SHA-256."""
    first = np.frombuffer(b"".join(h.digest()[:8] for h in hashes), ">u8").astype(np.uint64)
    return (first >> np.uint64(64 - FINGERPRINT_BITS)).astype(np.int64)


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, text_sha256`` of each text with A-Z lower-cased."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes = [hashlib.sha256(t.encode().lower()) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "fingerprint": _fingerprints(hashes),
                "text_sha256": pa.array([h.hexdigest() for h in hashes], pa.string())})

    return with_texts(docs).mapInArrow(rows, "doc_id long, fingerprint long, text_sha256 string")


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Each different text of a slice once: ``fingerprint, text_sha256, body``, its largest ``doc_id`` and its ``copies``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found: dict[bytes, tuple[int | None, int]] = {}
            for text, doc in zip(part.column("text").to_pylist(), part.column("doc_id").to_pylist()):
                body = text.encode().lower()
                largest, copies = found.get(body, (None, 0))
                found[body] = (doc if largest is None else max(largest, doc if doc is not None else largest), copies + 1)
            hashes = [hashlib.sha256(body) for body in found]
            yield pa.RecordBatch.from_pydict({
                "fingerprint": _fingerprints(hashes), "text_sha256": pa.array([h.hexdigest() for h in hashes], pa.string()),
                "body": pa.array(list(found), pa.binary()), "doc_id": pa.array([f[0] for f in found.values()], pa.int64()),
                "copies": pa.array([f[1] for f in found.values()], pa.int64())})

    return with_texts(docs).mapInArrow(rows, "fingerprint long, text_sha256 string, body binary, doc_id long, copies long")


def _merged(one: Counted, other: Counted) -> Counted:
    """Both sets of values in order, the counts of equal ones added."""
    (values, counts), (new, more) = one, other
    at = np.searchsorted(values, new)
    known = np.r_[values, -1][at] == new
    counts = counts.copy()
    counts[at[known]] += more[known]
    return np.insert(values, at[~known], new[~known]), np.insert(counts, at[~known], more[~known])


def _add(held: list[Counted], new: Counted) -> None:
    """Put ``new`` to what is held, merging sets of similar size, so that a value is moved only a few times."""
    while held and len(held[-1][0]) <= 2 * len(new[0]):
        new = _merged(held.pop(), new)
    held.append(new)


def _total(held: list[Counted]) -> Counted:
    """Everything held as one set."""
    total = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for part in reversed(held):
        total = _merged(part, total)
    return total


def packed(values: np.ndarray, counts: np.ndarray) -> dict[str, object]:
    """A quotient filter of distinct 36-bit values in order.

    ``quotients`` has a 1 per entry and a 0 after the entries of each quotient,
    ``remainders`` the remaining bits of each entry, and ``repeated`` the place
    and count of entries that occur more than once.
    """
    size = len(values)
    kept = ENTRY_BITS - (size.bit_length() - 1)
    quotients = np.zeros(size + (1 << ENTRY_BITS - kept), np.uint8)
    quotients[(values >> kept) + np.arange(size)] = 1
    bits = np.unpackbits(values.astype("<i8").view(np.uint8).reshape(size, 8), axis=1, bitorder="little")[:, :kept]
    often = np.flatnonzero(counts > 1)
    return {"size": size, "quotients": np.packbits(quotients).tobytes(), "remainders": np.packbits(bits).tobytes(),
            "repeated": np.stack([often, counts[often]]).astype(np.int64).tobytes()}


def unpacked(size: int, quotients: bytes, remainders: bytes, repeated: bytes) -> Counted:
    """The values of a quotient filter and their counts."""
    kept = ENTRY_BITS - (size.bit_length() - 1)
    high = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:size] - np.arange(size)
    bits = np.zeros((size, 64), np.uint8)
    bits[:, :kept] = np.unpackbits(np.frombuffer(remainders, np.uint8))[:size * kept].reshape(size, kept)
    counts = np.ones(size, np.int64)
    places, often = np.frombuffer(repeated, np.int64).reshape(2, -1)
    counts[places] = often
    return np.packbits(bits, axis=1, bitorder="little").view("<i8").reshape(size) | high << kept, counts


def quotient_filters(fingerprints: DataFrame) -> DataFrame:
    """Counting quotient filters of each partition, one row per region that has entries."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Counted] = []
        for batch in batches:
            _add(held, np.unique(batch.column("fingerprint").to_numpy(zero_copy_only=False), return_counts=True))
        values, counts = _total(held)
        cuts = np.searchsorted(values, np.arange((1 << REGION_BITS) + 1) << ENTRY_BITS)
        regions = np.flatnonzero(np.diff(cuts))
        for some in np.array_split(regions, len(regions) // 256 + 1):
            yield pa.RecordBatch.from_pylist(
                [{"region": r, **packed(values[cuts[r]:cuts[r + 1]] & (1 << ENTRY_BITS) - 1, counts[cuts[r]:cuts[r + 1]])}
                 for r in some.tolist()], FILTERS)

    return fingerprints.select("fingerprint").mapInArrow(rows, "region int, size int, quotients binary, remainders binary, repeated binary")


def repeated_fingerprints(filters: DataFrame) -> DataFrame:
    """Merge the filters of each region; the fingerprints counted more than once, with their counts."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, held = 0, []

        def repeats() -> pa.RecordBatch:
            values, counts = _total(held)
            return pa.RecordBatch.from_pydict({"fingerprint": values[counts > 1] | region << ENTRY_BITS, "copies": counts[counts > 1]})

        for batch in batches:
            for row in batch.to_pylist():
                if row["region"] != region:
                    yield repeats()
                    region, held = row["region"], []
                _add(held, unpacked(row["size"], row["quotients"], row["remainders"], row["repeated"]))
        yield repeats()

    return (filters.repartition("region").sortWithinPartitions("region")
            .mapInArrow(merge, "fingerprint long, copies long"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: the copy that stays, the group's size and the text's SHA-256.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty, so null and empty texts are copies of each other. Of equal texts
    the one with the largest ``doc_id`` stays. Rows that share both text and
    ``doc_id`` stay or go together; a null ``doc_id`` stays only when its whole
    group has no other. Returns ``doc_id, keep_id, group_size, kept,
    text_sha256``.
    """
    slim = materialize(digests(docs), "digests")
    repeated = repeated_fingerprints(quotient_filters(slim)).select("fingerprint")
    groups = (
        distinct_texts(docs).join(repeated, "fingerprint", "left_semi")
        .groupBy("fingerprint", "text_sha256", "body")
        .agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
        .drop("body")
    )
    found = slim.join(groups, ["fingerprint", "text_sha256"], "left")
    keep = F.coalesce("keep_id", "doc_id")
    return found.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates over the whole documents table."""
    return exact_duplicates(read_documents(spark, data_dir))
