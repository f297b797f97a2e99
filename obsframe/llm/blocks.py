"""Shuffling very many small entries as packed columns.

A task turns its texts into flat arrays (one value per entry), deals the
entries into buckets and sends each bucket's share as one row of bytes. Spark
shuffles and sorts those rows; the receiving task sees all entries of a bucket
at once, as arrays again. The number of buckets follows the size of the
input, so a bucket stays small however large the table is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Columns = dict[str, np.ndarray]

#: Text bytes whose entries share a bucket.
BUCKET_BYTES = 4 << 20

#: Keys travel as their lowest five bytes; the bucket adds the bits that chose it.
KEY_BYTES = 5


def bucket_count(texts: DataFrame) -> int:
    """Buckets for entries of ``texts``, in proportion to their bytes and no fewer than shuffle partitions."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(total // BUCKET_BYTES + 1, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each 64-bit hash, by its top bits."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + size - 1`` of every pair, one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


def schema_of(kinds: dict[str, str]) -> str:
    return "bucket int, " + ", ".join(f"`{name}` binary" for name in kinds)


def deal(buckets: np.ndarray, columns: Columns, kinds: dict[str, str] | None = None) -> pa.RecordBatch:
    """One row per bucket with the bytes of its entries in each column.

    With ``kinds``, the row has all of its columns; those not given are empty.
    """
    order = np.argsort(buckets.astype(np.uint16) if len(buckets) and buckets.max() < 1 << 16 else buckets, kind="stable")
    buckets = buckets[order]
    starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]]) if len(buckets) else np.zeros(0, np.int64)
    stops = np.r_[starts[1:], len(buckets)].astype(np.int64)
    out = {"bucket": pa.array(buckets[starts].astype(np.int32))}
    for name, values in columns.items():
        if name == "key":
            values = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
        values = np.ascontiguousarray(values[order])
        out[name] = pa.array([values[a:b].tobytes() for a, b in zip(starts, stops)], pa.binary())
    if kinds:
        none = pa.array([b""] * len(starts), pa.binary())
        out = {name: out.get(name, none) for name in ("bucket", *kinds)}
    return pa.RecordBatch.from_pydict(out)


def _array(parts: list[bytes], name: str, kind: str) -> np.ndarray:
    whole = np.frombuffer(b"".join(parts), np.uint8 if name == "key" else kind)
    if name != "key":
        return whole
    keys = np.zeros((len(whole) // KEY_BYTES, 8), np.uint8)
    keys[:, :KEY_BYTES] = whole.reshape(-1, KEY_BYTES)
    return keys.view(np.uint64).reshape(-1)


def per_bucket(rows: DataFrame, kinds: dict[str, str], work: Callable[[Columns], Iterator[pa.RecordBatch]],
               schema: str) -> DataFrame:
    """Bring each bucket's entries together and run ``work`` on their arrays (``kinds`` gives the types)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, parts = None, {name: [] for name in kinds}
        for batch in batches:
            for at, bucket in enumerate(batch.column("bucket").to_pylist()):
                if bucket != held:
                    if held is not None:
                        yield from work({name: _array(parts[name], name, kind) for name, kind in kinds.items()})
                    held, parts = bucket, {name: [] for name in kinds}
                for name in kinds:
                    parts[name].append(batch.column(name)[at].as_py())
        if held is not None:
            yield from work({name: _array(parts[name], name, kind) for name, kind in kinds.items()})

    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, schema)


def groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and size of every run of equal neighbours."""
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    return starts, np.diff(np.r_[starts, len(values)])


def recurring(columns: Columns) -> tuple[Columns, np.ndarray, np.ndarray]:
    """Entries whose key several owners have, in key order, each (key, owner) once.

    Also returns the runs of equal keys among them: first index and size.
    """
    order = np.argsort(columns["key"], kind="stable")
    starts, sizes = groups(columns["key"][order])
    order = order[np.repeat(sizes > 1, sizes)]
    key, owner = columns["key"][order], columns["owner"][order]
    again = np.lexsort((owner, key))
    order, key, owner = order[again], key[again], owner[again]
    first = np.r_[True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])] if len(key) else np.zeros(0, bool)
    order = order[first]
    starts, sizes = groups(columns["key"][order])
    order = order[np.repeat(sizes > 1, sizes)]
    found = {name: values[order] for name, values in columns.items()}
    return found, *groups(found["key"])
