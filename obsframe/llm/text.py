"""Texts inside Arrow tasks: bounded slices of a batch, and hashed words and shingles of each text.

Work on the texts of a slice is vectorised over their concatenated UTF-8
bytes, so a task holds a few arrays of a slice's size whatever its partition
holds. A single text longer than a slice forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES, SLICE_TEXTS = 1 << 20, 1 << 16
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)

#: Sums of powers modulo 2 to the 64 are equal for some regular words of about 1,000 bytes, so long words use another hash.
LONG_WORD = 256


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def with_texts(docs: DataFrame, *carried: str) -> DataFrame:
    """``doc_id`` and ``text``, a null text as an empty one, and of the other columns only those ``carried``."""
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"),
                       F.coalesce(docs["text"], F.lit("")).alias("text"), *[docs[c] for c in carried])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of about ``max_bytes`` of ``column`` and 65,536 texts at most."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            stop = min(stop, start + SLICE_TEXTS)
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end, and where each text starts in them (one more entry for the end)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z turned into a-z and nothing else changed."""
    return data + (((data >= 65) & (data <= 90)) * np.uint8(32))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of SplitMix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count - 1``, modulo 2 to the 64."""
    if len(_powers.get(base, ())) < count:
        steps = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:count]


def word_hashes(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and owning text's first word of every word.

    Words are runs of bytes outside ``gap``, by default those other than space
    and the controls 9 to 13. Returns the words' hashes, their start bytes,
    and per text the index of its first word (with one more entry for the end).
    """
    size = len(data)
    starts, ends = word_bounds(data, offsets, gap)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(MULTIPLIER, size), out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * powers(INVERSE, size + 1)[starts])
    for at in np.flatnonzero(ends - starts >= LONG_WORD).tolist():
        hashes[at] = int.from_bytes(blake2b(data[starts[at]:ends[at]].tobytes(), digest_size=8).digest(), "little")
    return hashes, starts, np.searchsorted(starts, offsets)


def word_bounds(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word, and the byte after it; a text's end ends its last word."""
    if gap is None:
        gap = (data == 32) | ((data >= 9) & (data <= 13))
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    cut[0] = cut[len(data)] = True
    before, after = cut[:-1].copy(), cut[1:].copy()
    before[1:] |= gap[:-1]
    after[:-1] |= gap[1:]
    return np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1


def numbered_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """For words given by their bounds, a number each, the same for equal words, and the distinct words by number."""
    lengths = ends - starts
    places = np.r_[0, np.cumsum(lengths)]
    letters = np.repeat(starts - places[:-1], lengths) + np.arange(places[-1])
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(data[letters])])
    encoded = words.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary.to_pylist()


def joined(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every ``length`` neighbouring words; the caller drops those that cross texts."""
    count = max(0, len(words) - length + 1)
    out = np.zeros(count, np.uint64)
    for step in range(length):
        out = out * np.uint64(MULTIPLIER) + words[step:step + count]
    return mixed(out)


def shingle_sets(column: pa.Array, length: int = 5) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    A-Z count as a-z. A text of fewer words than ``length`` has its whole
    sequence as one shingle; a text without words has none.
    """
    data, offsets = utf8(column)
    words, _, first = word_hashes(lower_ascii(data), offsets)
    runs = joined(words, length)
    out = []
    for start, stop in zip(first[:-1].tolist(), first[1:].tolist()):
        if stop - start >= length:
            out.append(np.unique(runs[start:stop - length + 1]))
        else:
            out.append(joined(words[start:stop], stop - start) if stop > start else runs[:0])
    return out
