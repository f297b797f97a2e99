"""Byte-level BPE on long inputs: merges chosen through a hierarchical bitmap of ranks.

The symbols of many pre-tokens lie in one linked list. For every merge rank a
bucket holds the positions where a pair of that rank begins, and a three-level
bitmap marks the buckets in use, so the lowest rank is found by looking for
the first set bit instead of scanning the pairs. Merging a pair changes only
its neighbours' entries; entries made stale by that are skipped when their
bucket comes up. One very long pre-token costs as much as many short ones of
the same total length.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from obsframe.llm.text import read_documents, slices, with_texts

#: How texts are split before merging (the published pattern of this vocabulary).
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

#: Encoded units after which a worker starts a new memory; the last one is kept beside it.
REMEMBERED = 250_000

#: Text encoded together; the more there is, the less each pass over the ranks costs.
TOGETHER = 4 << 20

#: Marks a text's first unit, which has no space before it.
FIRST = "\0"
DOUBLE_SPACE = re.compile(r"\s\s")


class RankQueue:
    """Places by rank; the lowest rank in use comes first, with all its places."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.top = 0
        self.middle = [0] * ((ranks >> 12) + 1)
        self.low = [0] * ((ranks >> 6) + 1)

    def push(self, ranks: np.ndarray, places: np.ndarray) -> None:
        """Add places to the buckets of their ranks."""
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)] if len(ranks) else [0]
        for rank, start, stop in zip(ranks[cuts[:-1]].tolist(), cuts[:-1], cuts[1:]):
            if rank in self.buckets:
                self.buckets[rank].append(places[start:stop])
            else:
                self.buckets[rank] = [places[start:stop]]
                self.low[rank >> 6] |= 1 << (rank & 63)
                self.middle[rank >> 12] |= 1 << ((rank >> 6) & 63)
                self.top |= 1 << (rank >> 12)

    def pop(self) -> tuple[int, np.ndarray] | None:
        """Empty the lowest bucket, found by the first set bit on each level."""
        if not self.top:
            return None
        high = (self.top & -self.top).bit_length() - 1
        mid = (high << 6) + (self.middle[high] & -self.middle[high]).bit_length() - 1
        rank = (mid << 6) + (self.low[mid] & -self.low[mid]).bit_length() - 1
        self.low[mid] &= self.low[mid] - 1
        if not self.low[mid]:
            self.middle[high] &= self.middle[high] - 1
            if not self.middle[high]:
                self.top &= self.top - 1
        return rank, np.concatenate(self.buckets.pop(rank))


class ByteBpe:
    """Encoder and decoder for a vocabulary given as ``{bytes: rank}``."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs, self.early = {}, set()
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
                    # Tokens that can make a pair of lower rank than their own.
                    self.early.update(part for part in (left, right) if part > rank)
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[p] for p in self.pairs.tolist()] + [-1], np.int64)
        self.split = regex.compile(PATTERN)
        # Of each unit the ids, the same in decimal joined by spaces, and the bytes they decode to.
        self.known: dict[str, tuple[tuple[int, ...], str, bytes]] = {}
        self.older: dict[str, tuple[tuple[int, ...], str, bytes]] = {}

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank that merging each pair gives, or -1."""
        wanted = left << 32 | right
        at = np.searchsorted(self.pairs, wanted)
        found = self.pairs[np.minimum(at, len(self.pairs) - 1)] == wanted
        return self.pair_ranks[np.where(found, at, -1)]

    def merge(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Ids of each pre-token: its lowest-ranked pair merges first, the leftmost of equals."""
        if not pieces:
            return []
        # All pre-tokens lie in one linked list, with a place between them that pairs with nothing.
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
        owner = np.repeat(np.arange(len(pieces)), lengths)
        symbols = np.full(len(owner) + 1, -1, np.int64)
        filled = np.ones(len(owner), bool)
        filled[np.cumsum(lengths) - 1] = False
        symbols[:-1][filled] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        ranks = np.r_[self._pair_rank(symbols[:-1], symbols[1:]), -1]
        queue = RankQueue(max(self.tokens) + 1)
        places = np.flatnonzero(ranks >= 0)
        queue.push(ranks[places], places)
        while (lowest := queue.pop()) is not None:
            rank, places = lowest
            places = np.unique(places[ranks[places] == rank])
            if len(places) > 1:
                if rank in self.early:
                    # A merge may open a pair that comes before the next one of this rank in its pre-token.
                    now = np.r_[True, owner[places[1:]] != owner[places[:-1]]]
                    queue.push(np.full(len(places) - now.sum(), rank), places[~now])
                else:
                    # Of pairs that overlap in a row, every second one merges, from the left.
                    apart = np.r_[True, after[places[:-1]] != places[1:]]
                    spots = np.arange(len(places))
                    now = (spots - np.maximum.accumulate(np.where(apart, spots, 0))) % 2 == 0
                places = places[now]
            if not len(places):
                continue
            right = after[places]
            beyond = after[right]
            symbols[places], symbols[right], ranks[right] = rank, -2, -1
            after[places], before[beyond] = beyond, places
            changed = np.unique(np.r_[before[places], places])
            changed = changed[changed >= 0]
            new = ranks[changed] = self._pair_rank(symbols[changed], symbols[after[changed]])
            queue.push(new[new >= 0], changed[new >= 0])
        alive = symbols[:-1] >= 0
        ids, counts = symbols[:-1][alive].tolist(), np.bincount(owner[alive], minlength=len(pieces))
        stops = np.cumsum(counts).tolist()
        return [tuple(ids[stop - count:stop]) for stop, count in zip(stops, counts.tolist())]

    def _split(self, unit: str) -> list[str]:
        """Pre-tokens of a unit; a plain word needs no pattern, with or without a mark behind it."""
        if unit[1:].isalpha() and unit[0] == " ":
            return [unit]
        if unit[1:-1].isalpha() and unit[0] == " " and unit[-1] in ".,;:!?":
            return [unit[:-1], unit[-1]]
        return self.split.findall(unit)

    def _learn(self, units: set[str]) -> None:
        """Remember the ids of units, encoding the new ones together."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        new = units - self.known.keys()
        seen = new & self.older.keys()
        self.known.update((unit, self.older[unit]) for unit in seen)
        new -= seen
        split = [[p.encode() for p in self._split(unit[1:] if unit[:1] == FIRST else " " + unit)] for unit in new]
        fresh = [p for p in set(chain.from_iterable(split)) if p not in self.ranks]
        ids = dict(zip(fresh, self.merge(fresh)))
        for unit, pieces in zip(new, split):
            whole = tuple(chain.from_iterable([ids[p] if p in ids else (self.ranks[p],) for p in pieces]))
            self.known[unit] = whole, " ".join(map(str, whole)), self.decode(whole)

    @staticmethod
    def units(text: str) -> list[str]:
        """Cut a text where no pre-token can cross: at a single space between two other characters.

        The space belongs to the unit behind it and is left out; the first unit is marked instead.
        """
        if FIRST in text:
            return [FIRST + text]
        units = text.split(" ")
        units[0] = FIRST + units[0]
        if not (text[:1].isspace() or text[-1:].isspace() or DOUBLE_SPACE.search(text)):
            return units
        whole = units[:1]
        for part in units[1:]:
            if part and not part[0].isspace() and whole[-1] not in ("", FIRST) and not whole[-1][-1].isspace():
                whole.append(part)
            else:
                whole[-1] += " " + part
        return whole

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """Ids of each text, without special tokens."""
        cut = [self.units(text) for text in texts]
        self._learn(set(chain.from_iterable(cut)))
        for units in cut:
            yield list(chain.from_iterable([self.known[unit][0] for unit in units]))

    def round_trips(self, texts: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each text's ids in decimal, joined by spaces, and the bytes that the ids decode to.

        Ids stand for the same bytes wherever they are, so each distinct unit is written and decoded once.
        """
        cut = [self.units(text) for text in texts]
        self._learn(set(chain.from_iterable(cut)))
        for units in cut:
            found = list(map(self.known.__getitem__, units))
            yield " ".join([written for _, written, _ in found]), b"".join([decoded for _, _, decoded in found])

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _codec(lines: bytes) -> ByteBpe:
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())})


def load_ranks(folder: str | None = None) -> bytes:
    """The rank file's content, from ``folder`` or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encoded(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id, ids`` of each whole text; a null text counts as empty and has no ids."""
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(folder))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for part in slices(batches, max_bytes=TOGETHER):
            ids = list(codec.encode(part.column("text").to_pylist()))
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "ids": pa.array(ids, pa.list_(pa.int32()))})

    return with_texts(docs).mapInArrow(rows, "doc_id long, ids array<int>")


def decoded(ids: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id, bytes`` of rows that :func:`encoded` returned."""
    ranks = ids.sparkSession.sparkContext.broadcast(load_ranks(folder))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in batches:
            whole = [codec.decode(row or []) for row in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "bytes": pa.array(whole, pa.binary())})

    return ids.select("doc_id", "ids").mapInArrow(rows, "doc_id long, bytes binary")


def round_trip(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Encode each whole text, decode the ids again, and return digests of both.

    Returns ``doc_id, n_tokens, ids_sha256`` (of the decimal ids joined by one
    space) and ``decoded_sha256`` (of the decoded bytes). Both directions run
    in one task, so ids never travel between processes.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(folder))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for part in slices(batches, max_bytes=TOGETHER):
            counts, ids_sha, bytes_sha = [], [], []
            for written, decoded_text in codec.round_trips(part.column("text").to_pylist()):
                counts.append(written.count(" ") + bool(written))
                ids_sha.append(hashlib.sha256(written.encode()).hexdigest())
                bytes_sha.append(hashlib.sha256(decoded_text).hexdigest())
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "n_tokens": pa.array(counts, pa.int64()),
                "ids_sha256": pa.array(ids_sha, pa.string()), "decoded_sha256": pa.array(bytes_sha, pa.string()),
            })

    return with_texts(docs).mapInArrow(rows, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trips over the whole documents table."""
    return round_trip(read_documents(spark, data_dir))
