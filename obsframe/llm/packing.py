"""Packing documents into training sequences in the order of a space-filling curve.

Each document's tokens give a vector of a few dimensions by random signs, and
the vector's place on a Hilbert curve is the sort key: documents close on the
curve are close in content, so a sequence holds related text. Spark sorts by
that key across the cluster and every task fills sequences from its stretch of
the curve.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from obsframe.llm.blocks import ranges
from obsframe.llm.text import numbered_words, read_documents, slices, utf8, with_texts, word_bounds
from obsframe.sources.scratch import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE = 2048
END = 1

DIMENSIONS, LEVELS = 4, 12

#: Text encoded together; the more there is, the less often a word comes up again.
TOGETHER = 4 << 20

#: Characters of distinct words after which a worker starts a new memory; the last one is kept beside it.
REMEMBERED = 4_000_000


#: Bytes by kind: white space, letters (and any byte beyond ASCII), digits, marks.
KINDS = np.full(256, 3, np.uint8)
KINDS[[*range(9, 14), 32]], KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]], KINDS[48:58] = 0, 1, 2

#: Bytes of words that only the tokenizer may cut: apostrophes, and characters that may not be letters.
UNSURE = np.zeros(256, bool)
UNSURE[[39, 0xC2, *range(0xCA, 256)]] = True


def _pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut words, given by their bounds, where letters, digits and marks meet, as the tokenizer does."""
    if not len(starts):
        return starts, ends
    kinds, unsure = KINDS[data], UNSURE[data]
    # The signs for times and divided by lie among the accented letters.
    unsure[:-1] |= (data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))
    so_far = np.r_[0, np.cumsum(unsure)]
    cut = np.flatnonzero((kinds[1:] != kinds[:-1]) | (kinds[1:] == 2)) + 1
    word = np.searchsorted(starts, cut, side="right") - 1
    inside = (word >= 0) & (cut > starts[word]) & (cut < ends[word]) & (so_far[ends[word]] == so_far[starts[word]])
    first = np.sort(np.r_[starts, cut[inside]])
    last = np.r_[first[1:], len(data)]
    last[np.r_[np.searchsorted(first, starts[1:]) - 1, len(first) - 1]] = ends
    return first, last


class WordTokenizer:
    """Ids of texts under a tokenizer that drops white space, encoding each distinct word once.

    Ids are kept and returned as packed 16-bit numbers.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        # Byte-level vocabularies write bytes that print as themselves, and the rest from code point 256 on.
        printed = {*range(33, 127), *range(161, 173), *range(174, 256)}
        rest = iter(range(256, 512))
        self.letters = {b: b if b in printed else next(rest) for b in range(256)}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0

    def _ids(self, piece: str) -> bytes:
        """Ids of a piece in lower case; runs of letters, of marks and single digits need only the model."""
        if piece.isalpha() or piece.isascii() and "'" not in piece and not any(map(str.isalnum, piece[1:])):
            letters = piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(self.letters)
            return array("H", [t.id for t in self.model.tokenize(letters)]).tobytes()
        return array("H", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    @staticmethod
    def _lower(text: str) -> str:
        # The tokenizer lower-cases letter by letter, so a sigma that ends a word gets no form of its own.
        return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text, without special tokens around it.

        Only distinct pieces are looked at one by one; their ids are then
        spread over the texts as arrays.
        """
        if self.held > REMEMBERED:
            self.known, self.older, self.held = {}, self.known, 0
        # A text that may hold the name of a special token is left to the tokenizer.
        whole = {at: self.tokenizer.encode(text, add_special_tokens=False).ids for at, text in enumerate(texts) if "<|" in text}
        data, offsets = utf8(pa.array(["" if at in whole else self._lower(text) for at, text in enumerate(texts)], pa.large_string()))
        starts, ends = _pieces(data, *word_bounds(data, offsets))
        numbers, words = numbered_words(data, starts, ends)
        found = []
        for word in words:
            ids = self.known.get(word)
            if ids is None:
                ids = self.known[word] = self.older.get(word) or self._ids(word)
                self.held += len(word)
            found.append(ids)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 2
        ids, first, each = np.frombuffer(b"".join(found), np.uint16), np.cumsum(sizes) - sizes, sizes[numbers]
        spread = ids[ranges(first[numbers], each)]
        stops = np.r_[0, np.cumsum(each)][np.searchsorted(starts, offsets)]
        for at, (start, stop) in enumerate(zip(stops[:-1].tolist(), stops[1:].tolist())):
            yield array("H", whole[at]).tobytes() if at in whole else spread[start:stop].tobytes()


def hilbert_keys(points: np.ndarray, levels: int) -> np.ndarray:
    """Distance along the Hilbert curve of integer points (one per row, each coordinate below ``2**levels``).

    From the largest cell down, each level's coordinates choose a sub-cell,
    and the remaining ones are turned so that the curve enters it at its start.
    """
    axes = [column.astype(np.int64) for column in points.T]
    step = 1 << (levels - 1)
    while step > 1:
        below = step - 1
        for axis in range(len(axes)):
            upper = (axes[axis] & step) > 0
            swapped = np.where(upper, 0, (axes[0] ^ axes[axis]) & below)
            axes[0] = np.where(upper, axes[0] ^ below, axes[0] ^ swapped)
            if axis:
                axes[axis] = axes[axis] ^ swapped
        step >>= 1
    for axis in range(1, len(axes)):
        axes[axis] = axes[axis] ^ axes[axis - 1]
    turn = np.zeros_like(axes[0])
    for level in range(levels - 1, 0, -1):
        turn = np.where(axes[-1] & (1 << level), turn ^ ((1 << level) - 1), turn)
    keys = np.zeros_like(axes[0])
    for level in range(levels - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ turn) >> level & 1)
    return keys


@lru_cache(maxsize=1)
def _signs(ids: int) -> np.ndarray:
    return np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (ids, DIMENSIONS))


def curve_place(ids: np.ndarray) -> np.ndarray:
    """Where a document with these token ids lies in the cube: its projected vector, at unit length."""
    vector = _signs(1 << 16)[ids].sum(axis=0, dtype=np.float64)
    length = np.sqrt((vector ** 2).sum()) or 1.0
    return ((vector / length + 1) / 2 * ((1 << LEVELS) - 1)).astype(np.int64)


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def document_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id, place, ids``: each whole text's ids and its end mark as packed 16-bit numbers, and its curve key."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = _tokenizer(definition.value), np.uint16(END).tobytes()
        for part in slices(batches, max_bytes=TOGETHER):
            ids = [found + end for found in tokenizer.encode(part.column("text").to_pylist())]
            places = hilbert_keys(np.array([curve_place(np.frombuffer(i, np.uint16)) for i in ids]).reshape(-1, DIMENSIONS), LEVELS)
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "place": pa.array(places, pa.int64()),
                                              "ids": pa.array(ids, pa.binary())})

    return with_texts(docs).mapInArrow(rows, "doc_id long, place long, ids binary")


def packed(tokens: DataFrame, with_ids: bool = False) -> DataFrame:
    """Fill sequences of :data:`SEQUENCE` ids along the curve; one row per piece of a document.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset`` and on request the piece's ``ids``. Documents are cut where a
    sequence is full. What is left at a task's end goes into sequences whose
    lengths are powers of two, so nothing is padded. Copies of one text share
    a key; the ``doc_id`` beside it keeps them apart, so they spread over tasks.
    """
    fields = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, filled, open_pieces = TaskContext.get().partitionId() << 33, 0, []

        def placed(pieces: list[tuple], room: int) -> Iterator[tuple]:
            """Pieces cut to fill a sequence of ``room`` ids; the rest stays in ``pieces``."""
            nonlocal sequence
            at = 0
            while at < room:
                doc, start, ids, total = pieces.pop(0)
                part, rest = ids[:room - at], ids[room - at:]
                if len(rest):
                    pieces.insert(0, (doc, start + len(part), rest, total))
                yield doc, start, len(part), zlib.crc32(part.astype("<u4").tobytes()), total, sequence, at, part
                at += len(part)
            sequence += 1

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            columns = {name: pa.array([f[i] for f in found], pa.int64()) for i, name in enumerate(fields)}
            if with_ids:
                columns["ids"] = pa.array([f[-1].astype(np.int32) for f in found], pa.list_(pa.int32()))
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            for start in range(0, len(batch), 500):
                found: list[tuple] = []
                for row in batch.slice(start, 500).to_pylist():
                    ids = np.frombuffer(row["ids"], np.uint16)
                    open_pieces.append((row["doc_id"], 0, ids, len(ids)))
                    filled += len(ids)
                    while filled >= SEQUENCE:
                        found.extend(placed(open_pieces, SEQUENCE))
                        filled -= SEQUENCE
                yield batch_of(found)
        found = []
        while filled:
            room = 1 << (filled.bit_length() - 1)
            found.extend(placed(open_pieces, room))
            filled -= room
        yield batch_of(found)

    return (tokens.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id", "ids")
            .mapInArrow(rows, ", ".join(f"`{f}` long" for f in fields) + ", ids array<int>" * with_ids))


def pack_documents(docs: DataFrame, folder: str | None = None, with_ids: bool = False) -> DataFrame:
    """Tokenize and pack documents; a null or empty text has its end mark alone.

    The tokens are written once, because a sort by range reads its input twice.
    """
    return packed(materialize(document_tokens(docs, folder), "tokens"), with_ids)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packing of the whole documents table."""
    return pack_documents(read_documents(spark, data_dir))
