"""Ranked search for words, with bit-sliced signatures that rule most documents out.

The index holds documents in blocks. A block has a bitmap over its documents
for each bit of a Bloom filter, so the bitmaps of a term's bits, combined, show
every document that has the term, and a few more. Frequent terms are entered
again for every level of frequency. Summing a query's term weights over these
bitmaps gives a score that no document can exceed; only documents that could
still reach the best ones are scored exactly, from their terms' counts.

Blocks hold documents with similar numbers of terms, so that short ones don't
get long filters. Scores are integers: equal scores are truly equal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsframe.llm import blocks
from obsframe.llm.text import lower_ascii, mixed, read_documents, slices, utf8, with_texts, word_hashes
from obsframe.sources.scratch import materialize

TOP = 20

#: The frequencies from which a term is entered again, and the highest one below the next level.
LEVELS, HIGHEST = (1, 2, 4, 8), (1, 3, 7)
#: Bits per entry of a block's fullest documents, and how many of them each entry sets.
BITS_PER_ENTRY, HASHES = 8, 3

#: Documents of a block at most. A block comes from one slice of texts, so that tasks hold little at a time.
BLOCK_DOCS = 2048

#: Items searched for at once; more are taken in turns.
ITEMS_AT_ONCE = 500
#: Share of the blocks searched first, for scores that the best documents reach at least.
FIRST_LOOK = 0.03

BLOCK = "doc_ids binary, lengths binary, n_docs long, n_terms long, n_bits long, bitmaps binary, terms binary, counts binary, sizes binary"
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every term: runs of letters, digits and characters beyond ASCII, A-Z as a-z."""
    data, offsets = utf8(texts)
    hashes, _, first = word_hashes(lower_ascii(data), offsets, ~WORD_BYTES[data])
    return hashes, np.repeat(np.arange(len(texts)), np.diff(first))


def _bits(terms: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    """The bits that terms set at a level, one row for each of the hash functions."""
    values = mixed(terms + np.uint64(level))
    start, step = values >> np.uint64(32), values & np.uint64(0xFFFFFFFF) | np.uint64(1)
    return np.stack([(start + np.uint64(i) * step) % np.uint64(n_bits) for i in range(HASHES)]).astype(np.int64)


def indexed(docs: DataFrame) -> DataFrame:
    """Blocks of documents, with their bitmaps and every document's terms and counts."""
    def blocks_of(part: pa.RecordBatch) -> Iterator[dict]:
        hashes, text = text_terms(part.column("text"))
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        starts = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])]) if len(text) else order
        terms, owner, counts = hashes[starts], text[starts], np.diff(np.r_[starts, len(text)])
        lengths, sizes = np.bincount(text, minlength=len(part)), np.bincount(owner, minlength=len(part))
        first = np.cumsum(sizes) - sizes
        entries = np.bincount(owner, weights=np.searchsorted(LEVELS, counts, side="right"), minlength=len(part))
        kinds = np.ceil(np.log2(np.maximum(entries, 1)) / 2).astype(int)
        ids = part.column("doc_id")
        for kind in np.unique(kinds[lengths > 0]):
            n_bits = BITS_PER_ENTRY * 4 ** int(kind)
            chosen = np.flatnonzero((kinds == kind) & (lengths > 0))
            for docs_here in np.split(chosen, range(BLOCK_DOCS, len(chosen), BLOCK_DOCS)):
                at, place = blocks.ranges(first[docs_here], sizes[docs_here]), np.repeat(np.arange(len(docs_here)), sizes[docs_here])
                table = np.zeros((n_bits, len(docs_here)), bool)
                for level, least in enumerate(LEVELS):
                    often = counts[at] >= least
                    table[_bits(terms[at][often], level, n_bits), place[often]] = True
                yield {"doc_ids": ids.take(pa.array(docs_here)).fill_null(NO_ID).to_numpy().tobytes(), "lengths": lengths[docs_here].tobytes(),
                       "n_docs": len(docs_here), "n_terms": int(lengths[docs_here].sum()), "n_bits": n_bits,
                       "bitmaps": np.packbits(table, axis=1).tobytes(), "terms": terms[at].tobytes(),
                       "counts": counts[at].astype(np.uint32).tobytes(), "sizes": sizes[docs_here].tobytes()}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for row in blocks_of(part):
                yield pa.RecordBatch.from_pylist([row])

    return with_texts(docs).mapInArrow(rows, BLOCK)


#: Stands in a block for a missing doc_id.
NO_ID = -(1 << 63)


class Queries:
    """Items with their terms, weighed by how few documents have each."""

    def __init__(self, texts: list[str | None]):
        hashes, item = text_terms(pa.array(texts, pa.string()))
        self.terms, places = np.unique(hashes, return_inverse=True)
        self.wanted = [np.unique(places[item == i], return_counts=True) for i in range(len(texts))]
        self.weights = np.zeros(len(self.terms), np.int64)
        self.docs = self.words = 0

    def weigh(self, held: dict[int, int], docs: int, words: int) -> None:
        """Take in how many documents have each term, all documents, and all their words."""
        self.docs, self.words = docs, words
        self.weights = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * held.get(i, 0) + 1)))
                                 for i in range(len(self.terms))], np.int64)

    def found(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``terms`` are asked for, and their places among the queries' terms."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        hit = np.flatnonzero(self.terms[at] == terms) if len(self.terms) else at[:0]
        return hit, at[hit]


def _shares(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What a term adds per unit of weight, by its count and the document's relative length."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * lengths)


def _bounds(block: dict, queries: Queries, relative: np.ndarray) -> np.ndarray:
    """For every item and document of a block, a score that can't be exceeded."""
    bitmaps = np.frombuffer(block["bitmaps"], np.uint8).reshape(block["n_bits"], -1)
    reach = [*(_shares(np.int64(most), relative) for most in HIGHEST), np.full(len(relative), 1_000_000)]
    out = np.zeros((len(queries.wanted), len(relative)))
    for level, more in enumerate(np.diff(reach, axis=0, prepend=0)):
        rows = np.bitwise_and.reduce(bitmaps[_bits(queries.terms, level, block["n_bits"])], axis=0)
        present = np.unpackbits(rows, axis=1, count=len(relative))
        for item, (terms, repeats) in enumerate(queries.wanted):
            out[item] += (repeats * queries.weights[terms]).astype(float) @ present[terms] * more
    return out


def best_in_blocks(index: Iterator[dict], queries: Queries, floors: np.ndarray, top: int) -> Iterator[tuple[int, int, int]]:
    """``item, doc_id, score`` of each item's best documents in some blocks, none below the item's floor."""
    best = [np.zeros((0, 2), np.int64) for _ in queries.wanted]
    floors = floors.copy()
    for block in index:
        ids, lengths, sizes = (np.frombuffer(block[name], np.int64) for name in ("doc_ids", "lengths", "sizes"))
        terms, counts = np.frombuffer(block["terms"], np.uint64), np.frombuffer(block["counts"], np.uint32)
        relative = 100 - 25 + 25 * lengths * queries.docs // queries.words
        bounds = _bounds(block, queries, relative)
        possible = (bounds >= floors[:, None]) & (ids != NO_ID)
        order = np.argsort(-bounds.max(axis=0, initial=0), kind="stable")
        first, at_once = np.cumsum(sizes) - sizes, max(1, (1 << 21) // max(1, len(queries.terms)))
        for start in range(0, len(ids), at_once):
            docs = order[start:start + at_once]
            possible[:, docs] &= bounds[:, docs] >= floors[:, None]
            docs = docs[possible[:, docs].any(axis=0)]
            at, place = blocks.ranges(first[docs], sizes[docs]), np.repeat(np.arange(len(docs)), sizes[docs])
            hit, term = queries.found(terms[at])
            shares = np.zeros((len(queries.terms), len(docs)), np.int64)
            shares[term, place[hit]] = _shares(counts[at][hit].astype(np.int64), relative[docs][place[hit]])
            for item in np.flatnonzero(possible[:, docs].any(axis=1)):
                wanted, repeats = queries.wanted[item]
                here = np.flatnonzero(possible[item, docs])
                scores = (repeats * queries.weights[wanted]) @ shares[np.ix_(wanted, here)]
                both = np.concatenate([best[item], np.stack([scores, ids[docs[here]]], 1)[scores >= floors[item]]])
                best[item] = both[np.lexsort((both[:, 1], -both[:, 0]))][:top]
                if len(best[item]) == top:
                    floors[item] = best[item][-1, 0]
    for item, rows in enumerate(best):
        yield from ((item, int(doc), int(score)) for score, doc in rows)


def _best(index: DataFrame, queries: Queries, floors: np.ndarray, top: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Blocks are large, and a batch may have all of a partition: they are taken out one by one.
        each = (batch.slice(at, 1).to_pylist()[0] for batch in batches for at in range(len(batch)))
        found = list(best_in_blocks(each, queries, floors, top))
        yield pa.RecordBatch.from_pydict({name: pa.array([row[i] for row in found], pa.int64()) for i, name in enumerate(("item", "doc_id", "score"))})

    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = index.mapInArrow(rows, "item long, doc_id long, score long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(index: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents of the index for each item, from the highest score.

    ``index`` comes from :func:`indexed` and is best written first. Equal
    scores go by ``doc_id``, and documents without a term of the item are not
    listed. Items without terms have no rows. Each row of ``items`` is an item
    of its own, as each row of the documents is a document; documents without
    a ``doc_id`` count in the weights but are not listed.

    Items come to the driver in turns of :data:`ITEMS_AT_ONCE`, so only as
    many are held at a time.
    """
    spark, parts = items.sparkSession, []
    totals = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    waiting = items.select(items["item_id"].cast("long"), items["text"]).toLocalIterator()
    while taken := list(islice(waiting, ITEMS_AT_ONCE)):
        if not totals[0]:
            break
        queries = Queries([row[1] for row in taken])

        def held(batches: Iterator[pa.RecordBatch], queries: Queries = queries) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(queries.terms), np.int64)
            for batch in batches:
                for terms in batch.column("terms"):
                    _, term = queries.found(np.frombuffer(terms.as_py(), np.uint64))
                    total += np.bincount(term, minlength=len(total))
            yield pa.RecordBatch.from_pydict({"term": pa.array(np.flatnonzero(total)), "docs": pa.array(total[total > 0])})

        counts = index.select("terms").mapInArrow(held, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect()
        queries.weigh({term: docs for term, docs in counts}, *totals)
        floors = np.ones(len(taken), np.int64)
        for row in _best(index.sample(FIRST_LOOK, seed=1), queries, floors, top).where(F.col("rank") == top).collect():
            floors[row.item] = row.score
        names = spark.createDataFrame([(at, row[0]) for at, row in enumerate(taken)], "item long, item_id long")
        parts.append(_best(index, queries, floors, top).join(names, "item").select("item_id", "rank", "doc_id", "score"))
    if not parts:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    whole = parts[0]
    for more in parts[1:]:
        whole = whole.union(more)
    return whole


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that best match each item of the benchmark table."""
    index = materialize(indexed(read_documents(spark, data_dir)), "search-index")
    return search(index, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
