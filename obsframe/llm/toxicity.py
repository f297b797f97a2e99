"""Toxicity by the nearest labelled texts under TF-IDF cosine.

A bounded sample of labelled texts is the set of examples. Every word of a text
counts. Its weight is its inverse document frequency times how far the texts
that have it lean towards either label, so that the few insults of a long text
outweigh its many neutral words. An inverted index lists, per word, the
examples that have it in blocks with each block's largest weight. Blocks that
cannot hold one of the nearest examples are skipped, so the neighbours are
exact. Their votes, weighted by similarity, give the score, and their ids are
the evidence.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.llm.language import held_out
from obsframe.llm.text import lower_ascii, read_documents, slices, utf8, with_texts, word_hashes

#: Labelled texts used as examples, at most. The index and the time per text grow with it.
EXAMPLES = 3_000
NEIGHBOURS, BLOCK = 15, 64
THRESHOLD = 0.7

#: Texts of average toxicity that are added to those that have a word, so that rare words lean little.
PRIOR_TEXTS = 5
#: Votes that the share of toxic examples itself has.
PRIOR_VOTES = 0.5
#: Words in a larger share of the examples are kept as whole rows of weights instead of lists.
FREQUENT = 1 / 16

_LETTERS = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of letters, A-Z as a-z, and where each text's begin."""
    data, offsets = utf8(column)
    hashes, _, first = word_hashes(_LETTERS[lower_ascii(data)], offsets)
    return hashes, first


def _spread(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each start up to its stop, and which pair each comes from."""
    counts = stops - starts
    owner = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(owner)) + (starts - np.cumsum(counts) + counts)[owner], owner


def draw_examples(docs: DataFrame, labels: DataFrame, limit: int = EXAMPLES) -> DataFrame:
    """``doc_id, text, toxic`` of up to ``limit`` labelled documents, drawn by a hash of their id."""
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return with_texts(docs).join(chosen, "doc_id")


class Index:
    """Examples by word, in blocks with the largest weight of each.

    ``examples`` holds each one's id, label (1 for toxic), distinct word hashes
    and their counts.
    """

    def __init__(self, examples: list[tuple[int, int, np.ndarray, np.ndarray]]):
        self.names, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *[e[2] for e in examples]]), return_inverse=True)
        sizes = np.array([len(e[2]) for e in examples], np.int64)
        label, size = np.array([e[1] for e in examples], np.float64), len(examples)
        self.base = label.sum() / max(size, 1)
        spread_in = np.bincount(place, minlength=len(self.names))
        average = (label.sum() + 0.5) / (size + 1)
        share = (np.bincount(place, np.repeat(label, sizes), len(self.names)) + PRIOR_TEXTS * average) / (spread_in + PRIOR_TEXTS)
        lean = np.abs(np.log(share / (1 - share)) - np.log(average / (1 - average)))
        self.value = np.log1p(size / np.maximum(spread_in, 1)) * lean

        # Examples of one label whose most widespread word is the same stand together, which keeps most blocks' bounds low.
        parts = np.split(place, np.cumsum(sizes)[:-1]) if size else []
        common = [int(p[spread_in[p].argmax()]) if len(p) else -1 for p in parts]
        order = sorted(range(size), key=lambda e: (label[e], common[e], examples[e][0]))
        self.docs, self.toxic = np.array([examples[e][0] for e in order], np.int64), label[order]
        self.blocks = -(-size // BLOCK)
        vectors = [self.weighted(parts[e], examples[e][3]) for e in order]
        word = np.concatenate([np.zeros(0, np.int64), *[parts[e] for e in order]])
        weight = np.concatenate([np.zeros(0, np.float32), *vectors]).astype(np.float32)
        example = np.repeat(np.arange(size), sizes[order] if size else sizes)

        frequent = spread_in > max(size * FREQUENT, 1)
        self.row = np.where(frequent, np.cumsum(frequent) - 1, -1)
        self.rows = np.zeros((frequent.sum(), self.blocks * BLOCK), np.float32)
        full = frequent[word]
        self.rows[self.row[word[full]], example[full]] = weight[full]

        by_word = np.flatnonzero(~full)[np.argsort(word[~full], kind="stable")]
        word, self.example, self.weight = word[by_word], example[by_word], weight[by_word]
        block = self.example // BLOCK
        new = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (block[1:] != block[:-1])]) if len(word) else np.zeros(0, np.int64)
        self.block, self.start = block[new], np.r_[new, len(word)]
        self.highest = np.maximum.reduceat(self.weight, new) if len(word) else self.weight
        self.first = np.searchsorted(word[new], np.arange(len(self.names) + 1))

        # Each example is voted on by the others, which shows how often texts with such votes are toxic.
        self.slope, self.shift = 1.0, 0.0
        votes = [self.votes(parts[e], vector, at)[0] for at, (e, vector) in enumerate(zip(order, vectors))]
        if 0 < self.base < 1:
            self.slope, self.shift = _logistic(_log_odds(np.array(votes)), self.toxic)

    def weighted(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The weights of a text's words, at unit length; words of no example lean to no side and weigh nothing."""
        weights = (1 + np.log(counts)) * self.value[words]
        return weights / (np.sqrt((weights ** 2).sum()) or 1.0)

    def vectors(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each text's words and their weights."""
        hashes, first = _words(column)
        at = np.minimum(np.searchsorted(self.names, hashes), max(len(self.names) - 1, 0))
        hits = np.flatnonzero(self.names[at] == hashes) if len(self.names) else np.zeros(0, np.int64)
        cuts = np.searchsorted(hits, first)
        for a, b in zip(cuts[:-1], cuts[1:]):
            words, counts = np.unique(at[hits[a:b]], return_counts=True)
            yield words, self.weighted(words, counts)

    def nearest(self, words: np.ndarray, weights: np.ndarray, itself: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The examples with the highest cosine above 0, and the cosines; of equal ones the earlier in the index.

        An example that looks for its neighbours gives its own place as ``itself``.
        """
        row = self.row[words]
        known = weights[row >= 0].astype(np.float32) @ self.rows[row[row >= 0]]
        words, weights = words[row < 0], weights[row < 0]
        lists, owner = _spread(self.first[words], self.first[words + 1])
        block, weights = self.block[lists], weights[owner]
        bounds = known.reshape(-1, BLOCK).max(axis=1) + np.bincount(block, weights * self.highest[lists], self.blocks)

        def cosines(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            visited = np.zeros(self.blocks, bool)
            visited[blocks] = True
            some = np.flatnonzero(visited[block])
            at, owner = _spread(self.start[lists[some]], self.start[lists[some] + 1])
            found = known + np.bincount(self.example[at], weights[some][owner] * self.weight[at], len(known))
            if itself >= 0:
                found[itself] = 0
            places = (blocks[:, None] * BLOCK + np.arange(BLOCK)).reshape(-1)
            return places, found[places]

        # The nearest of the most promising blocks set a mark that any other block must be able to reach.
        _, first = cosines(np.argpartition(-bounds, 3)[:4] if self.blocks > 4 else np.arange(self.blocks))
        places, found = cosines(np.flatnonzero(bounds * (1 + 1e-5) >= _least_of_best(first)))
        near = np.flatnonzero((found >= _least_of_best(found)) & (found > 0))
        near = near[np.argsort(-found[near], kind="stable")][:NEIGHBOURS]
        return places[near], found[near]

    def votes(self, words: np.ndarray, weights: np.ndarray, itself: int = -1) -> tuple[float, np.ndarray]:
        """The toxic share of the neighbours' votes, and the neighbours."""
        places, near = self.nearest(words, weights, itself)
        return float((near @ self.toxic[places] + PRIOR_VOTES * self.base) / (near.sum() + PRIOR_VOTES)), places

    def score(self, words: np.ndarray, weights: np.ndarray) -> tuple[float, list[int]]:
        """Chance that a text is toxic, and the examples that say so or otherwise."""
        if not len(words) or not len(self.docs):
            return float(self.base), []
        votes, places = self.votes(words, weights)
        return float(1 / (1 + np.exp(-self.slope * _log_odds(votes) - self.shift))), self.docs[places].tolist()


def _least_of_best(cosines: np.ndarray) -> float:
    """The lowest of the :data:`NEIGHBOURS` highest values; 0 if there are fewer."""
    return float(np.partition(cosines, -NEIGHBOURS)[-NEIGHBOURS]) if len(cosines) >= NEIGHBOURS else 0.0


def _log_odds(share: np.ndarray | float) -> np.ndarray:
    share = np.clip(share, 1e-3, 1 - 1e-3)
    return np.log(share / (1 - share))


def _logistic(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels best, by Newton's steps held near slope 1, shift 0."""
    columns, start = np.stack([values, np.ones(len(values))]), np.array([1.0, 0.0])
    fit = start.copy()
    for _ in range(25):
        chance = 1 / (1 + np.exp(-fit @ columns))
        bend = (columns * (chance * (1 - chance))) @ columns.T + np.eye(2)
        fit += np.linalg.solve(bend, columns @ (labels - chance) - (fit - start))
    return float(fit[0]), float(fit[1])


def learn(docs: DataFrame, labels: DataFrame, limit: int = EXAMPLES) -> bytes:
    """The index of the examples, whose size ``limit`` bounds."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, first = _words(part.column("text"))
            found = [np.unique(hashes[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "toxic": part.column("toxic"),
                "words": pa.array([w.tobytes() for w, _ in found], pa.binary()),
                "counts": pa.array([c.tobytes() for _, c in found], pa.binary())})

    found = draw_examples(docs, labels, limit).mapInArrow(rows, "doc_id long, toxic int, words binary, counts binary").collect()
    return pickle.dumps(Index([(r.doc_id, r.toxic, np.frombuffer(r.words, np.uint64), np.frombuffer(r.counts, np.int64))
                               for r in sorted(found)]))


@lru_cache(maxsize=2)
def _index(model: bytes) -> Index:
    return pickle.loads(model)


def scored(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, score, predicted, evidence`` from each whole text alone.

    A text without any word of the examples, such as a null or empty one, gets
    the share of toxic texts among the examples. Repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(shared.value)
        for part in slices(batches):
            found = [index.score(*vector) for vector in index.vectors(part.column("text"))]
            scores = np.array([f[0] for f in found])
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "score": pa.array(scores, pa.float64()),
                "predicted": pa.array((scores >= THRESHOLD).astype(np.int32)),
                "evidence": pa.array([f[1] for f in found], pa.list_(pa.int64()))})

    return with_texts(docs).mapInArrow(rows, "doc_id long, score double, predicted int, evidence array<long>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the whole documents table, learned from labelled rows that are not held out."""
    docs, labels = read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    return scored(docs, learn(docs, labels)).select("doc_id", held_out().alias("held_out"), "score", "predicted", "evidence")
