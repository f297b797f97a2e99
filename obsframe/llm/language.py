"""Language identification by how well each language's own statistics compress a text.

Per language a context tree of bytes, two deep, is learned by the rules of
prediction by partial matching: a byte not seen after its context costs an
escape and is looked up under the shorter context. The trees are then frozen,
so a byte's code length depends only on it and the two bytes before, and the
exact length of a whole text is a sum of table entries. The language that
codes a text in the fewest bits is the prediction.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsframe.llm.text import lower_ascii, read_documents, slices, utf8

#: Texts that a language's statistics are learned from, at most.
TEXTS_PER_LANGUAGE = 1_000
UNDETERMINED = "und"
SPACE = 32


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents that nothing is learned from; false for a null id."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(3)) == 1, F.lit(False))


def _with_context(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte before each byte and the one before that; a text is taken to follow two spaces."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    before = np.roll(data, 1)
    before[starts] = SPACE
    earlier = np.roll(before, 1)
    earlier[starts] = SPACE
    return before, earlier


def context_counts(docs: DataFrame, texts: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """``lang, context, n``: how often each byte follows two others in up to ``texts`` texts per language.

    ``context`` packs the three bytes. Texts are drawn by a hash of their id,
    from rows that have an id, a text and a language and are not held out.
    """
    usable = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    turn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = (usable.select("doc_id", "lang").withColumn("turn", F.row_number().over(turn))
             .where(F.col("turn") <= texts).select("doc_id").distinct())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            names = np.array(part.column("lang").to_pylist(), object)
            for name in set(names):
                data, offsets = utf8(part.column("text").filter(pa.array(names == name)))
                data = lower_ascii(data)
                before, earlier = _with_context(data, offsets)
                found, counts = np.unique(earlier.astype(np.int32) << 16 | before.astype(np.int32) << 8 | data,
                                          return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(found), pa.string()),
                                                  "context": pa.array(found, pa.int32()), "n": pa.array(counts, pa.int64())})

    return (usable.join(drawn, "doc_id", "left_semi").select("lang", "text")
            .mapInArrow(count, "lang string, context int, n long").groupBy("lang", "context").agg(F.sum("n").alias("n")))


def code_lengths(contexts: np.ndarray, counts: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Bits for every byte after every two others, under one language's counts.

    ``place`` numbers the bytes that any language has seen; 0 stands for all
    others. A context that saw ``t`` bytes of ``q`` kinds leaves ``q / (t + q)``
    for its escape, and one that saw none escapes for free.
    """
    size = int(place.max()) + 1
    seen = np.zeros((size, size, size))
    np.add.at(seen, (place[contexts >> 16], place[contexts >> 8 & 255], place[contexts & 255]), counts)
    chance = np.full(size, 1 / 256)
    for level in (seen.sum(axis=(0, 1)), seen.sum(axis=0), seen):
        total, kinds = level.sum(axis=-1, keepdims=True), (level > 0).sum(axis=-1, keepdims=True)
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        chance = np.where(level > 0, level / np.maximum(total + kinds, 1), escape * chance)
    return -np.log2(chance)


@lru_cache(maxsize=2)
def _tables(model: bytes) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, the number of each byte, and one row of bits per context and byte."""
    languages, contexts, counts = pickle.loads(model)
    bytes_seen = np.unique(np.concatenate([c & 255 for c in contexts])) if languages else np.zeros(0, int)
    place = np.zeros(256, np.int32)
    place[bytes_seen] = np.arange(1, len(bytes_seen) + 1)
    bits = [code_lengths(c, n, place).astype(np.float32).reshape(-1) for c, n in zip(contexts, counts)]
    return languages, place, np.stack(bits, axis=1) if bits else np.zeros((1, 0), np.float32)


def learn(docs: DataFrame, texts: int = TEXTS_PER_LANGUAGE) -> bytes:
    """The frozen statistics of all languages; their size is bounded by the texts drawn."""
    rows = context_counts(docs, texts).toPandas()
    languages = sorted(rows["lang"].unique())
    parts = [rows[rows["lang"] == name].sort_values("context") for name in languages]
    return pickle.dumps((languages, [p["context"].to_numpy() for p in parts], [p["n"].to_numpy() for p in parts]))


def predicted(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, lang_pred, score`` from each whole text alone.

    ``score`` is the share of the prediction among all languages when each is
    weighted by the chance it gives the text. Texts that are null or have no
    letter are ``und`` with score 0, and so is every text when no language was
    learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, place, bits = _tables(shared.value)
        size = int(place.max()) + 1
        for part in slices(batches):
            data, offsets = utf8(part.column("text"))
            data = lower_ascii(data)
            before, earlier = _with_context(data, offsets)
            at = (place[earlier] * size + place[before]) * size + place[data]
            full = np.diff(offsets) > 0
            names, scores = [UNDETERMINED] * len(part), np.zeros(len(part))
            if languages and full.any():
                lengths = np.add.reduceat(bits[at], offsets[:-1][full], axis=0, dtype=np.float64)
                best = lengths.argmin(axis=1)
                gaps = np.minimum(lengths - lengths.min(axis=1, keepdims=True), 1000)
                scores[full] = 1 / np.exp2(-gaps).sum(axis=1)
                for row, language in zip(np.flatnonzero(full).tolist(), best.tolist()):
                    names[row] = languages[language]
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "lang_pred": pa.array(names, pa.string()),
                                              "score": pa.array(scores, pa.float64())})

    return texts.mapInArrow(rows, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for the whole documents table, learned from its labelled rows that are not held out."""
    docs = read_documents(spark, data_dir)
    return predicted(docs, learn(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
