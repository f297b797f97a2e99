"""Token totals kept current by signed changes instead of recounting.

Each change to the corpus becomes signed counts: an insert adds a document's
tokens, a delete takes them away, and a revision does both. Changes are summed
per source, language and tokenizer version and committed as numbered batches.
The totals are the sum of all committed batches, so they cost as much as the
changes, not as the corpus.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.llm.bpe import PATTERN, RANK_FILE
from obsframe.llm.text import read_documents, slices
from obsframe.sources.scratch import fresh_work_dir

KEYS = ("source", "lang", "tokenizer")


@lru_cache(maxsize=4)
def _encoding(version: str, ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding(version, pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def token_counts(docs: DataFrame, folder: str | None = None, rank_file: str = RANK_FILE) -> DataFrame:
    """``doc_id, source, lang, tokenizer, tokens`` of each whole text; a null text has no tokens.

    The tokenizer's version is its rank file's name without the ending.
    """
    version = rank_file.removesuffix(".tiktoken")
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], rank_file), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(version, ranks.value)
        for part in slices(batches):
            counts = [len(encoding.encode_ordinary(text or "")) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "source": part.column("source"), "lang": part.column("lang"),
                "tokenizer": pa.array([version] * len(part), pa.string()), "tokens": pa.array(counts, pa.int64())})

    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                         F.col("source").cast("string"), F.col("lang").cast("string"))
    return chosen.mapInArrow(rows, "doc_id long, source string, lang string, tokenizer string, tokens long")


def inserted(counts: DataFrame) -> DataFrame:
    """Signed counts of new documents."""
    return counts.select(*KEYS, F.lit(1).cast("long").alias("documents"), "tokens")


def deleted(counts: DataFrame) -> DataFrame:
    """Signed counts of documents that leave; ``counts`` are those they came in with."""
    return counts.select(*KEYS, F.lit(-1).cast("long").alias("documents"), (-F.col("tokens")).alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Signed counts of documents whose text, source, language or tokenizer changed."""
    return deleted(before).unionByName(inserted(after))


class TokenTotals:
    """Additive totals in a folder: sums of changes per batch, and a record of the batches that count.

    A batch's sums are written first and its record last. Readers take only
    recorded attempts, and one per batch, so a batch that failed midway, was
    sent again or ran twice at once counts exactly once.
    """

    SUMS = "batch long, attempt string, source string, lang string, tokenizer string, documents long, tokens long"
    RECORDS = "batch long, attempt string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        for name, schema in (("sums", self.SUMS), ("records", self.RECORDS)):
            # An empty append makes the folder, so that reading a new store gives no rows.
            spark.createDataFrame([], schema).write.mode("append").parquet(f"{self.path}/{name}")

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def _committed(self) -> DataFrame:
        return self._read("records", self.RECORDS).groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def commit(self, batch: int, changes: DataFrame) -> bool:
        """Add a batch of signed counts; false if this batch was already there and nothing was done."""
        if not self._committed().where(F.col("batch") == batch).isEmpty():
            return False
        name = [F.lit(batch).cast("long").alias("batch"), F.lit(uuid.uuid4().hex).alias("attempt")]
        sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        sums.select(*name, *KEYS, "documents", "tokens").write.mode("append").parquet(f"{self.path}/sums")
        self.spark.range(1).select(*name).write.mode("append").parquet(f"{self.path}/records")
        return True

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, documents, tokens`` over all committed batches; emptied groups are left out."""
        counted = self._read("sums", self.SUMS).join(self._committed(), ["batch", "attempt"], "left_semi")
        return (counted.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents != 0 OR tokens != 0"))


def corpus_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals after the whole documents table has come in as the first batch of a new store."""
    store = TokenTotals(spark, fresh_work_dir(spark, "token-totals"))
    store.commit(0, inserted(token_counts(read_documents(spark, data_dir))))
    return store.totals()
