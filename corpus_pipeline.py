"""From raw documents to packed training sequences, one written table per stage.

Every stage takes what the one before it kept, whole, and is written before
the next one reads it. A run that is given a folder keeps its tables there,
and one that was stopped goes on after its last finished stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.llm.exact_dedup import exact_duplicates
from obsframe.llm.near_duplicates import similar_groups
from obsframe.llm.packing import pack_documents
from obsframe.llm.quality import passing
from obsframe.llm.repeated_text import without_repeats
from obsframe.llm.text import read_documents
from obsframe.sources.scratch import finished_tables, fresh_work_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _filtering(stage: Stage) -> Stage:
    """Hide the names of columns that the stage doesn't use, so that they may be called anything, and restore them."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        used = {"doc_id", "text", "n_chars"}
        hidden = docs.toDF(*[name if name in used else f"column_{at}" for at, name in enumerate(docs.columns)])
        return stage(spark, hidden, sf_dir).toDF(*docs.columns)

    return run


def _row_key(digest: Column) -> Column:
    """A row's ``doc_id`` and the digest of its text, as one value that is never null."""
    return F.concat_ws(":", digest, F.col("doc_id").cast("long").cast("string"))


def _keep(docs: DataFrame, digest: Column, chosen: DataFrame) -> DataFrame:
    """One row of ``docs`` for each ``row_key`` of ``chosen``.

    Rows that share ``doc_id`` and text, as after a repeated delivery, can
    differ in other columns only; the first of them in JSON form stays.
    """
    others = F.to_json(F.struct(F.lit(0).alias("row"), *[docs[c] for c in docs.columns if c != "text"]))
    keyed = docs.select(_row_key(digest).alias("row_key"), others.alias("others"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return (keyed.join(chosen.select("row_key"), "row_key", "left_semi")
            .groupBy("row_key").agg(F.min_by("row", "others").alias("row")).select("row.*"))


@_filtering
def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return passing(docs)


@_filtering
def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    lower = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    return _keep(docs, F.sha2(lower, 256), exact_duplicates(docs).where("kept").select(_row_key(F.col("text_sha256")).alias("row_key")))


@_filtering
def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts, the one with the smallest id."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    grouped = similar_groups(docs.select("doc_id", "text", _row_key(digest).alias("row_key")), "row_key")
    # A text without words is similar to none, so its row is a group of its own.
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    chosen = grouped.groupBy("component", F.when(F.col("component").isNull(), F.col("row_key"))).agg(first["row_key"].alias("row_key"))
    return _keep(docs, digest, chosen)


@_filtering
def without_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less the long strings that earlier ones have; a character cut in half goes too."""
    whole = F.col("kept_bytes").cast("string")
    text = F.when(F.is_valid_utf8(whole), whole).otherwise(F.replace(F.make_valid_utf8(whole), F.lit("\ufffd"), F.lit("")))
    rest = without_repeats(docs).withColumn("text", text)
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, with their token ids, placed in training sequences."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", good_quality),
    ("exact dedup", without_copies),
    ("n-gram Jaccard join", without_near_copies),
    ("suffix-array dedup", without_repeated_strings),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``; the last stage's result.

    With ``work_dir``, stages that an earlier run finished there are read
    instead of run again. Without it, the run gets a new folder.
    """
    docs, folder = read_documents(spark, sf_dir), work_dir or fresh_work_dir(spark, "pipeline")
    for number, (name, stage) in enumerate(STAGES, 1):
        # Each attempt has a folder of its own, so what a stopped one left behind is never read.
        place = f"{folder.rstrip('/')}/{number}-{name.replace(' ', '-')}"
        finished = finished_tables(spark, f"{place}/*")
        if not finished:
            finished = [f"{place}/{uuid.uuid4().hex}"]
            stage(spark, docs, sf_dir).write.parquet(finished[0])
        docs = spark.read.parquet(finished[0])
    return docs
