"""Quality rules as a ledger: every rule runs once per text, policies only read its bits.

The ledger holds each document's measurements and one integer whose bit ``i``
says that rule ``i`` failed. A policy is a named, versioned choice of rules;
applying one, or asking what a rule contributes to it, is bit arithmetic on
the ledger and never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from obsframe.llm.text import joined, read_documents, slices, utf8, word_hashes

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_upper", "n_letters", "n_exclamations")

#: Rules in the order of their bits: each is the condition on the measurements that fails a text.
#: New rules go to the end, so that stored ledgers keep their meaning.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "shouting": "10 * n_upper > 4 * n_letters",
    "exclamations": "10 * n_exclamations > 3 * n_words",
}

POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("few_words", "repeated_passages"),
    "web-1": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` enforces."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=sums[1:])
    return np.diff(sums[offsets])


def _repeated_words(words: np.ndarray) -> int:
    """Words inside windows of eight that occur at least twice among ``words``."""
    windows = joined(words, WINDOW)
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    found = np.zeros(len(windows), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(found)
    edges[at] += 1
    edges[at + WINDOW] -= 1
    return int((np.cumsum(edges[:-1]) > 0).sum())


def _repeated_lines(text: str) -> tuple[int, int]:
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\v\f")]
    return len(lines), len(lines) - len(set(lines))


def measurements(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the measurements (:data:`MEASURES`) of each whole text; a null text counts as empty.

    Columns of ``docs`` that have a measurement's name are replaced.
    """
    kept = docs.drop(*MEASURES, "failures")
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = utf8(part.column("text"))
            words, _, first = word_hashes(data, offsets)
            gap = (data == 32) | ((data >= 9) & (data <= 13))
            upper = (data >= 65) & (data <= 90)
            lines = np.array([_repeated_lines(t or "") for t in part.column("text").to_pylist()], np.int64).reshape(-1, 2)
            values = {
                "n_words": np.diff(first),
                "word_chars": _per_text(~gap & ((data & 0xC0) != 0x80), offsets),
                "n_symbols": _per_text(symbol[data], offsets),
                "n_dup_lines": lines[:, 1],
                "n_repeat_words": np.array([_repeated_words(words[a:b]) if b - a > WINDOW else 0
                                            for a, b in zip(first[:-1], first[1:])], np.int64),
                "n_lines": lines[:, 0],
                "n_upper": _per_text(upper, offsets),
                "n_letters": _per_text(upper | ((data >= 97) & (data <= 122)), offsets),
                "n_exclamations": _per_text(data == 33, offsets),
            }
            yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(values[m], pa.int64()) for m in MEASURES)],
                                             names=[*part.schema.names, *MEASURES])

    schema = StructType([*kept.schema.fields, *(StructField(m, LongType()) for m in MEASURES)])
    return kept.mapInArrow(rows, schema)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with their measurements and ``failures``, the bits of the rules it fails.

    Rows keep their number and ``doc_id``, null or repeated ones included.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failures: Column = F.lit(0).cast("long")
    for bit in bits:
        failures = failures.bitwiseOR(bit.cast("long"))
    return measurements(docs).withColumn("failures", failures)


def passes(policy: str) -> Column:
    """Condition on a ledger row: no rule of ``policy`` failed."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def passing(docs: DataFrame, policy: str = "web-1") -> DataFrame:
    """The rows of ``docs`` that ``policy`` accepts, with their columns as they were, whatever their names."""
    hidden = docs.toDF(*[name if name == "text" else f"column_{at}" for at, name in enumerate(docs.columns)])
    return rule_ledger(hidden).where(passes("base-1") & passes(policy)).select(*hidden.columns).toDF(*docs.columns)


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: documents it fails, and those that only it fails.

    Documents are first counted per combination of failed rules, so what is
    compared with the rules is a handful of rows. ``only_by_rule`` is what the
    policy would keep more without the rule.
    """
    mask = policy_mask(policy)
    combos = (ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failed"))
              .agg(F.count(F.lit(1)).alias("documents")))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
                      for r in POLICIES[policy]])
    each = combos.select("failed", "documents", F.explode(rules).alias("r")).select("failed", "documents", "r.*")
    failed = F.col("failed").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.sum(F.when(failed, F.col("documents")).otherwise(0)).alias("failed_by_rule"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("documents")).otherwise(0)).alias("only_by_rule"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str, policy: str = "web-1") -> DataFrame:
    """Measurements and verdict of every document of the documents table under ``policy``."""
    ledger = rule_ledger(read_documents(spark, data_dir).select("doc_id", "text")).drop("text")
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base-1")).alias("base_failed"), (passes("base-1") & passes(policy)).alias("kept"), "failures",
    )
