"""Phrases whose words stand together more often than chance explains, mined by Toivonen's sampling.

A sample proposes frequent phrases. One pass over all texts then checks their
negative border: phrases that were not proposed but whose parts were. A
frequent phrase on the border shows that the sample missed some, so a further
pass checks all longer phrases around it, which closes the result. The sample
only decides how much these passes have to check.

Most phrases on the border are rare and there are very many of them, so they
are counted by short hashes. Phrases that share a hash can only seem more
frequent than they are. A last pass counts what was proposed or seemed
frequent exactly, by its letters.

What has been proposed is a bitmap of fixed size over phrase hashes. Two
phrases may share a bit, and then some more are counted than needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsframe.llm import blocks
from obsframe.llm.text import joined, lower_ascii, read_documents, slices, utf8, word_hashes
from obsframe.sources.scratch import materialize

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000

#: Share of the documents in the sample, and how far below the matching count a phrase is still proposed.
SAMPLE, LENIENCE = 0.125, 0.6

#: Bits of the bitmap of proposed phrases (4 MiB), which every task holds.
BITS = 1 << 25
#: Size of one of Spark's bitmap buckets.
BUCKET_BYTES = 4096

#: Border phrases of a task that are added up before they are sent on.
AT_ONCE = 1 << 21
#: A border phrase's hash without the bits that choose its bucket, and how often it occurs.
BORDER = {"low": "u4", "times": "u4"}

COUNTED = "lang string, phrase string, occurrences long"


STOPS = np.zeros(256, bool)
STOPS[list(b".,;:!?\x0a\x0b\x0c\x0d")] = True
GAPS = STOPS.copy()
GAPS[list(b" \t")] = True


def _among(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bitmap[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


class Words:
    """The words of a slice of texts: hashes, the texts and pieces they are in, and on demand their letters and numbers."""

    def __init__(self, texts: pa.Array):
        data, offsets = utf8(texts)
        self.data = lower_ascii(data)
        stop = STOPS[data]
        self.hashes, self.first_bytes, first = word_hashes(self.data, offsets, GAPS[data])
        self.text = np.repeat(np.arange(len(texts)), np.diff(first))
        self.piece = np.cumsum(stop)[self.first_bytes] + self.text

    @cached_property
    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """All words with a space behind each, and where each starts there."""
        letter = ~GAPS[self.data]
        lengths = np.add.reduceat(letter, self.first_bytes, dtype=np.int64)
        starts = np.r_[0, np.cumsum(lengths + 1)]
        whole = np.full(starts[-1], 32, np.uint8)
        whole[blocks.ranges(starts[:-1], lengths)] = self.data[letter]
        return whole, starts

    @cached_property
    def numbers(self) -> np.ndarray:
        """A number for each word, its place among the distinct words in byte order.

        Phrases numbered by their words then come in order too, and rows in
        order take less room on their way between tasks.
        """
        whole, starts = self.spaced
        words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(whole)])
        encoded = words.dictionary_encode()
        place = np.empty(len(encoded.dictionary), np.int64)
        place[pc.sort_indices(encoded.dictionary).to_numpy()] = np.arange(len(place))
        return place[encoded.indices.to_numpy(zero_copy_only=False)]

    def longer(self, chosen: np.ndarray, length: int) -> np.ndarray:
        """Where both phrases of ``length`` words in a phrase of one more are chosen; none reaches over pieces."""
        both = chosen[:-1] & chosen[1:]
        return both & (self.piece[:-1] == self.piece[1:]) if length == 1 else both

    def phrases(self, at: np.ndarray, length: int) -> pa.Array:
        """The phrases of ``length`` words that begin at some words."""
        whole, starts = self.spaced
        sizes = starts[at + length] - 1 - starts[at]
        return pa.Array.from_buffers(pa.string(), len(at), [
            None, pa.py_buffer(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.py_buffer(whole[blocks.ranges(starts[at], sizes)])])


def phrase_counts(part: pa.RecordBatch, likely: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Rows of :data:`COUNTED` for one slice of texts, and one with an empty phrase for each language's words.

    A phrase counts if it and all shorter phrases in it are ``likely``. Without
    ``likely``, it counts if the slice has it at least twice.
    """
    words, langs = Words(part.column("text")), part.column("lang").dictionary_encode()
    if not len(words.hashes):
        return
    lang = langs.indices.to_numpy(zero_copy_only=False)[words.text].astype(np.int64)
    if likely is not None:
        which, totals = np.unique(lang, return_counts=True)
        yield _rows(langs, which, pa.array([""] * len(which), pa.string()), totals)
    # Numbers of the phrases that are one word shorter.
    live, shorter = np.ones(len(lang), bool), lang
    for length in range(1, LONGEST + 1):
        if likely is not None:
            live &= _among(likely, _places(joined(words.hashes, length)))
        at = np.flatnonzero(live)
        if not len(at):
            return
        _, first, code, count = np.unique(shorter[at] * len(lang) + words.numbers[at + length - 1],
                                          return_index=True, return_inverse=True, return_counts=True)
        wanted = count > (likely is None)
        shown = at[first[wanted]]
        yield _rows(langs, lang[shown], words.phrases(shown, length), count[wanted])
        shorter = np.zeros(len(live), np.int64)
        shorter[at] = code
        if likely is None:
            live[at] = count[code] > 1
        live, shorter = words.longer(live, length), shorter[:-1]


def border_phrases(texts: pa.Array, proposed: np.ndarray, before: np.ndarray | None) -> Iterator[np.ndarray]:
    """Hashes of phrases that are not ``proposed`` though all shorter phrases in them are, one for each occurrence.

    With ``before``, what was proposed then, phrases that were checked then
    are left out, and shorter phrases that are checked now may turn out
    frequent, so they are as good as proposed.
    """
    words = Words(texts)
    live, known = np.ones(len(words.hashes), bool), np.full(len(words.hashes), before is not None)
    for length in range(1, LONGEST + 1):
        hashes = joined(words.hashes, length)[:len(live)]
        good = _among(proposed, _places(hashes))
        yield hashes[live & ~known & ~good]
        if before is None:
            live &= good
        else:
            live &= good | ~known
            known &= _among(before, _places(hashes))
        live, known = words.longer(live, length), known[:-1] & known[1:]


def _places(hashes: np.ndarray) -> np.ndarray:
    """The bits of phrases in a bitmap."""
    return (hashes & np.uint64(BITS - 1)).astype(np.int64)


def _rows(langs: pa.DictionaryArray, lang: np.ndarray, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "lang": langs.dictionary.take(pa.array(lang)), "phrase": phrases, "occurrences": pa.array(counts.astype(np.int64))})


def _bitmap(places: DataFrame) -> np.ndarray:
    """The bitmap with some places (column ``bit``) set; whatever their number, it has :data:`BITS` bits."""
    # Spark numbers bits from 1.
    bit = F.col("bit") + 1
    buckets = places.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    whole = np.zeros(BITS // 8, np.uint8)
    for bucket, bits in buckets:
        whole[(bucket - 1) * BUCKET_BYTES:bucket * BUCKET_BYTES] = np.frombuffer(bits, np.uint8)
    return whole


def phrase_places(phrases: DataFrame) -> DataFrame:
    """The place (``bit``) of each phrase in a bitmap."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch.column("phrase"))
            first = np.searchsorted(words.text, np.arange(len(batch) + 1))
            for length in range(1, LONGEST + 1):
                found = joined(words.hashes, length)[first[:-1][np.diff(first) == length]]
                yield pa.RecordBatch.from_pydict({"bit": pa.array(_places(found))})

    return phrases.select("phrase").mapInArrow(places, "bit long")


def frequent_border(texts: DataFrame, buckets: int, least: int, proposed: np.ndarray, before: np.ndarray | None = None) -> DataFrame:
    """The places (``bit``) of the :func:`border_phrases` that seem to occur ``least`` times; none that does is missing."""
    def summed(hashes: list[np.ndarray]) -> pa.RecordBatch:
        found, times = np.unique(np.concatenate(hashes), return_counts=True)
        return blocks.deal(blocks.bucket_of(found, buckets), {"low": found.astype(np.uint32), "times": times.astype(np.uint32)})

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for part in slices(batches):
            waiting += border_phrases(part.column("text"), proposed, before)
            if sum(map(len, waiting)) >= AT_ONCE:
                yield summed(waiting)
                waiting = []
        if waiting:
            yield summed(waiting)

    def frequent(entries: blocks.Columns) -> Iterator[pa.RecordBatch]:
        order = np.argsort(entries["low"])
        low, starts = entries["low"][order], blocks.groups(entries["low"][order])[0]
        often = np.add.reduceat(entries["times"][order], starts, dtype=np.int64) >= least
        yield pa.RecordBatch.from_pydict({"bit": pa.array(_places(low[starts[often]].astype(np.uint64)))})

    return blocks.per_bucket(texts.select("text").mapInArrow(check, blocks.schema_of(BORDER)), BORDER, frequent, "bit long")


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``lang, phrase, words, occurrences`` of all phrases of up to five words that occur ``least`` times in a language.

    The empty phrase of each language has the number of all its words.
    """
    texts = docs.select(F.coalesce(docs["lang"], F.lit("und")).alias("lang"), F.coalesce(docs["text"], F.lit("")).alias("text"))

    def counted(rows: DataFrame, likely: np.ndarray | None = None) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches):
                yield from phrase_counts(part, likely)

        return rows.mapInArrow(count, COUNTED).groupBy("lang", "phrase").agg(F.sum("occurrences").alias("occurrences"))

    buckets = blocks.bucket_count(texts)
    sampled = counted(texts.sample(SAMPLE, seed=1))
    proposed = _bitmap(phrase_places(sampled.where(F.col("occurrences") >= LENIENCE * SAMPLE * least)))
    likely = proposed | _bitmap(frequent_border(texts, buckets, least, proposed))
    if not np.array_equal(likely, proposed):
        likely |= _bitmap(frequent_border(texts, buckets, least, likely, proposed))
    found = counted(texts, likely).where((F.col("occurrences") >= least) | (F.col("phrase") == ""))
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return found.select("lang", "phrase", words.alias("words"), "occurrences")


def _part(phrase: str, start: Column | int, length: Column | int) -> Column:
    """Some of a phrase's words, from number ``start`` (the first is 1)."""
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases of two to five words: ``lang, rank, phrase, a, l, r, n, score``.

    Words are lower-cased in A-Z and don't reach over ``.,;:!?`` or the end of
    a line. ``a`` counts the phrase, ``l`` and ``r`` the two parts of its
    weakest cut, ``n`` all words of the language; the score is 1,000 times the
    phrase's count over the one expected if the parts were independent. A
    phrase that never occurs outside a longer one is left out. Ties go to the
    more frequent phrase, then to the first in byte order. A null language is
    ``und``; null and empty texts add nothing, repeated rows count each time.
    """
    every = materialize(frequent_phrases(docs, least), "frequent-phrases")
    phrases = every.where("words > 1").withColumnRenamed("occurrences", "a")
    # A phrase inside a longer one that is as frequent is also inside one longer by a single word.
    inner = F.explode(F.array(_part("phrase", 1, F.col("words") - 1), _part("phrase", 2, F.col("words") - 1)))
    longer = phrases.where("words > 2").select("lang", inner.alias("phrase"), F.col("a").alias("outside")).groupBy("lang", "phrase").agg(F.max("outside").alias("outside"))
    alone = phrases.join(longer, ["lang", "phrase"], "left").where("outside IS NULL OR outside < a")

    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    cuts = alone.select("lang", "phrase", "words", "a", cut.alias("cut")).select(
        "*", _part("phrase", 1, F.col("cut")).alias("left"), _part("phrase", F.col("cut") + 1, F.col("words")).alias("right"))
    counts = every.select("lang", "phrase", "occurrences")
    for part, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.toDF("lang", part, count), ["lang", part])
    words = every.where("words = 0").select("lang", F.col("occurrences").alias("n"))
    # Products of counts pass 64 bits.
    exact = {name: F.col(name).cast("decimal(15,0)") for name in ("a", "n", "l", "r")}
    cuts = cuts.join(words, "lang").withColumns({"over": exact["a"] * exact["n"] * F.lit(1000), "under": exact["l"] * exact["r"]})
    weakest = F.min(F.struct(F.expr("over div under").alias("score"), "cut", "l", "r")).alias("weakest")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(weakest).select("*", "weakest.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of the whole documents table."""
    return collocations(read_documents(spark, data_dir))
