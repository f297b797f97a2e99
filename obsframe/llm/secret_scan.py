"""Secrets in texts: known forms, and strings that pass a battery of randomness tests.

Three known forms are found by pattern: values assigned to a telling name,
access keys, and long runs of hexadecimal digits. Other long strings are
tested. Their characters show the likely encoding; in its alphabet a random
string uses all symbols evenly (chi-squared), changes between the halves of
the alphabet as often as a coin (runs), and has neighbours that don't depend
on each other (serial correlation).

A string that passes may still be an ordinary name. Those seldom change
between lower case, capitals, digits and signs, which gives each string a
probability of being ordinary; the longer it is, the clearer. Among strings of
similar length, the Benjamini-Hochberg rule then keeps false findings to a
small share. Everything is a Spark expression, so no text leaves the JVM.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.llm.text import read_documents, with_texts
from obsframe.sources.scratch import materialize

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_VALUE = 6

#: Known forms in the order in which spans with the same start are listed.
KNOWN = {"assign": ASSIGNED, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}

LEAST_LENGTH = 20
TESTED = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}+" % LEAST_LENGTH

#: Encodings from the narrowest: the strings that look like it, whether case counts, and its symbols in order.
ENCODINGS = [
    ("^([0-9a-f]+|[0-9A-F]+)$", False, digits + "abcdef"),
    ("^[A-Z2-7]+$", True, ascii_uppercase + "234567"),
    ("^([0-9a-z]+|[0-9A-Z]+)$", False, digits + ascii_lowercase),
    ("", True, ascii_uppercase + ascii_lowercase + digits + "+/"),
]

#: How far, in standard deviations, a random string may be off in each test (1 in 1,000 is further off).
FURTHEST = 3.3
#: Share of neighbours in ordinary names that are of different kinds, such as a letter and a digit.
ORDINARY_CHANGES = 0.15
#: Share of findings that may be ordinary names.
FALSE_FINDINGS = 0.01
#: Probabilities are told apart in steps of a tenth, down to 1 in 10 to this power.
LEVELS = 40


def running_total(values: Column) -> Column:
    """Sums of an integer array up to each place, in as many passes as the array's length has binary digits."""
    steps = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda step: step < F.size(values))
    return F.aggregate(steps, values, lambda sums, step: F.transform(
        sums, lambda total, at: total + F.when(at >= step, F.get(sums, at - step)).otherwise(0)))


def located(docs: DataFrame, name: str, pattern: str, column: str = "text") -> DataFrame:
    """Add ``name``: start, stop (in code points) and text of every match of ``pattern``, from the left."""
    found = docs.withColumn("hits", F.regexp_extract_all(column, F.lit(pattern), F.lit(0)))
    gaps = F.when(F.size("hits") > 0, F.split(column, pattern, -1))
    lengths = F.flatten(F.zip_with(gaps, "hits", lambda gap, hit: F.array(F.length(gap), F.coalesce(F.length(hit), F.lit(0)))))
    found = found.withColumn("ends", running_total(lengths))
    spans = F.transform("hits", lambda hit, at: F.struct(
        F.get("ends", at * 2).alias("start"), F.get("ends", at * 2 + 1).alias("stop"), hit.alias("hit")))
    return found.withColumn(name, spans).drop("hits", "ends")


def _blanked(spans: str, pattern: str) -> Column:
    """The column ``rest`` with as many spaces in place of each match of ``pattern``."""
    hits = F.regexp_extract_all("rest", F.lit(pattern), F.lit(0))
    parts = F.zip_with(F.split("rest", pattern, -1), hits, lambda gap, hit: F.concat(
        gap, F.coalesce(F.repeat(F.lit(" "), F.length(hit)), F.lit(""))))
    return F.when(F.size(spans) > 0, F.array_join(parts, "")).otherwise(F.col("rest"))


def _encoded(span: Column) -> Column:
    """The span with the size of its likely alphabet and its characters' places there, from 0."""
    *narrow, (_, _, widest) = ENCODINGS
    alphabet, folded = F.lit(widest), span["hit"]
    for looks, cased, symbols in reversed(narrow):
        alphabet = F.when(span["hit"].rlike(looks), symbols).otherwise(alphabet)
        folded = folded if cased else F.when(span["hit"].rlike(looks), F.lower(span["hit"])).otherwise(folded)
    places = F.transform(F.split(F.translate(folded, "-_", "+/"), ""), lambda letter: F.instr(alphabet, letter) - 1)
    return F.struct(span["start"].alias("start"), span["stop"].alias("stop"), span["hit"].alias("hit"),
                    F.length(alphabet).alias("size"), places.alias("places"))


def _summed(word: Column) -> Column:
    """The word with the sums its tests need: squared counts of symbols, changes of half, products of neighbours."""
    # In order, equal symbols are neighbours; the square of a count is 1 + 3 + 5 + ...
    start = F.struct(F.lit(-1).alias("last"), F.lit(0).alias("run"), F.lit(0.0).alias("total"))
    squares = F.aggregate(F.array_sort(word["places"]), start, lambda s, at: F.struct(
        at.alias("last"), F.when(at == s["last"], s["run"] + 1).otherwise(0).alias("run"),
        (s["total"] + F.when(at == s["last"], 2.0 * s["run"] + 3).otherwise(1.0)).alias("total")))["total"]
    middle = (word["size"] - 1) / 2
    start = F.struct(F.lit(None).cast("int").alias("last"), F.lit(0.0).alias("changes"), F.lit(0.0).alias("products"))
    order = F.aggregate(word["places"], start, lambda s, at: F.struct(
        at.alias("last"), (s["changes"] + F.when((at > middle) != (s["last"] > middle), 1.0).otherwise(0.0)).alias("changes"),
        (s["products"] + F.coalesce((at - middle) * (s["last"] - middle), F.lit(0.0))).alias("products")))
    return F.struct(word["start"].alias("start"), word["stop"].alias("stop"), word["hit"].alias("hit"),
                    word["size"].alias("size"), squares.alias("squares"), order.alias("order"))


def _judged(word: Column) -> Column:
    """``start, stop``, the length's binary digits as ``band``, and the ``level`` of evidence, -1 if a test fails."""
    n, size, hit = F.length(word["hit"]).cast("double"), word["size"].cast("double"), word["hit"]
    uneven = (word["squares"] * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
    runs = (word["order"]["changes"] - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    serial = word["order"]["products"] / ((size * size - 1) / 12) / F.sqrt(n - 1)
    random = (F.abs(uneven) <= FURTHEST) & (F.abs(runs) <= FURTHEST) & (F.abs(serial) <= FURTHEST)
    return F.struct(word["start"].alias("start"), word["stop"].alias("stop"), F.length(F.bin(F.length(hit))).alias("band"),
                    F.when(random, _evidence(hit)).otherwise(-1).alias("level"))


def _evidence(word: Column) -> Column:
    """Ten times the negative decimal logarithm of the chance that an ordinary name changes its kind of character as often."""
    kinds = word
    for kind, letter in (("[a-z]+", "a"), ("[A-Z]+", "b"), ("[0-9]+", "c"), ("[+/_-]+", "d")):
        kinds = F.regexp_replace(kinds, kind, letter)
    pairs = F.length(word) - 1
    off = (F.length(kinds) - 1 - pairs * ORDINARY_CHANGES) / F.sqrt(pairs * ORDINARY_CHANGES * (1 - ORDINARY_CHANGES))
    # The upper tail of the normal distribution, by a logistic curve of the third degree.
    tail = F.log1p(F.exp(F.least(1.5976 * off + 0.070566 * off * off * off, F.lit(200.0)))) / F.log(F.lit(10.0))
    return F.floor(F.least(tail, F.lit(float(LEVELS))) * 10).cast("int")


def least_levels(judged: DataFrame) -> dict[int, int]:
    """The evidence a string needs in each band of lengths, by the Benjamini-Hochberg rule.

    Only counts per band and level leave Spark, a few thousand at most.
    """
    counts = judged.select(F.explode("tested").alias("word")).groupBy("word.band", "word.level").count().collect()
    needed = {}
    for band in {row.band for row in counts}:
        levels = sorted(((row.level, row["count"]) for row in counts if row.band == band), reverse=True)
        strings, so_far = sum(count for _, count in levels), 0
        for level, count in levels:
            so_far += count
            if level >= 0 and strings * 10 ** (-level / 10) <= FALSE_FINDINGS * so_far:
                needed[band] = level
    return needed


def _listed(spans: Column, kind: str) -> Column:
    """Spans as they are sorted and returned."""
    place = [*KNOWN, "random"].index(kind)
    return F.transform(spans, lambda span: F.struct(
        span["start"].alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), span["stop"].alias("stop")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``known`` and ``secrets``: start, kind and stop of each, in code points, by start and then kind.

    ``known`` has the spans of the forms in :data:`KNOWN`; ``secrets`` adds
    those of kind ``random``, other strings that pass the tests. An
    assignment's span runs from the telling name to the value's end. Every row
    has its result: null and empty texts have empty lists, repeated rows the
    same one again (each copy counts when findings are weighed), and rows
    without a ``doc_id`` theirs too.
    """
    found = with_texts(docs).withColumn("rest", F.col("text"))
    for kind, pattern in KNOWN.items():
        found = located(found, kind, pattern).withColumn("rest", _blanked(kind, pattern))
    found = located(found, "tested", TESTED, "rest")
    assigned = F.filter("assign", lambda span: F.length(F.regexp_extract(span["hit"], ASSIGNED, 2)) >= LEAST_VALUE)
    known = F.array_sort(F.concat(*[_listed(assigned if kind == "assign" else F.col(kind), kind) for kind in KNOWN]))
    found = found.select("doc_id", known.alias("known"), F.transform("tested", _encoded).alias("tested"))
    found = found.withColumn("tested", F.transform("tested", _summed)).withColumn("tested", F.transform("tested", _judged))
    judged = materialize(found, "tested-strings")

    needed = least_levels(judged)
    # A band without findings gets a level that no string reaches.
    least = F.array(*[F.lit(needed.get(band, 10 * LEVELS + 1)) for band in range(32)])
    random = F.filter("tested", lambda word: word["level"] >= F.get(least, word["band"]))
    return judged.select("doc_id", "known", F.array_sort(F.concat("known", _listed(random, "random"))).alias("secrets"))


def _written(spans: str) -> Column:
    """Spans as ``kind:start:stop``, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["stop"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and spans of the secrets in the whole documents table."""
    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id", *map(count, KNOWN), F.sha2(_written("known"), 256).alias("base_sha256"), _written("secrets").alias("spans"))
