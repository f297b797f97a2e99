"""Removing long repeated strings: prefix-free parsing, a sorted dictionary, and the parse.

A rolling hash over a few bytes picks triggers: in every string of the
repeated length, the window with the smallest hash. Strings with the same
trigger form a phrase, so equal strings lie in phrases with equal triggers
wherever they occur. The parse, one hash per phrase, tells which phrases an
earlier text has word for word. Only where different phrases share a trigger
does the first text of each send its letters to the dictionary, whose sorted
suffixes bring the equal strings of different phrases together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from obsframe.llm import blocks
from obsframe.llm.text import INVERSE, MULTIPLIER, mixed, powers, read_documents, slices, utf8, with_texts

#: Bytes of a string that counts as repeated, and of the window that can trigger.
LENGTH, TRIGGER = 50, 24
WINDOWS = LENGTH - TRIGGER + 1
PLACE_BITS = np.uint64((1 << 24) - 1)


def _sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(MULTIPLIER, len(data)), out=sums[1:])
    return sums


def _hashes(sums: np.ndarray, starts: np.ndarray, sizes) -> np.ndarray:
    return mixed((sums[starts + sizes] - sums[starts]) * powers(INVERSE, len(sums))[starts])


def phrases(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Trigger hash, hash of all letters, owning text, first byte and size of every phrase.

    A phrase covers all strings of :data:`LENGTH` bytes that share a trigger;
    neighbouring phrases overlap, so that each string lies in exactly one.
    """
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none.view(np.uint64), none.view(np.uint64), none, none, none
    sums = _sums(data)
    windows = _hashes(sums, np.arange(len(data) - TRIGGER + 1), TRIGGER)
    # The place in the low bits settles ties: the leftmost of equal hashes is the trigger.
    least = (windows & ~PLACE_BITS) | (np.arange(len(windows), dtype=np.uint64) & PLACE_BITS)
    reach = 1
    while reach * 2 <= WINDOWS:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < WINDOWS:
        least = np.minimum(least[:-(WINDOWS - reach)], least[WINDOWS - reach:])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + LENGTH <= offsets[1:][text])
    if not len(starts):
        return none.view(np.uint64), none.view(np.uint64), none, none, none
    places = starts + ((least[starts] - starts.astype(np.uint64)) & PLACE_BITS).astype(np.int64)
    first, count = blocks.groups(places)
    # Mixed again, since the smallest hashes alone would crowd the first buckets.
    sizes = count + LENGTH - 1
    return mixed(windows[places[first]]), _hashes(sums, starts[first], sizes), text[starts[first]], starts[first], sizes


def _names(triggers: np.ndarray, contents: np.ndarray) -> np.ndarray:
    """One number per phrase from half of its trigger's hash and half of its letters'."""
    return triggers << np.uint64(32) | contents & np.uint64(0xFFFFFFFF)


def _told_apart(triggers: np.ndarray, contents: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each phrase's entry with the smallest owner, and one entry for every other owner of it."""
    order = np.lexsort((owner, contents, triggers))
    triggers, contents, owner = triggers[order], contents[order], owner[order]
    new = np.r_[True, (triggers[1:] != triggers[:-1]) | (contents[1:] != contents[:-1])]
    other = ~new & np.r_[False, owner[1:] != owner[:-1]]
    return order[new], order[other]


def shared_phrases(texts: DataFrame, buckets: int) -> DataFrame:
    """``phrases_of, copied, unsettled``: names of each text's phrases that other texts bear on.

    ``copied`` are phrases that a text of smaller ``doc_id`` has too. Of the
    others, ``unsettled`` share their trigger with a different phrase that
    another text was the first to have.

    Of a slice of texts, only the first owner of a phrase asks about it, once;
    the others are known to have copied it. So what meets under one trigger,
    such as that of a long run of spaces, grows with the slices and the
    different phrases, not with the places or texts that have them.
    """
    asked = {"key": "u8", "trigger": "u4", "owner": "i8", "name": "u8", "copier": "i8"}
    answered = {"name": "u8", "copied": "?", "owner": "i8"}

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            triggers, contents, text, _, _ = phrases(*utf8(part.column("text")))
            if len(triggers):
                owner = part.column("doc_id").to_numpy(zero_copy_only=False)[text]
                first, other = _told_apart(triggers, contents, owner)
                yield blocks.deal(blocks.bucket_of(triggers[first], buckets), {
                    "key": contents[first], "trigger": triggers[first].astype(np.uint32), "owner": owner[first]}, asked)
                yield blocks.deal(blocks.bucket_of(mixed(owner[other].view(np.uint64)), buckets), {
                    "name": _names(triggers[other], contents[other]), "copier": owner[other]}, asked)

    def answer(entries: blocks.Columns) -> Iterator[pa.RecordBatch]:
        copier = entries["copier"]
        yield blocks.deal(blocks.bucket_of(mixed(copier.view(np.uint64)), buckets), {
            "name": entries["name"], "copied": np.ones(len(copier), bool), "owner": copier})
        trigger = entries["trigger"]
        order = np.argsort(trigger, kind="stable")
        _, sizes = blocks.groups(trigger[order])
        order = order[np.repeat(sizes > 1, sizes)]
        order = order[np.lexsort((entries["owner"][order], entries["key"][order], trigger[order]))]
        trigger, key, owner = trigger[order], entries["key"][order], entries["owner"][order]
        new = np.r_[True, (trigger[1:] != trigger[:-1]) | (key[1:] != key[:-1])] if len(order) else np.zeros(0, bool)
        starts = np.flatnonzero(new)
        sizes = np.diff(np.r_[starts, len(order)])
        earliest = owner[starts]
        copied = owner > np.repeat(earliest, sizes)
        # Phrases of one trigger need their letters compared unless one text had them all first.
        first, count = blocks.groups(trigger[starts])
        several = np.zeros(len(first), bool)
        if len(first):
            several = np.minimum.reduceat(earliest, first) < np.maximum.reduceat(earliest, first)
        told = copied | np.repeat(np.repeat(several, count), sizes)
        told[1:] &= new[1:] | (owner[1:] != owner[:-1])
        names, owner, copied = _names(trigger[told].astype(np.uint64), key[told]), owner[told], copied[told]
        order = np.argsort(owner, kind="stable")
        yield blocks.deal(blocks.bucket_of(mixed(owner[order].view(np.uint64)), buckets), {
            "name": names[order], "copied": copied[order], "owner": owner[order]})

    def gather(entries: blocks.Columns) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((entries["copied"], entries["owner"]))
        owner, names, copied = (entries[name][order] for name in ("owner", "name", "copied"))
        starts, sizes = blocks.groups(owner)
        cuts = starts + sizes - np.add.reduceat(copied, starts, dtype=np.int64) if len(starts) else starts
        yield pa.RecordBatch.from_pydict({
            "phrases_of": pa.array(owner[starts], pa.int64()),
            "copied": pa.array([names[cut:a + n].tobytes() for a, n, cut in zip(starts, sizes, cuts)], pa.binary()),
            "unsettled": pa.array([names[a:cut].tobytes() for a, cut in zip(starts, cuts)], pa.binary())})

    parse = texts.where("doc_id IS NOT NULL").mapInArrow(ask, blocks.schema_of(asked))
    replies = blocks.per_bucket(parse, asked, answer, blocks.schema_of(answered))
    return blocks.per_bucket(replies, answered, gather, "phrases_of long, copied binary, unsettled binary")


def _runs(owner: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, start and stop of the separate spans that the given ones cover; those that touch are united."""
    order = np.lexsort((starts, owner))
    owner, starts, stops = owner[order], starts[order], stops[order]
    if not len(owner):
        return owner, starts, stops
    # Counted from a base per owner, so that one running maximum serves all of them.
    base = np.cumsum(np.r_[True, owner[1:] != owner[:-1]]) * (np.int64(stops.max()) + 1)
    reach = np.maximum.accumulate(base + stops)
    first = np.flatnonzero(np.r_[True, (base + starts)[1:] > reach[:-1]])
    last = np.r_[first[1:], len(owner)] - 1
    return owner[first], starts[first], (reach - base)[last]


def _first_owner(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, owner: np.ndarray):
    """For every string of every phrase, the smallest owner of an equal string.

    Returns the distinct phrases' first string (an index into the last array)
    for each phrase, and the owners.
    """
    hashes = _hashes(_sums(data), starts, sizes)
    _, example, phrase = np.unique(hashes, return_index=True, return_inverse=True)
    least = np.full(len(example), np.iinfo(np.int64).max)
    np.minimum.at(least, phrase, owner)
    counts = sizes[example] - LENGTH + 1
    strings = blocks.ranges(starts[example], counts)
    # Suffixes as big-endian numbers of eight bytes sort like their text; the last two numbers overlap.
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)
    parts = [np.ascontiguousarray(eight[strings + at]).view(">u8").reshape(-1).astype(np.uint64)
             for at in (*range(0, LENGTH - 8, 8), LENGTH - 8)]
    order = np.lexsort(parts[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for part in parts:
        new[1:] |= part[order[1:]] != part[order[:-1]]
    runs = np.flatnonzero(new)
    firsts = np.minimum.reduceat(np.repeat(least, counts)[order], runs)
    owners = np.empty(len(order), np.int64)
    owners[order] = np.repeat(firsts, np.diff(np.r_[runs, len(order)]))
    return (np.cumsum(counts) - counts)[phrase], owners


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``spans_of, starts, stops``: per ``doc_id``, the bytes covered by strings that a text of smaller ``doc_id`` has too.

    Spans are apart and in order, as packed 64-bit numbers.
    """
    texts = with_texts(docs)
    buckets = blocks.bucket_count(texts)
    span = {"owner": "i8", "start": "i4", "stop": "i4"}
    parsed = span | {"first_owner": "i8", "at": "i4", "size": "i4", "letters": "u1"}

    def spans(owner: np.ndarray, starts: np.ndarray, stops: np.ndarray, kinds: dict[str, str]) -> pa.RecordBatch:
        owner, starts, stops = _runs(owner, starts, stops)
        return blocks.deal(blocks.bucket_of(mixed(owner.view(np.uint64)), buckets), {
            "owner": owner, "start": starts.astype(np.int32), "stop": stops.astype(np.int32)}, kinds)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = utf8(part.column("text"))
            triggers, contents, text, starts, sizes = phrases(data, offsets)
            names = _names(triggers, contents)
            copied, unsettled = np.zeros(len(names), bool), np.zeros(len(names), bool)
            cuts = np.searchsorted(text, np.arange(len(offsets)))
            for column, found in (("copied", copied), ("unsettled", unsettled)):
                for at, known in enumerate(part.column(column).to_pylist()):
                    if known:
                        own = slice(cuts[at], cuts[at + 1])
                        found[own] = np.isin(names[own], np.frombuffer(known, np.uint64))
            owner = pc.fill_null(part.column("doc_id"), 0).to_numpy(zero_copy_only=False).astype(np.int64)[text]
            places = starts - offsets[text]
            yield spans(owner[copied], places[copied], (places + sizes)[copied], parsed)
            bucket = blocks.bucket_of(triggers[unsettled], buckets)
            order = np.argsort(bucket, kind="stable")
            starts, sizes = starts[unsettled], sizes[unsettled]
            out = blocks.deal(bucket, {"first_owner": owner[unsettled], "at": places[unsettled].astype(np.int32),
                                       "size": sizes.astype(np.int32)}, parsed)
            letters = data[blocks.ranges(starts[order], sizes[order])]
            first, count = blocks.groups(bucket[order])
            ends = np.r_[0, np.cumsum(sizes[order])]
            yield out.set_column(out.schema.get_field_index("letters"), "letters", pa.array(
                [letters[ends[a]:ends[a + n]].tobytes() for a, n in zip(first, count)], pa.binary()))

    def compare(entries: blocks.Columns) -> Iterator[pa.RecordBatch]:
        yield spans(entries["owner"], entries["start"], entries["stop"], span)
        owner, sizes = entries["first_owner"], entries["size"].astype(np.int64)
        if not len(owner):
            return
        first, owners = _first_owner(entries["letters"], np.cumsum(sizes) - sizes, sizes, owner)
        counts = sizes - LENGTH + 1
        earlier = owners[blocks.ranges(first, counts)] < np.repeat(owner, counts)
        place = blocks.ranges(entries["at"].astype(np.int64), counts)[earlier]
        yield spans(np.repeat(owner, counts)[earlier], place, place + LENGTH, span)

    def unite(entries: blocks.Columns) -> Iterator[pa.RecordBatch]:
        owner, starts, stops = _runs(*(entries[name].astype(np.int64) for name in span))
        first, count = blocks.groups(owner)
        yield pa.RecordBatch.from_pydict({
            "spans_of": pa.array(owner[first], pa.int64()),
            "starts": pa.array([starts[a:a + n].tobytes() for a, n in zip(first, count)], pa.binary()),
            "stops": pa.array([stops[a:a + n].tobytes() for a, n in zip(first, count)], pa.binary())})

    # Whole rows in a left join, like the one that applies the spans, so that Spark shuffles them once for both.
    # Columns that are only carried along get numbers for names, since one may be called like the phrases'.
    known = shared_phrases(texts, buckets).hint("merge")
    found = docs.join(known, docs["doc_id"] == known["phrases_of"], "left").select(
        known["copied"], known["unsettled"],
        *[docs[c].alias(c if c in ("doc_id", "text") else str(at)) for at, c in enumerate(docs.columns)]).mapInArrow(parse, blocks.schema_of(parsed))
    compared = blocks.per_bucket(found, parsed, compare, blocks.schema_of(span))
    return blocks.per_bucket(compared, span, unite, "spans_of long, starts binary, stops binary")


@F.pandas_udf(BinaryType())
def _without(text: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.Series:
    """The bytes of each text outside its packed spans."""
    out = []
    for whole, first, last in zip(text, starts, stops):
        whole = (whole or "").encode()
        first, last = np.frombuffer(first or b"", np.int64), np.frombuffer(last or b"", np.int64)
        out.append(b"".join(whole[a:b] for a, b in zip([0, *last.tolist()], [*first.tolist(), len(whole)])))
    return pd.Series(out, dtype=object)


def without_repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` and what stays of each text once strings that an earlier text has are removed.

    Texts are UTF-8 bytes, "earlier" means a smaller ``doc_id``, and every
    string is judged on the texts as given. Adds ``kept_bytes`` and
    ``n_spans``, the runs removed; other columns of these names are replaced.
    A null text counts as empty. Rows with a null ``doc_id`` stay whole, and
    rows that share a ``doc_id`` count as one document, each losing what any
    of them has in common with earlier ones at the same place.
    """
    docs = docs.drop("kept_bytes", "n_spans")
    spans = repeated_spans(docs).hint("merge")
    return docs.join(spans, docs["doc_id"] == spans["spans_of"], "left").select(
        *[docs[c] for c in docs.columns], _without(docs["text"], spans["starts"], spans["stops"]).alias("kept_bytes"),
        F.coalesce((F.octet_length(spans["starts"]) / 8).cast("long"), F.lit(0)).alias("n_spans"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removal over the whole documents table, with a digest of what stays."""
    docs = with_texts(read_documents(spark, data_dir))
    size, left = F.octet_length("text").cast("long"), F.octet_length("kept_bytes").cast("long")
    return without_repeats(docs).select("doc_id", size.alias("n_bytes"), (size - left).alias("n_removed"), "n_spans",
                                        F.sha2("kept_bytes", 256).alias("kept_sha256"))
