"""Near-duplicate documents: an exact Jaccard join on word shingles with adaptive prefixes.

Two texts are similar when their sets of five-word shingles overlap by three
quarters. Ordered from the rarest shingle, similar sets must share some of
their first ones: with a prefix longer by ``m - 1`` shingles, at least ``m``.
Each text chooses ``m`` by the candidates it expects, so that texts full of
common passages ask for more shared shingles before two sets are compared.

Equal sets are one entry throughout, and within a group of similar texts a
search over what is still unlinked replaces the comparison of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.llm import blocks
from obsframe.llm.components import components
from obsframe.llm.text import mixed, read_documents, shingle_sets, slices, with_texts
from obsframe.sources.scratch import materialize

WORDS = 5
SIMILAR = 75  # percent of the union
MATCHES = (1, 2, 4, 8, 16)

#: Sets that one search holds; larger groups are split into pairs of parts of half this size.
SEARCH_SETS = 20_000


def _name(shingles: np.ndarray) -> int:
    """A 64-bit name for a set, equal for equal sets."""
    whole = np.array([mixed(shingles + np.uint64(1)).sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64)
    return int(mixed(whole).view(np.int64)[0])


def _least_shared(size: np.ndarray) -> np.ndarray:
    """Shingles that any similar set shares with one of ``size``."""
    return -(-size * SIMILAR // 100)


def set_names(docs: DataFrame, *carried: str) -> DataFrame:
    """``doc_id, n_shingles, name`` and the string columns ``carried``; the name is null where a text has no words."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = shingle_sets(part.column("text"), WORDS)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "name": pa.array([_name(s) if len(s) else None for s in sets], pa.int64()),
            } | {column: part.column(column) for column in carried})

    return with_texts(docs, *carried).mapInArrow(
        rows, "doc_id long, n_shingles long, name long" + "".join(f", {column} string" for column in carried))


def promising_sets(docs: DataFrame) -> DataFrame:
    """Sets that may have a similar one: ``owner, size, keys, spread``.

    ``keys`` are the shingles that other sets have too and ``spread`` says in
    how many sets each occurs. A set with fewer such shingles than any similar
    set would share is left out.

    On their way shingles name their set by the slice of texts it came from
    and its place there, which takes two bytes instead of a name's eight. Each
    slice's list of names travels beside them and meets the answers.
    """
    texts = with_texts(docs)
    buckets = blocks.bucket_count(texts)
    names = {"slice": "i8", "at": "u2", "name": "i8", "size": "i4"}
    sent = {"key": "u8", "home": "i8", "place": "u2"} | names
    answered = sent | {"spread": "i4"}

    def bucket_for(slice_id: np.ndarray) -> np.ndarray:
        return blocks.bucket_of(mixed(slice_id.view(np.uint64)), buckets)

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 24
        for slice_id, part in enumerate(slices(batches), first):
            sets = {_name(s): s for s in shingle_sets(part.column("text"), WORDS) if len(s)}
            if sets:
                sizes, keys = np.array([len(s) for s in sets.values()]), np.concatenate(list(sets.values()))
                at, home = np.arange(len(sets), dtype=np.uint16), np.full(len(sets), slice_id)
                yield blocks.deal(blocks.bucket_of(keys, buckets), {
                    "key": keys, "home": np.full(len(keys), slice_id), "place": np.repeat(at, sizes)}, sent)
                yield blocks.deal(bucket_for(home), {
                    "slice": home, "at": at, "name": np.array(list(sets), np.int64), "size": sizes.astype(np.int32)}, sent)

    def spread(entries: blocks.Columns) -> Iterator[pa.RecordBatch]:
        entries["owner"] = entries["home"] << 16 | entries["place"]
        found, _, sizes = blocks.recurring({name: entries[name] for name in ("key", "home", "place", "owner")})
        found["spread"] = np.repeat(sizes, sizes).astype(np.int32)
        del found["owner"]
        # Sorted by set, so that the places compress.
        order = np.lexsort((found["place"], found["home"]))
        found = {name: values[order] for name, values in found.items()}
        yield blocks.deal(bucket_for(found["home"]), found, answered)
        yield blocks.deal(bucket_for(entries["slice"]), {name: entries[name] for name in names}, answered)

    def promising(entries: blocks.Columns) -> Iterator[pa.RecordBatch]:
        owner, listed = entries["home"] << 16 | entries["place"], entries["slice"] << 16 | entries["at"]
        order, by_list = np.argsort(owner, kind="stable"), np.argsort(listed)
        key, spread = entries["key"][order], entries["spread"][order]
        starts, counts = blocks.groups(owner[order])
        at = by_list[np.searchsorted(listed[by_list], owner[order][starts])]
        kept = counts >= _least_shared(entries["size"][at])
        starts, counts, at = starts[kept], counts[kept], at[kept]
        yield pa.RecordBatch.from_pydict({
            "owner": pa.array(entries["name"][at]), "size": pa.array(entries["size"][at]),
            "keys": pa.array([key[a:a + n].tobytes() for a, n in zip(starts, counts)], pa.binary()),
            "spread": pa.array([spread[a:a + n].tobytes() for a, n in zip(starts, counts)], pa.binary())})

    asked = texts.mapInArrow(shingles, blocks.schema_of(sent))
    replies = blocks.per_bucket(asked, sent, spread, blocks.schema_of(answered))
    found = blocks.per_bucket(replies, answered, promising, "owner long, size int, keys binary, spread binary")
    return found.dropDuplicates(["owner"])


def _ordered(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """A set's shared shingles from the rarest on, and how many sets have each."""
    keys, spread = np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["spread"], np.int32)
    order = np.lexsort((keys, spread))
    return keys[order], spread[order]


def _prefix(size: int, shared: int, matches: int) -> int:
    """Length of the prefix for ``matches``, without the shingles that only this set has."""
    return min(shared, max(0, size - int(_least_shared(size)) + matches - (size - shared)))


def _choose_matches(size: int, spread: np.ndarray) -> int:
    """The number of matches with the least expected work: entries to look up, then sets to compare."""
    costs = []
    for matches in MATCHES:
        if matches > _least_shared(size):
            break
        looked_up = int(spread[:_prefix(size, len(spread), matches)].sum())
        costs.append((looked_up + looked_up / matches * size / 16, matches))
    return min(costs)[1]


def prefix_members(sets: DataFrame) -> DataFrame:
    """``group, node``: each set under the shingles of its shortest prefix."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for row in batch.to_pylist():
                keys, _ = _ordered(row)
                groups.append(keys[:_prefix(row["size"], len(keys), 1)])
                nodes.append(np.full(len(groups[-1]), row["owner"]))
            yield pa.RecordBatch.from_pydict({"group": np.concatenate(groups).view(np.int64), "node": np.concatenate(nodes)})

    return sets.mapInArrow(rows, "group long, node long")


def linked(rows: list[dict]) -> list[tuple[int, int]]:
    """``(root, owner)`` of sets searched together; similar sets get the same root.

    From each set reached, only sets not reached yet are looked at.
    """
    ordered = [_ordered(row) for row in rows]
    sizes = np.array([row["size"] for row in rows])
    matches = np.array([_choose_matches(row["size"], spread) for row, (_, spread) in zip(rows, ordered)])
    fronts = np.array([_prefix(row["size"], len(keys), m) for row, (keys, _), m in zip(rows, ordered, matches)])
    lengths = np.array([len(keys) for keys, _ in ordered])
    names, tokens = np.unique(np.concatenate([keys for keys, _ in ordered]), return_inverse=True)
    starts = np.cumsum(lengths) - lengths
    mark = np.zeros(len(names), bool)
    waiting = np.arange(len(rows))
    out = []

    def shared(chosen: np.ndarray, counts: np.ndarray) -> np.ndarray:
        hits = np.zeros(int(counts.sum()) + 1, np.int64)
        np.cumsum(mark[tokens[blocks.ranges(starts[chosen], counts)]], out=hits[1:])
        ends = np.cumsum(counts)
        return hits[ends] - hits[ends - counts]

    while len(waiting):
        root, waiting = waiting[0], waiting[1:]
        reached = [root]
        out.append((rows[root]["owner"], rows[root]["owner"]))
        while reached and len(waiting):
            at = reached.pop()
            front = tokens[starts[at]:starts[at] + fronts[at]]
            mark[front] = True
            near = waiting[shared(waiting, fronts[waiting]) >= np.minimum(matches[at], matches[waiting])]
            mark[front] = False
            if len(near):
                whole = tokens[starts[at]:starts[at] + lengths[at]]
                mark[whole] = True
                both = shared(near, lengths[near])
                mark[whole] = False
                near = near[100 * both >= SIMILAR * (sizes[near] + sizes[at] - both)]
                reached.extend(near.tolist())
                out.extend((rows[root]["owner"], rows[n]["owner"]) for n in near)
                waiting = waiting[~np.isin(waiting, near)]
    return out


def similar_sets(sets: DataFrame) -> DataFrame:
    """``node, component`` of sets linked by similarity, directly or through others.

    Sets that share a prefix shingle, directly or through others, are searched
    together. A gathering of more than :data:`SEARCH_SETS` is split into parts,
    and every pair of parts is searched, so no task holds more than that.
    """
    gathered = components(materialize(prefix_members(sets), "prefixes"))
    counted = gathered.groupBy("component").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    parts = F.when(F.col("members") <= SEARCH_SETS, 1).otherwise(F.ceil(F.col("members") * 2 / F.lit(SEARCH_SETS)))
    places = (
        gathered.withColumnRenamed("node", "owner").join(counted, "component").withColumn("parts", parts.cast("long"))
        .withColumn("own", F.pmod(F.xxhash64("owner"), F.col("parts")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("owner", "component", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    )
    # The sets are by far the larger side, so they are shuffled to the places once, whatever the size.
    split = sets.join(places.hint("merge"), "owner")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = None, []

        def links() -> pa.RecordBatch:
            found = linked(rows) if rows else []
            return pa.RecordBatch.from_pydict({"group": pa.array([f[0] for f in found], pa.int64()),
                                               "node": pa.array([f[1] for f in found], pa.int64())})

        for batch in batches:
            for row in batch.to_pylist():
                place = row["component"], row["a"], row["b"]
                if place != held:
                    yield links()
                    held, rows = place, []
                rows.append(row)
        yield links()

    found = (split.repartition("component", "a", "b").sortWithinPartitions("component", "a", "b")
             .mapInArrow(search, "group long, node long"))
    return components(materialize(found, "links"))


def similar_groups(docs: DataFrame, *carried: str) -> DataFrame:
    """``doc_id, n_shingles, component`` and the string columns ``carried`` of every row.

    Rows whose texts are similar, directly or through others, have the same
    ``component``; it is null where a text has no words.
    """
    names = materialize(set_names(docs, *carried), "set-names")
    linked_names = similar_sets(materialize(promising_sets(docs), "sets"))
    return names.join(linked_names.withColumnRenamed("node", "name"), "name", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "name").alias("component"), *carried)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    A document's component is the smallest ``doc_id`` reachable over links
    between similar texts, itself included. Null, empty and blank texts have
    no shingles and stand alone, as does a null ``doc_id``'s row when nothing
    else is linked to it. Rows that repeat a ``doc_id`` are documents of their
    own with that name.
    """
    placed = similar_groups(docs)
    first = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(first, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components over the whole documents table."""
    return near_duplicates(read_documents(spark, data_dir))
