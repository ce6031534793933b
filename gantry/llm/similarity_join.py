"""Exact Jaccard join of documents on their word n-grams, with relations between sets.

Documents with the same n-grams form one set, and each set is joined once.

1. A set can only have a partner if few of its n-grams are its own. A fixed share
   of all possible n-grams is counted over the whole corpus, and sets with more
   n-grams of their own than the threshold allows drop out. Most do.
2. The others list their n-grams, rarest first. Two similar sets share one among
   the first few, so sets that share none of these can't be linked, even by
   way of others, unless they fall into the same candidate group.
3. A group is joined over its index lists. Lists are ordered by set size, and
   positions whose sets are too small or too large are skipped. The overlaps
   of a set are derived from those of the similar set before it: only the lists
   of n-grams in which both differ are read. Large groups are cut into classes of set
   size and these into blocks; only blocks of the same or the next class meet, each
   pair in a task of its own.

Only a spanning forest of the links leaves a task, never all pairs of a group.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType
from pyspark.sql.window import Window

from gantry.llm.common import map_column, numbered, stage
from gantry.llm.components import connected_components

WORDS = 5
PERCENT = 80
COUNTED_SHARE = 0.3  # of all possible n-grams, for the first step; any value gives the same links
BLOCK = 2048  # sets
SKIPPED = 64  # positions of an index list that are read or skipped together


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct n-grams of lower-case words.

    A text with fewer words is one n-gram of its own; without words there is none.
    """
    parts = (text or "").encode().lower().split()  # bytes know ASCII case and white space only
    if not parts:
        return np.empty(0, np.int64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    span = min(words, len(parts))
    grams = np.full(len(parts) - span + 1, span, np.uint64)
    for i in range(span):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + codes[i : len(codes) - span + 1 + i]
        grams ^= grams >> np.uint64(29)
    return np.unique((grams * np.uint64(0xBF58476D1CE4E5B9)).view(np.int64))


def set_id(grams: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def describe_sets(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` plus ``n_shingles`` and ``set_id`` (equal for equal sets) for every document."""

    def worker():
        def describe(texts):
            return [(len(grams), set_id(grams)) for grams in map(shingles, texts)]

        return describe

    return map_column(docs, "text", {"n_shingles": LongType(), "set_id": LongType()}, worker, keep)


def own_shingles(docs: DataFrame) -> DataFrame:
    """``set_id, own``: how many of the counted n-grams no other set has."""
    limit = int((2 * COUNTED_SHARE - 1) * 2**63)

    def worker():
        def counted(texts):
            every = map(shingles, texts)
            return [(set_id(grams), grams[: np.searchsorted(grams, limit)].tolist()) for grams in every]

        return counted

    fields = {"set_id": LongType(), "grams": ArrayType(LongType())}
    grams = map_column(docs, "text", fields, worker, []).select("set_id", F.explode("grams").alias("gram"))
    holders = grams.groupBy("gram").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other"))
    return holders.where("set_id = other").groupBy("set_id").agg(F.count(F.lit(1)).alias("own"))


def spare(size, percent: int = PERCENT):
    """How many n-grams of a set of ``size`` may be missing from a similar set."""
    return F.floor(size * (100 - percent) / 100)


def linkable_sets(docs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``set_id, size, grams`` of the sets that may have a partner, without n-grams of their own, rarest first."""
    one_each = sets.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("row").alias("row"), F.first("n_shingles").alias("size")
    )
    chosen = one_each.join(own_shingles(docs), "set_id", "left").where(
        F.coalesce("own", F.lit(0)) <= spare(F.col("size"), percent)
    )
    texts = docs.join(chosen.select("row", "set_id", "size"), "row")

    def worker():
        return lambda values: [(shingles(text).tolist(),) for text in values]

    listed = map_column(texts, "text", {"grams": ArrayType(LongType())}, worker, ["set_id", "size"])
    listed = stage(listed.dropDuplicates(["set_id"]), "sets")
    grams = listed.select("set_id", "size", F.explode("grams").alias("gram"))
    common = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    ordered = F.array_sort(F.collect_list(F.struct("holders", "gram")))
    return grams.join(common, "gram").groupBy("set_id", "size").agg(ordered["gram"].alias("grams"))


def candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """``node, component``: sets that may be linked, directly or through others, share a component."""
    own = F.col("size") - F.size("grams")
    first = F.greatest(spare(F.col("size"), percent) + 1 - own, F.lit(0)).cast("int")
    shared = sets.select("set_id", F.explode(F.slice("grams", F.lit(1), first)).alias("gram"))
    centre = shared.groupBy("gram").agg(F.min("set_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return connected_components(shared.join(centre, "gram").select(F.col("set_id").alias("a"), "b"))


def similar_pairs(sizes: np.ndarray, grams: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set its similar sets of the same size or larger, by position; ``sizes`` must not decrease."""
    n = len(grams)
    lengths = [len(g) for g in grams]
    names, index = np.unique(np.concatenate(grams), return_inverse=True)
    # One index list after another, each in order of position; a search finds where to enter and leave it.
    entries = np.sort(index * n + np.repeat(np.arange(n), lengths))
    owners = entries % n
    members = np.split(index, np.cumsum(lengths)[:-1])
    last = np.searchsorted(sizes, sizes * 100 // percent, side="right")

    def add(counts: np.ndarray, which: np.ndarray, sign: int, low: int, high: int) -> None:
        if len(which):
            begin, end = np.searchsorted(entries, which * n + low), np.searchsorted(entries, which * n + high)
            read = np.concatenate([owners[a:b] for a, b in zip(begin, end)])
            counts += sign * np.bincount(read, minlength=n)

    counts, before, low, high = np.zeros(n, np.int64), np.empty(0, np.int64), 0, 0
    # Sets that begin alike follow each other, so that few lists change between them.
    begin = np.array([m.min() for m in members])
    for i in np.lexsort((sizes, begin)):
        here = members[i]
        new, gone = np.setdiff1d(here, before), np.setdiff1d(before, here)
        if low <= i and last[i] <= high and len(new) + len(gone) < len(here):
            add(counts, new, 1, low, high)
            add(counts, gone, -1, low, high)
        else:  # some positions more than needed, so that the sets that follow can use the counts
            low, high = i, min(n, last[i] + SKIPPED)
            counts[:] = 0
            add(counts, here, 1, low, high)
        before = here
        both, larger = counts[i + 1 : last[i]], sizes[i + 1 : last[i]]
        yield i, i + 1 + np.flatnonzero(100 * both >= percent * (sizes[i] + larger - both))


def link_block(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """A spanning forest ``a, b`` of the links among the sets of one block."""
    rows = rows.drop_duplicates("set_id").sort_values(["size", "set_id"])
    ids, root = rows["set_id"].to_numpy(), list(range(len(rows)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for i, partners in similar_pairs(rows["size"].to_numpy(), list(rows["grams"]), percent):
        for j in partners:
            a, b = find(i), find(j)
            if a != b:
                root[a] = b
                links.append((ids[i], ids[j]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def block_meetings(groups: DataFrame, percent: int, block: int) -> DataFrame:
    """``set_id, part, split, meeting``: the tasks in which each of ``set_id, size, component`` meets others.

    Small groups share tasks, by a hash. The sets of a large one are cut into classes by
    size, so wide that similar sets lie in the same or neighbouring ones, and
    each class into blocks.
    """
    size_class = F.floor(F.log("size") / (1.001 * math.log(100 / percent))).cast("int")
    classed = groups.withColumn("class", size_class)
    classes = classed.groupBy("component", "class").agg(F.count(F.lit(1)).alias("_sets"))
    shares = -(-groups.count() // block) or 1
    every, along = Window.partitionBy("component"), Window.partitionBy("component").orderBy("class")
    blocks = F.ceil(F.col("_sets") / block).cast("int")

    def beside(step: int):  # blocks of the class one below or above
        there = F.lag(F.struct("class", "blocks"), step).over(along)
        return F.when(there["class"] == F.col("class") - step, there["blocks"]).otherwise(0)

    classes = classes.withColumn("blocks", blocks).select(
        "component", "class", "blocks", (F.sum("_sets").over(every) > block).alias("split"),
        beside(1).alias("below"), beside(-1).alias("above"),
    )
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")

    def numbers(count):
        return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))

    def meeting(low_class, low, high):
        return F.concat_ws("-", low_class.cast("string"), low.cast("string"), high)

    inside = F.transform(numbers(F.col("blocks")), lambda o: meeting(F.col("class"), F.least(own, o), F.greatest(own, o).cast("string")))
    below = F.transform(numbers(F.col("below")), lambda o: meeting(F.col("class") - 1, o, F.concat(F.lit("next"), own)))
    above = F.transform(numbers(F.col("above")), lambda o: meeting(F.col("class"), own, F.concat(F.lit("next"), o)))
    meetings = F.when(F.col("split"), F.concat(inside, below, above)).otherwise(F.array(F.lit("")))
    part = F.when(F.col("split"), F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(shares)))
    return classed.join(classes, ["component", "class"]).select(
        "set_id", part.alias("part"), "split", F.explode(meetings).alias("meeting")
    )


def link_sets(sets: DataFrame, percent: int, block: int = BLOCK) -> DataFrame:
    """Links ``a, b`` between sets that connect all sets that similar pairs connect."""
    found = candidate_groups(sets, percent).withColumnRenamed("node", "set_id")
    groups = stage(found.join(sets.select("set_id", "size"), "set_id"), "groups")
    return (
        block_meetings(groups, percent, block)
        .join(sets, "set_id")
        .groupBy("part", "split", "meeting")
        .applyInPandas(lambda rows: link_block(rows, percent), "a long, b long")
    )


def linked_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``row, doc_id, n_shingles, component`` for every document.

    ``docs`` has ``row`` (different unless id and text are equal), ``doc_id`` and ``text``. Two documents are
    linked when ``100 * common n-grams >= percent * all n-grams`` of both;
    ``component`` is the same for all that links reach, whatever their ids. Null, empty and
    wordless texts have no n-grams and are linked with nothing, though they share a component.
    """
    docs = docs.select("row", "doc_id", "text")
    sets = stage(describe_sets(docs, ["row", "doc_id"]), "set-ids")
    linkable = stage(linkable_sets(docs, sets, percent), "linkable")
    links = connected_components(link_sets(linkable, percent))
    links = links.select(F.col("node").alias("set_id"), "component")
    group = F.coalesce("component", "set_id")
    return sets.join(links, "set_id", "left").select("row", "doc_id", "n_shingles", group.alias("component"))


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``row, doc_id, n_shingles, component_id`` for every document, linked as in ``linked_documents``.

    ``component_id`` is the smallest id that links reach.
    """
    joined = linked_documents(docs, percent)
    smallest = joined.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    reached = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return joined.join(smallest, "component", "left").select(
        "row", "doc_id", "n_shingles", reached.alias("component_id")
    )


def mark_near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document."""
    return near_duplicates(docs.withColumn("row", F.xxhash64("doc_id", "text"))).drop("row")


def drop_near_duplicates(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Ids may be repeated or null; a document with an id stays before one without.
    All columns stay as they came; ``row`` as in ``common.numbered``.
    """
    tagged = numbered(docs, row)
    found = linked_documents(tagged.select("row", "doc.doc_id", "doc.text")).where("n_shingles > 0")
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    first = found.groupBy("component").agg(smallest.alias("first"))
    dropped = found.join(first, "component").where("row <> first").select("row")
    return tagged.join(dropped, "row", "left_anti").select("doc.*")
