"""Spelling variants: words of a corpus grouped around their most frequent spelling.

Words stand in a trie by letter counts: each level counts one letter, or a group of
rare ones. An inserted letter is a surplus of one on one level, a deleted letter a
deficit of one, a replaced letter one of each, so a depth-first search may spend one
surplus and one deficit on its way down. The words at the leaves are then compared
letter by letter.

The upper part of the trie counts a few large letter groups. It cuts the trie
into subtrees, one for each task, and tells each word which neighbouring subtrees
it has to visit. Of two such subtrees only one is visited, so no pair is found twice.
The number of large groups follows the number of words.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.llm.common import stage

MIN_LETTERS = 5
MIN_COUNT = 3
RATIO = 2  # a form occurs at least this many times as often
DAMAGE = 97  # one run in so many loses a letter
SUBTREE_WORDS = 500  # aimed at, on average
COUNTED_WORDS = 100_000  # distinct words that a task counts before it passes them on
COMPARED_PAIRS = 1 << 16  # a subtree this small is compared as a whole

# Latin-1 text with A-Z in lower case and everything but letters as blanks; × and ÷ count as letters.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))
FREQUENT = b"etaoinsrhldcumfpgwybvkxjqz"  # levels of the trie; one more counts all other letters
LEVEL = np.full(256, len(FREQUENT))
LEVEL[list(FREQUENT)] = np.arange(len(FREQUENT))
WEIGHTS = np.random.default_rng(13).integers(1, 2**62, 32) * 2 + 1  # a subtree's number is a weighted sum of its counts


def add_words(found: Counter, doc_id: int | None, text: str | None) -> None:
    """Count the words of a text, in Latin-1, some of them short of a letter.

    ``crc32("<doc_id>:<word>")`` decides by its remainders whether a letter is missing and which.
    """
    runs = (text or "").encode("latin-1", "replace").translate(LETTERS).split()
    found.update(runs)
    start = zlib.crc32(f"{doc_id}:".encode())
    for run in [run for run in set(runs) if zlib.crc32(run, start) % DAMAGE == 0 or not run.isascii()]:
        h = zlib.crc32(run.decode("latin-1").encode(), start)
        if h % DAMAGE == 0:
            cut, n = h % len(run), runs.count(run)
            found[run] -= n
            found[run[:cut] + run[cut + 1 :]] += n


def count_words(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``code`` (the word in Latin-1) and ``n`` for all words of at least five letters and ``min_count`` occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def passed_on() -> pa.RecordBatch:
            kept = [(word, n) for word, n in found.items() if n and len(word) >= MIN_LETTERS]
            codes, counts = zip(*kept) if kept else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(codes, pa.binary()), pa.array(counts, pa.int64())], ["code", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                add_words(found, doc_id.as_py(), text.as_py())
                if len(found) > COUNTED_WORDS:
                    yield passed_on()
                    found.clear()
        yield passed_on()

    counts = docs.select("doc_id", "text").mapInArrow(count, "code binary, n long")
    return counts.groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letters(codes: list[bytes]) -> np.ndarray:
    """One row of letter codes for each of the words, which have the same length."""
    return np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1)


def counts_by(level: np.ndarray, words: np.ndarray, levels: int) -> np.ndarray:
    """How many letters of each word fall on each of the levels."""
    rows = np.arange(len(words))[:, None] * levels
    return np.bincount((rows + level[words]).ravel(), minlength=len(words) * levels).reshape(len(words), levels)


def subtree_visits(words: DataFrame, groups: int) -> DataFrame:
    """``length, subtree, visits, code, n``: each word in its own subtree and as a visitor in its neighbours."""
    group, weights = LEVEL % groups, WEIGHTS[:groups]
    longer = weights  # by one letter
    same = [a - b for i, a in enumerate(weights) for b in weights[i + 1 :]]  # one way only
    steps = np.concatenate([[0], longer, same]).astype(np.int64)
    grows = np.concatenate([[0], np.ones(groups), np.zeros(len(same))]).astype(np.int64)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(0).to_pylist()
            lengths = np.fromiter(map(len, codes), np.int64, len(codes))
            own = np.zeros(len(codes), np.int64)
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                own[at] = counts_by(group, letters([codes[i] for i in at]), groups) @ weights
            for step, grown in zip(steps, grows):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lengths + grown), pa.array(own + step), pa.array(np.full(len(codes), step != 0)), *batch.columns],
                    ["length", "subtree", "visits", "code", "n"],
                )

    return words.select("code", "n").mapInArrow(visit, "length long, subtree long, visits boolean, code binary, n long")


def one_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each word of ``a`` by each of ``b``, whether one replaced letter, or one more letter in ``b``, parts them."""
    shape, number = (len(a), len(b)), np.min_scalar_type(2 * a.shape[1])
    if a.shape[1] == b.shape[1]:
        differ = np.zeros(shape, number)
        for x, y in zip(a.T, b.T):
            differ += x[:, None] != y
        return differ == 1
    # Letters that agree from the front and from the back together cover the shorter word.
    covered = np.zeros(shape, number)
    for shorter, longer in ((a.T, b.T), (a.T[::-1], b.T[::-1])):
        agree = np.ones(shape, bool)
        for x, y in zip(shorter, longer):
            agree &= x[:, None] == y
            covered += agree
    return covered >= a.shape[1]


def search(words: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(i, j)`` of all ``asked[i]`` and ``words[j]`` that are one letter apart.

    ``asked`` has words of the same length as ``words`` or one letter shorter.
    """
    levels = len(FREQUENT) + 1
    counts = counts_by(LEVEL, words, levels)
    order = np.lexsort(counts.T[::-1])  # a node of the trie is a range of the sorted words
    words, counts, wanted = words[order], counts[order], counts_by(LEVEL, asked, levels)
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def compare(low: int, high: int, rows: np.ndarray) -> None:
        for part in np.array_split(rows, -(-len(rows) * (high - low) // (16 * COMPARED_PAIRS))):
            i, j = np.nonzero(one_apart(asked[part], words[low:high]))
            found.append((part[i], order[low + j]))

    def descend(level: int, low: int, high: int, rows: np.ndarray, surplus: np.ndarray, deficit: np.ndarray) -> None:
        if level == levels or len(rows) * (high - low) <= COMPARED_PAIRS:
            compare(low, high, rows)
            return
        values, starts = np.unique(counts[low:high, level], return_index=True)
        for value, start, end in zip(values, starts, [*starts[1:], high - low]):
            more = value - wanted[rows, level]
            left, owed = surplus - np.maximum(more, 0), deficit - np.maximum(-more, 0)
            may = (left >= 0) & (owed >= 0)
            if may.any():
                descend(level + 1, low + start, low + end, rows[may], left[may], owed[may])

    if len(words) and len(asked):
        budget = np.ones(len(asked), np.int64)
        descend(0, 0, len(words), np.arange(len(asked)), budget, budget)
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*found))


def near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """``code, n_near, form_n, form`` of the words in one subtree and its visitors: near words and the most frequent."""
    codes, length = rows["code"].to_numpy(), rows["length"].iat[0]
    visits, sizes = rows["visits"].to_numpy(), rows["code"].str.len().to_numpy()
    own = np.flatnonzero(~visits)
    pairs = []
    for asked in (own, np.flatnonzero(visits & (sizes == length)), np.flatnonzero(sizes < length)):
        if len(own) and len(asked):
            i, j = search(letters(codes[own]), letters(codes[asked]))
            once = asked[i] < own[j] if asked is own else slice(None)
            pairs.append((asked[i][once], own[j][once]))
    if not pairs:
        return pd.DataFrame({"code": [], "n_near": [], "form_n": [], "form": []})
    a, b = (np.concatenate(side) for side in zip(*pairs))
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    near = pd.DataFrame({"a": a, "form_n": rows["n"].to_numpy()[b], "form": codes[b]})
    near = near.sort_values(["a", "form_n", "form"], ascending=[True, False, True])
    best = near.drop_duplicates("a").set_index("a")
    best["n_near"] = near.groupby("a").size()
    return best.assign(code=codes[best.index])[["code", "n_near", "form_n", "form"]]


def follow_forms(forms: DataFrame) -> DataFrame:
    """``code, root`` for ``code, form`` rows: the last word that forms lead to, in steps that double."""
    known = stage(forms.select("code", F.col("form").alias("root")), "forms")
    while True:
        further = known.select(F.col("code").alias("root"), F.col("root").alias("_next"))
        moved = stage(known.join(further, "root", "left").select("code", F.coalesce("_next", "root").alias("root"),
                                                                  F.col("_next").isNotNull().alias("_moved")), "forms")
        if moved.where("_moved").isEmpty():
            return moved.select("code", "root")
        known = moved.select("code", "root")


def group_spellings(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of at least five letters that occurs ``min_count`` times.

    Two words are near when one letter was inserted, deleted or replaced. A word's
    ``form`` is its most frequent near word (of ties the first in code-point
    order) if that occurs at least twice as often; ``root`` is where forms lead.
    Texts are read whole, however long; null, empty and wordless ones add nothing.
    Repeated rows count as often as they occur. No words give no rows.
    """
    words = stage(count_words(docs, min_count), "words")
    groups = min(8, max(2, math.ceil(math.log(max(1, words.count() / SUBTREE_WORDS), 4))))
    near = subtree_visits(words, groups).groupBy("length", "subtree").applyInPandas(
        near_words, "code binary, n_near long, form_n long, form binary"
    )
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    near = near.groupBy("code").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    fits = -F.col("best.less") >= RATIO * F.col("n")
    found = stage(
        words.join(near, "code", "left").select(
            "code", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(fits, F.col("best.form")).alias("form"), F.when(fits, -F.col("best.less")).alias("form_n"),
        ),
        "near-words",
    )
    roots = follow_forms(found.where("form IS NOT NULL"))
    text = lambda code: F.decode(code, "ISO-8859-1")
    return found.join(roots, "code", "left").select(
        text(F.col("code")).alias("word"), text(F.col("form")).alias("form"),
        text(F.coalesce("root", "code")).alias("root"), "n", "n_near", "form_n",
    )
