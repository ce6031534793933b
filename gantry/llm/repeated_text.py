"""Removal of long byte strings that occur earlier in the corpus, by prefix-free parsing.

A rolling hash picks triggers in each text: of all short strings inside a window of
``length`` bytes, the one with the smallest hash. Windows with the same trigger form
a phrase, so equal passages are parsed into equal phrases wherever they stand. The
different phrases are the dictionary, their order in the texts is the parse. Every
window lies in one phrase, so two sorts say which windows stood earlier:

* The parse is sorted by trigger and phrase, equal ones in corpus order. The first
  of equal phrases enters the dictionary; all windows of the others are repeats.
* Equal windows have equal triggers, so an entry whose trigger no other has is new.
  The suffixes of entries that share a trigger, as at the ends of a copied passage,
  are sorted by their bytes. Neighbours that agree in ``length`` bytes hold the same
  window, and all but the first in the corpus are repeats.

Both sorts are spread by trigger, and tasks first settle what repeats within a batch,
so that even a passage found in a third of all documents sends few rows to one task.
A trigger with more than ``TOGETHER`` entries, as at the end of such a passage, has its
windows sorted by two hashes instead, which spreads them over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from gantry.llm.common import stage

LENGTH = 100  # bytes
TRIGGER = 24  # bytes
SEGMENT = 1 << 19  # windows of a text that are parsed at once
TOGETHER = 2048  # dictionary entries whose suffixes one task sorts at once

BYTE_CODES, OTHER_CODES = np.random.default_rng(20_240_304).integers(0, 2**64, (2, 256), np.uint64)
FACTOR = 0x5851F42D4C957F2D
POWERS = np.multiply.accumulate(np.full(SEGMENT + LENGTH + 1, FACTOR, np.uint64))
INVERSES = np.multiply.accumulate(np.full(SEGMENT + LENGTH + 1, pow(FACTOR, -1, 2**64), np.uint64))
ROW = pa.schema([("trigger", pa.int64()), ("phrase", pa.int64()), ("doc", pa.int64()), ("variant", pa.int64()),
                 ("start", pa.int64()), ("windows", pa.int64())])
SPAN = pa.schema([*(ROW.field(name) for name in ("doc", "variant", "start", "windows", "trigger")), ("state", pa.int8())])
REPEATED, SHARED, CROWDED = 0, 1, 2  # a span repeats, has a trigger that other entries share, or that very many do


def mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


class RollingHash:
    """Hashes of any substrings of a text of at most ``SEGMENT + LENGTH`` bytes."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = BYTE_CODES):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * POWERS[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * INVERSES[start])


def phrases(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """``trigger, phrase`` hashes, ``start`` and number of ``windows`` of each phrase of one segment."""
    rolling = RollingHash(data)
    at = np.arange(len(data) - TRIGGER + 1)
    codes = rolling.of(at, at + TRIGGER)
    # Hash first, position last: the leftmost of equal triggers wins.
    low = np.uint64((1 << 20) - 1)
    least = (codes & ~low) | at.astype(np.uint64)
    width, span = LENGTH - TRIGGER + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    chosen = (least & low).astype(np.int64)
    start = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    end = np.append(start[1:], len(chosen))
    return codes[chosen[start]], rolling.of(start, end + LENGTH - 1) + (end - start).astype(np.uint64), start, end - start


def segments(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a text that hold each of its windows once, with their offset."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    for begin in range(0, len(data) - LENGTH + 1, SEGMENT):
        yield begin, data[begin : begin + SEGMENT + LENGTH - 1]


def repeats(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows ``trigger, phrase, doc, variant, start``, and which of them equal the row before."""
    order = np.lexsort(columns[4::-1])
    trigger, phrase = columns[0][order], columns[1][order]
    return order, np.concatenate([[False], (trigger[1:] == trigger[:-1]) & (phrase[1:] == phrase[:-1])])


def combined(parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Rows to sort, of one batch of texts.

    What repeats within the batch is settled here: it goes on as a span of known
    repeats, with ``windows`` below 0, and neighbouring spans are merged.
    """
    if not parts:
        return
    columns = [np.concatenate(c) for c in zip(*parts)]
    order, again = repeats(columns)
    new = np.sort(order[~again])
    yield pa.RecordBatch.from_arrays([pa.array(c[new]) for c in columns], schema=ROW)
    known = np.sort(order[again])  # texts were parsed from begin to end
    if len(known):
        doc, variant, start, windows = (c[known] for c in columns[2:])
        follows = (doc[1:] == doc[:-1]) & (variant[1:] == variant[:-1]) & (start[1:] == start[:-1] + windows[:-1])
        first = np.flatnonzero(np.concatenate([[True], ~follows]))
        total = np.add.reduceat(windows, first)
        spread = mixed(doc[first].view(np.uint64) + start[first].view(np.uint64)).view(np.int64)
        made = [spread, np.arange(len(first)), doc[first], variant[first], start[first], -total]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in made], schema=ROW)


def parse_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases of all texts (columns ``doc, variant, text``)."""
    for whole in batches:
        for begin in range(0, whole.num_rows, 4096):
            parts = []
            for doc, variant, text in zip(*(c.to_pylist() for c in whole.slice(begin, 4096).columns)):
                for offset, data in segments(text):
                    trigger, phrase, start, windows = phrases(data)
                    same = np.full((2, len(start)), [[doc], [variant]], np.int64)
                    parts.append((trigger.view(np.int64), phrase.view(np.int64), *same, start + offset, windows))
            yield from combined(parts)


def single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the listed spans as a phrase of its own (columns ``doc, variant, text, spans``)."""
    for whole in batches:
        for begin in range(0, whole.num_rows, 1024):
            parts = []
            for doc, variant, text, spans in zip(*(c.to_pylist() for c in whole.slice(begin, 1024).columns)):
                wanted = sorted((s["start"], s["windows"]) for s in spans)
                for offset, data in segments(text):
                    inside = [(s - offset, n) for s, n in wanted if offset <= s < offset + SEGMENT]
                    if inside:
                        at = np.concatenate([np.arange(s, s + n) for s, n in inside])
                        hashes = (RollingHash(data, c).of(at, at + LENGTH) for c in (BYTE_CODES, OTHER_CODES))
                        same = np.full((2, len(at)), [[doc], [variant]], np.int64)
                        parts.append((*(h.view(np.int64) for h in hashes), *same, at + offset, np.ones_like(at)))
            yield from combined(parts)


def settle(batches: Iterator[pa.RecordBatch], together: int) -> Iterator[pa.RecordBatch]:
    """Spans that repeat, and dictionary entries that share their trigger.

    Rows come sorted. Entries of the last trigger, at most ``together``, are carried
    from batch to batch, as it is open how many will share it.
    """

    def spans(rows: list[np.ndarray], state: int) -> pa.RecordBatch:
        columns = [*rows[2:], rows[0], np.full(len(rows[0]), state, np.int8)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=SPAN)

    last, crowded = None, None  # hashes of the row before; the trigger found to be crowded
    waiting = [np.zeros(0, np.int64)] * len(ROW)
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        known = columns[5] < 0
        if known.any():
            yield spans([*(c[known] for c in columns[:5]), -columns[5][known]], REPEATED)
            columns = [c[~known] for c in columns]
        if not len(columns[0]):
            continue
        trigger, phrase = columns[:2]
        again = np.zeros(len(trigger), np.bool_)
        again[1:] = (trigger[1:] == trigger[:-1]) & (phrase[1:] == phrase[:-1])
        again[0] = last == (trigger[0], phrase[0])
        last = (trigger[-1], phrase[-1])
        yield spans([c[again] for c in columns], REPEATED)

        entries = [np.concatenate([w, c[~again]]) for w, c in zip(waiting, columns)]
        _, group, sizes = np.unique(entries[0], return_inverse=True, return_counts=True)
        company = sizes[group]
        many = (company > together) | (entries[0] == crowded)
        yield spans([c[many] for c in entries], CROWDED)
        if many.any():
            crowded = entries[0][many][-1]
        still_open = ~many & (entries[0] == last[0])
        yield spans([c[~many & ~still_open & (company > 1)] for c in entries], SHARED)
        waiting = [c[still_open] for c in entries]
    if len(waiting[0]) > 1:
        yield spans(waiting, SHARED)


def entry_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed dictionary entries (columns ``doc, variant, text, spans``)."""
    names = ["trigger", "doc", "variant", "start", "entry"]
    for whole in batches:
        for begin in range(0, whole.num_rows, 1024):
            made = []
            for doc, variant, text, spans in zip(*(c.to_pylist() for c in whole.slice(begin, 1024).columns)):
                data = text.encode()
                for s in spans:
                    at = s["start"]
                    made.append((s["trigger"], doc, variant, at, data[at : at + s["windows"] + LENGTH - 1]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)], names=names)


def earlier_suffixes(entries: list[tuple]) -> Iterator[tuple[int, int, int]]:
    """``doc, variant, start`` of each window that an earlier place in the corpus holds too.

    ``entries`` are ``trigger, doc, variant, start, bytes``, all with the same trigger.
    """
    suffixes = sorted(
        (entry[k : k + LENGTH], doc, variant, start + k)
        for _, doc, variant, start, entry in entries
        for k in range(len(entry) - LENGTH + 1)
    )
    for before, suffix in zip(suffixes, suffixes[1:]):
        if before[0] == suffix[0]:
            yield suffix[1:]


def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans among dictionary entries, which come sorted by trigger."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    found = []

    def spans() -> pa.RecordBatch:
        doc, variant, start = np.array(sorted(found), np.int64).reshape(-1, 3).T
        follows = (doc[1:] == doc[:-1]) & (variant[1:] == variant[:-1]) & (start[1:] == start[:-1] + 1)
        first = np.flatnonzero(np.concatenate([[True], ~follows]))
        windows = np.diff(np.append(first, len(start)))
        columns = [doc[first], variant[first], start[first], windows]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=SPAN.names[:4])

    for _, entries in groupby(rows, key=lambda row: row[0]):
        found += earlier_suffixes(list(entries))
        if len(found) > 100_000:
            yield spans()
            found.clear()
    if found:
        yield spans()


def sorted_spans(rows: DataFrame, name: str, together: int) -> DataFrame:
    """Sort phrases by trigger, content and place in the corpus, and settle them."""
    order = ["trigger", "phrase", "doc", "variant", "start"]
    placed = rows.repartition("trigger").sortWithinPartitions(*order)
    kinds = "doc long, variant long, start long, windows long, trigger long, state byte"
    return stage(placed.mapInArrow(partial(settle, together=together), kinds), name)


def by_document(spans: DataFrame, *more: str) -> DataFrame:
    return spans.groupBy("doc", "variant").agg(F.collect_list(F.struct("start", "windows", *more)).alias("spans"))


def cut(text: str | None, spans: list[dict]) -> tuple[int, int, int, str, str]:
    """Bytes, bytes removed, removed runs, digest of the rest, and the rest as text."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    change = np.zeros(len(data) + 1, np.int64)
    for span in spans:
        change[span["start"]] += 1
        change[span["start"] + span["windows"] + LENGTH - 1] -= 1
    gone = np.cumsum(change[:-1]) > 0
    rest = data[~gone].tobytes()
    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return len(data), int(gone.sum()), runs, hashlib.sha256(rest).hexdigest(), rest.decode(errors="ignore")


def find_repeats(docs: DataFrame, together: int = TOGETHER) -> DataFrame:
    """``doc, variant, spans``: the repeated windows of each document that has any.

    ``docs`` has ``doc`` (the order of the corpus), ``variant`` (tells texts with
    the same ``doc`` apart) and ``text``. Suffixes of up
    to ``together`` phrases with the same trigger are sorted in one task; the windows
    of more are spread.
    """
    texts = docs.select("doc", "variant", "text")
    place = ["doc", "variant", "start", "windows"]
    kinds = "trigger long, phrase long, doc long, variant long, start long, windows long"
    parsed = sorted_spans(texts.mapInArrow(parse_texts, kinds), "phrases", together)
    repeated = parsed.where(F.col("state") == REPEATED).select(place)

    shared = by_document(parsed.where(F.col("state") == SHARED), "trigger")
    entries = texts.join(shared, ["doc", "variant"]).mapInArrow(
        entry_bytes, "trigger long, doc long, variant long, start long, entry binary"
    )
    suffixes = entries.repartition("trigger").sortWithinPartitions("trigger")
    found = repeated.unionByName(
        stage(suffixes.mapInArrow(sort_suffixes, "doc long, variant long, start long, windows long"), "suffixes")
    )
    crowded = parsed.where(F.col("state") == CROWDED)
    if not crowded.isEmpty():
        windows = texts.join(by_document(crowded), ["doc", "variant"]).mapInArrow(single_windows, kinds)
        found = found.unionByName(sorted_spans(windows, "windows", together).where(F.col("state") == REPEATED).select(place))
    return by_document(found)


def remove_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` (and ``text``, what is left) for every document.

    Every byte goes that lies in a string of 100 bytes which also starts earlier:
    in a document with a smaller id, or earlier in the same one. A null text is
    empty. Rows that repeat both id and text count as one document and get the
    same result; different texts under one id are ordered by a checksum.
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    repeated = docs.groupBy("doc_id").count().where("count > 1")
    variant = F.lit(0) if repeated.isEmpty() else F.coalesce(F.crc32("text"), F.lit(0))
    rows = docs.select("doc_id", doc.alias("doc"), variant.cast("long").alias("variant"), "text")
    spans = find_repeats(rows.dropDuplicates(["doc", "variant"]) if not repeated.isEmpty() else rows)

    fields = {"n_bytes": LongType(), "n_removed": LongType(), "n_spans": LongType(), "kept_sha256": StringType()}
    fields |= {"text": StringType()} if with_text else {}

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 256):
                batch = whole.slice(begin, 256)
                made = [cut(t, s or [])[: len(fields)] for t, s in zip(*(c.to_pylist() for c in batch.columns[1:]))]
                columns = [pa.array(c) for c in zip(*made)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *fields])

    schema = docs.select("doc_id").schema
    for name, kind in fields.items():
        schema = schema.add(name, kind)
    joined = rows.join(spans, ["doc", "variant"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(finish, schema)
