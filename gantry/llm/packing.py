"""Packing of tokenized documents into sequences of a fixed length.

Documents are tokenized once, cut only where longer than a sequence, and their
pieces spread over groups of bounded size by a hash. Each group is packed best
fit, longest piece first. A local search then exchanges pieces between underfull
sequences (moves one, swaps one for one or two for one) so that fuller ones get
fuller, the sum of squared fills grows, and the emptiest sequences run empty.
"""

from __future__ import annotations

import json
import os
import zlib
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType
from tokenizers import Tokenizer

from gantry.llm.common import map_column, stage

SEQUENCE = 2048
CACHED_WORDS = 500_000


def byte_letters() -> dict[int, str]:
    """The printable stand-in that byte-level vocabularies use for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def is_latin(text: str) -> bool:
    """Whether all characters are Latin-1, which has no marks that combine."""
    if text.isascii():
        return True
    try:
        return bool(text.encode("latin-1"))
    except UnicodeEncodeError:
        return False


class WordEncoder:
    """Token ids of whole texts, with each distinct word tokenized once.

    Made for vocabularies that lower-case, drop white space and never merge
    across it, so that a text's ids are its words' ids in a row. ``settings`` is
    the content of the tokenizer's file.
    """

    def __init__(self, settings: str):
        self.tokenizer = Tokenizer.from_str(settings)
        self.model = self.tokenizer.model
        split = json.loads(settings)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.parts = regex.compile(split)
        self.letters = byte_letters()
        self.words: dict[str, bytes] = {"": b""}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def word(self, word: str) -> bytes:
        """Ids of a lower-case word, as little-endian unsigned 32-bit integers."""
        if not is_latin(word):  # the tokenizer has its own tables of letters, marks and numbers
            coded = [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word)]
        elif not word.isprintable():  # and of spaces among control characters
            return self.whole(word)
        else:
            parts = [word] if word.isalpha() else self.parts.findall(word)
            coded = [p if p.isascii() else "".join(map(self.letters.__getitem__, p.encode())) for p in parts]
        return b"".join([t.id.to_bytes(4, "little") for part in coded for t in self.model.tokenize(part)])

    def __call__(self, text: str) -> bytes:
        if "<|" in text:  # perhaps a special token, which the tokenizer finds before anything else
            return self.whole(text)
        text = text.lower() if is_latin(text) else self.tokenizer.normalizer.normalize_str(text)
        words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        known = self.words
        if len(known) > CACHED_WORDS:
            known.clear()
            known[""] = b""
        for word in set(words).difference(known):
            known[word] = self.word(word)
        return b"".join([known[word] for word in words])


@lru_cache(maxsize=1)
def word_encoder(settings: str) -> WordEncoder:
    """One encoder per Python worker, kept from task to task."""
    return WordEncoder(settings)


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's ids, then id 0, cut every ``capacity``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = file.read()

    def worker():
        encode = word_encoder(settings)

        def pieces(texts):
            out = []
            for text in texts:
                ids = (encode(text) if text else b"") + bytes(4)
                cuts = range(0, len(ids), 4 * capacity)
                out.append((len(ids) // 4, [zlib.crc32(ids[c : c + 4 * capacity]) for c in cuts]))
            return out

        return pieces

    fields = {"total": LongType(), "crcs": ArrayType(LongType())}
    coded = map_column(docs.select("doc_id", "text"), "text", fields, worker)
    start = F.col("piece").cast("long") * capacity
    return coded.select("doc_id", "total", F.posexplode("crcs").alias("piece", "ids_crc32")).select(
        "doc_id",
        "piece",
        start.alias("start"),
        F.least(F.lit(capacity), F.col("total") - start).cast("long").alias("length"),
        "ids_crc32",
    )


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of positions in ``lengths``: each piece, longest first, goes where it leaves least room."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        size = lengths[i]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[b].append(i)
        else:
            room, b = capacity, len(bins)
            bins.append([i])
        if room > size:
            with_room[room - size].append(b)
            rooms |= 1 << (room - size)
    return bins


class Takers:
    """Underfull bins, found by what they can take.

    ``reach[n][s]`` is the largest size that some bin can take in when it hands
    back pieces of total size s: one piece or none (n = 0), or two (n = 1).
    """

    def __init__(self, bins: list[list[int]], lengths: list[int], fill: list[int], capacity: int):
        self.bins, self.lengths, self.fill, self.capacity = bins, lengths, fill, capacity
        self.reach = np.full((2, capacity + 1), -1)
        self.holders: list[list[list]] = [[[] for _ in range(capacity + 1)] for _ in range(2)]  # heaps, most room first
        self.stamp = [0] * len(bins)  # entries of a bin with an older stamp no longer hold
        self.sums: list[tuple] = [((), ())] * len(bins)

    def add(self, b: int) -> None:
        room = self.capacity - self.fill[b]
        if not room:
            return
        sizes = [self.lengths[i] for i in self.bins[b]]
        self.sums[b] = ({0, *sizes}, set(map(sum, combinations(sizes, 2))))
        for n, sums in enumerate(self.sums[b]):
            reach, holders = self.reach[n], self.holders[n]
            for s in sums:
                heappush(holders[s], (-room, b, self.stamp[b]))
                if reach[s] < s + room:
                    reach[s] = s + room

    def remove(self, b: int) -> None:
        self.stamp[b] += 1
        for n, sums in enumerate(self.sums[b]):
            for s in sums:
                heap = self.holders[n][s]
                if heap and heap[0][1] == b:
                    while heap and heap[0][2] != self.stamp[heap[0][1]]:
                        heappop(heap)
                    self.reach[n][s] = s - heap[0][0] if heap else -1
        self.sums[b] = ((), ())

    def best_exchange(self, giver: list[int]) -> tuple | None:
        """The exchange that takes most from ``giver``: the taker, positions to give and to get back."""
        best, found = 0, None
        singles = {self.lengths[i]: (i,) for i in giver}
        pairs = {self.lengths[i] + self.lengths[j]: (i, j) for i, j in combinations(giver, 2)}
        for out, kinds in ((singles, (0, 1)), (pairs, (0,))):
            for size, given in out.items():
                for n in kinds:
                    if size > best:
                        fits = self.reach[n][: size - best] >= size
                        back = int(fits.argmax())
                        if fits[back]:
                            best, found = size - back, (n, back, given)
        if not found:
            return None
        n, back, given = found
        taker = self.holders[n][back][0][1]
        options = combinations(self.bins[taker], 2) if n else [(), *((i,) for i in self.bins[taker])]
        return taker, given, next(o for o in options if sum(self.lengths[i] for i in o) == back)


def improve(bins: list[list[int]], lengths: list[int], capacity: int, effort: int | None = None) -> list[list[int]]:
    """Empty underfull bins by exchanges that increase the sum of squared fills, until none does.

    Bins give in turn, the emptiest first, to those at least as full. ``effort``
    may bound the number of exchanges.
    """
    bins = [list(b) for b in bins if b]
    fill = [sum(lengths[i] for i in b) for b in bins]
    fewest = -(-sum(fill) // capacity)
    used, done, moving = len(bins), 0, True
    while moving and used > fewest:
        moving = False
        takers = Takers(bins, lengths, fill, capacity)
        queue = [(fill[b], b) for b in range(len(bins)) if 0 < fill[b] < capacity]
        heapify(queue)
        for _, b in queue:
            takers.add(b)
        while queue and used > fewest:
            size, giver = heappop(queue)
            if size != fill[giver]:
                continue  # it has taken since and stands further back
            takers.remove(giver)
            while fill[giver] and (exchange := takers.best_exchange(bins[giver])):
                if done == effort:
                    return [b for b in bins if b]
                taker, out, into = exchange
                takers.remove(taker)
                bins[giver] = [i for i in bins[giver] if i not in out] + list(into)
                bins[taker] = [i for i in bins[taker] if i not in into] + list(out)
                moved = sum(lengths[i] for i in out) - sum(lengths[i] for i in into)
                fill[giver] -= moved
                fill[taker] += moved
                takers.add(taker)
                if fill[taker] < capacity:
                    heappush(queue, (fill[taker], taker))
                done, moving = done + 1, True
            used -= not fill[giver]
    return [b for b in bins if b]


def pack_group(lengths: list[int], capacity: int = SEQUENCE) -> list[list[int]]:
    """Bins of positions in ``lengths``, each holding at most ``capacity``."""
    return improve(best_fit(lengths, capacity), lengths, capacity)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE, group_rows: int = 16_384) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (gapless from 0) to rows with a ``length`` of 1 to ``capacity``.

    Pieces are packed in groups of about ``group_rows``; one sequence in each
    group may stay partly empty.
    """
    groups = max(1, -(-pieces.count() // group_rows))
    spread = pieces.withColumn("sequence_id", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    schema = spread.withColumn("offset", F.lit(0).cast("long")).schema

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].tolist()
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for number, members in enumerate(pack_group(lengths, capacity)):
            at = 0
            for i in members:
                sequence[i], offset[i] = number, at
                at += lengths[i]
        return rows.assign(sequence_id=rows["sequence_id"] * 2**32 + sequence, offset=offset)

    return spread.groupBy("sequence_id").applyInPandas(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` for every piece of every document.

    A null or empty text is a single id 0. Repeated rows are packed as often as
    they occur. ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the
    folder named by the environment variable TOKENIZER_DIR.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(stage(tokenize_pieces(docs, path), "pieces"))
