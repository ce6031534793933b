"""Packing into sequences that cost about the same to train on.

The cost of a document grows with its length and, through attention, with the
square of it. Documents are assigned in descending order to the sequence that
costs least so far, among those with room. One that fits nowhere fills the
roomiest sequence and goes on with the rest.

Each task packs the documents it has just tokenized, some millions of tokens at a
time, so nothing is shuffled. A sequence is as long as a power of two when the
tokens left at the end of a batch don't fill a whole one; none needs padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructType

from gantry.llm.common import to_arrow
from gantry.llm.packing import word_encoder

SEQUENCE = 2048
BATCH = 1 << 22  # tokens packed together; one document more may lie above
QUADRATIC = 1 / 12_288  # cost of a pair of tokens by that of a token, for a model 2,048 wide
END = 1  # the id after each document


def capacities(tokens: int, longest: int) -> list[int]:
    """Sequence lengths that hold exactly ``tokens``: whole sequences, then powers of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def assign(lengths: list[int], rooms: list[int], quadratic: float = QUADRATIC) -> Iterator[tuple[int, int, int, int, int]]:
    """``(document, start, length, sequence, offset)`` of each piece.

    ``rooms`` are the lengths of the sequences; together they hold all documents.
    """
    longest = max(rooms, default=0)
    free = list(rooms)
    with_room: list[list[tuple[float, int]]] = [[] for _ in range(longest + 1)]  # (cost, sequence), cheapest first
    for s, room in enumerate(rooms):
        with_room[room].append((0.0, s))
    cheapest = np.array([heap[0][0] if heap else np.inf for heap in with_room])
    waiting = [(-n, d, 0) for d, n in enumerate(lengths)]
    heapify(waiting)
    while waiting:
        size, document, start = waiting[0]
        length = min(-size, longest)
        room = length + int(cheapest[length:].argmin())
        if -size > longest or cheapest[room] == np.inf:  # it fits nowhere
            room = int(np.flatnonzero(cheapest < np.inf)[-1])
            length = min(length, room)
        if length < -size:
            heapreplace(waiting, (size + length, document, start + length))
        else:
            heappop(waiting)
        cost, s = heappop(with_room[room])
        cheapest[room] = with_room[room][0][0] if with_room[room] else np.inf
        yield document, start, length, s, rooms[s] - free[s]
        free[s] -= length
        if free[s]:
            cost += length + quadratic * length * length
            heappush(with_room[free[s]], (cost, s))
            cheapest[free[s]] = with_room[free[s]][0][0]


def pack_balanced(docs: DataFrame, tokenizer_file: str | None = None, longest: int = SEQUENCE) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` for every piece of every document.

    A null or empty text is a single id 1. Repeated rows and ids are packed as often
    as they occur, very long texts are cut into many pieces, and an empty table
    gives no rows. ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the
    folder named by the environment variable TOKENIZER_DIR.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        settings = file.read()
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = StructType([docs.schema["doc_id"]])
    for name in names:
        schema.add(name, LongType())
    id_type = to_arrow(docs.schema["doc_id"].dataType)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(settings)
        next_sequence = TaskContext.get().partitionId() << 40
        ids, tokens = [], []

        def packed() -> pa.RecordBatch:
            nonlocal next_sequence
            lengths = [len(t) // 4 for t in tokens]
            rooms = capacities(sum(lengths), longest)
            placed = list(assign(lengths, rooms))
            columns = [
                (start, n, zlib.crc32(tokens[d][4 * start : 4 * (start + n)]), lengths[d], next_sequence + s, offset)
                for d, start, n, s, offset in placed
            ]
            next_sequence += len(rooms)
            return pa.RecordBatch.from_arrays(
                [pa.array([ids[p[0]] for p in placed], id_type), *(pa.array(c, pa.int64()) for c in zip(*columns))],
                ["doc_id", *names],
            )

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                tokens.append((encode(text.as_py()) if text.is_valid else b"") + END.to_bytes(4, "little"))
                held += len(tokens[-1]) // 4
                if held >= BATCH:
                    yield packed()
                    ids, tokens, held = [], [], 0
        if tokens:
            yield packed()

    return docs.select("doc_id", "text").mapInArrow(pack, schema)
