"""Balanced packing restores every document and leaves no padding."""

import os
import statistics
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from gantry.llm import balanced_packing

SCHEMA = "doc_id long, text string, start string, length int"


def test_pieces_hold_every_token_once_and_fill_sequences(spark, monkeypatch):
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(["river", "Stone", "grün", "zwölf", "1984", "été"], n)) for n in rng.integers(1, 900, 120)]
    texts += [None, "", " \n", "one two " * 9000, texts[0], "İ́ a࢛"]
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)]
    monkeypatch.setattr(balanced_packing, "BATCH", 20_000)
    found = balanced_packing.pack_balanced(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert sorted(pieces) == list(range(len(texts)))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.length > 0
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048 and at & (at - 1) == 0


def test_costs_are_balanced_and_few_documents_cut():
    lengths = np.random.default_rng(5).integers(1, 1500, 3000).tolist()
    rooms = balanced_packing.capacities(sum(lengths), 2048)
    placed = list(balanced_packing.assign(lengths, rooms))
    costs = defaultdict(float)
    for _, _, length, sequence, _ in placed:
        costs[sequence] += length + balanced_packing.QUADRATIC * length**2
    full = [cost for s, cost in costs.items() if rooms[s] == 2048]
    assert len(placed) - len(lengths) <= len(rooms)
    assert statistics.pstdev(full) < 0.02 * statistics.mean(full)


def test_empty_table(spark):
    assert balanced_packing.pack_balanced(spark.createDataFrame([], SCHEMA)).count() == 0
