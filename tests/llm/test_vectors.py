"""Vector codes against plain whole-number arithmetic on small made-up vectors."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from gantry.llm.vector_codes import compress_vectors, hadamard, nearest

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int"


def plain(rows, parts=8, entries=16, rounds=6):
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * size : (p + 1) * size]
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]

    def closest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            mine = defaultdict(list)
            for _, v, _ in kept:
                mine[closest(cut(v, p), book)[1]].append(cut(v, p))
            for e, group in mine.items():
                book[e] = [sum(column) // len(group) for column in zip(*group)]
    coded = [(i, label, [closest(cut(v, p), books[p]) for p in range(parts)]) for i, v, label in kept]
    by_label = defaultdict(int)
    for _, label, found in coded:
        by_label[label] += sum(d for d, _ in found)
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    sha = hashlib.sha256(text.encode()).hexdigest()
    return sorted((i, "".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found), by_label[label], sha) for i, label, found in coded)


def made_up(n, width, scale=1.0, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, width))
    rows = [(i, [float(np.float32(x)) for x in scale * (centres[i % 5] + rng.normal(size=width) / 3)], i % 3 or None) for i in range(n)]
    rows += [(n + i, rows[0][1], 7) for i in range(20)] + [(n + 20, [0.0] * width, 7), (n + 21, None, 1)]
    return rows + [(n + 22, [None] + [0.5] * (width - 1), 1), (n + 23, [math.inf] * width, 1), (n + 24, [math.nan] * width, None)]


@pytest.mark.parametrize(("n", "width", "scale"), [(90, 24, 1.0), (3, 8, 1.0), (40, 40, 60_000.0)])
def test_codes_match_plain_arithmetic(spark, n, width, scale):
    rows = made_up(n, width, scale)
    vectors = spark.createDataFrame([(*r, "clash", 0) for r in rows], SCHEMA).repartition(3)
    assert sorted(tuple(r) for r in compress_vectors(vectors).collect()) == plain(rows)


def test_transform_keeps_scaled_distances_and_orders_by_sign_changes():
    signs = hadamard(np.eye(8, dtype=np.int64))
    assert np.count_nonzero(np.diff(signs, axis=0), axis=0).tolist() == list(range(8))
    a, b = np.random.default_rng(2).integers(-99, 99, (2, 50, 8))
    assert (((hadamard(a) - hadamard(b)) ** 2).sum(axis=1) == 8 * ((a - b) ** 2).sum(axis=1)).all()


def test_ties_go_to_the_lower_entry():
    entry, distance = nearest(np.array([[0, 0, 0], [4, 0, 0]]), np.array([[2, 0, 0], [2, 0, 0], [-2, 0, 0], [6, 0, 0]]))
    assert entry.tolist() == [0, 0] and distance.tolist() == [4, 4]


def test_odd_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert compress_vectors(nothing).count() == 0
    unusable = spark.createDataFrame([(1, None, None, "", 0), (2, [math.nan] * 8, 1, "", 0)], SCHEMA)
    assert compress_vectors(unusable).count() == 0
    with pytest.raises(ValueError, match="one length"):
        compress_vectors(spark.createDataFrame([(1, [0.5] * 8, 1, "", 0), (2, [0.5] * 16, 1, "", 0)], SCHEMA))
