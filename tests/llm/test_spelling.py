"""Spelling variants against a comparison of all words with each other, on made-up texts."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from gantry.llm import spelling

RUN = re.compile("[A-Za-zÀ-ÿ]+")
SCHEMA = "doc_id long, text string, n long, code string"


def made_up_texts():
    rng = np.random.default_rng(3)
    stems = ["".join(rng.choice(list("abceiorstäß"), rng.integers(4, 9))) for _ in range(60)]
    texts = []
    for _ in range(60):
        words = []
        for stem in rng.choice(stems, 80):
            kind, at = rng.integers(12), rng.integers(len(stem))
            letter = rng.choice(list("aeé"))
            words.append([stem[:at] + stem[at + 1 :], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1 :]][kind]
                         if kind < 3 else stem.upper() if kind == 3 else stem)
        texts.append(" ".join(words))
    return [*texts, texts[0], None, "", "12 <> -", "x" * 70_000 + " " + "y×÷z" * 3, "ÄÖÜäöü " * 5 + "Äöüäöü " * 4, "naïveānaïves日本naïve naïve's"] + [
        "Abcdefgh abcdefghi"] * 3


TEXTS = made_up_texts()


def words_of(rows):
    found = Counter()
    for doc_id, text in rows:
        for run in RUN.findall(text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 97 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            found[run] += 1
    return {w: n for w, n in found.items() if len(w) >= 5 and n >= 3}


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words):
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    rows = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return rows


@pytest.mark.parametrize("subtree_words", [2000, 5])
def test_groups_match_all_comparisons(spark, monkeypatch, subtree_words):
    monkeypatch.setattr(spelling, "SUBTREE_WORDS", subtree_words)
    rows = [(i if i != 5 else 4, text) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in rows], SCHEMA).repartition(3)
    found = spelling.group_spellings(docs).collect()
    want = expected(words_of(rows))
    assert len(found) == len(want) > 100 and {tuple(r) for r in found} == want


def test_search_descends_to_the_same_pairs(monkeypatch):
    monkeypatch.setattr(spelling, "COMPARED_PAIRS", 4)
    words = sorted({w for w in words_of(enumerate(TEXTS)) if len(w) == 7})
    codes = lambda ws: spelling.letters([w.encode("latin-1") for w in ws])
    shorter = [w[1:] for w in words]
    for asked in (words, shorter):
        i, j = spelling.search(codes(words), codes(asked))
        assert len(i) == len(set(zip(i, j)))
        assert set(zip(i, j)) == {(a, b) for a, x in enumerate(asked) for b, y in enumerate(words) if one_edit(x, y)}


def test_no_words(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert spelling.group_spellings(docs).columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert spelling.group_spellings(docs).count() == 0
