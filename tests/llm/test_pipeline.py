"""The whole pipeline on invented documents."""

import os
from collections import defaultdict

import numpy as np

import corpus_pipeline


def test_copies_and_junk_go_and_clean_documents_are_packed(spark, tmp_dir):
    rng = np.random.default_rng(8)
    syllables = "ba ke lo mi nu ra se ti vo zu".split()

    def text(words):
        return " ".join("".join(rng.choice(syllables, 3)) for _ in range(words))

    clean = {i: text(int(rng.integers(80, 900))) for i in range(60)}
    junk = {100: "", 101: None, 102: "too short", 103: "again and again " * 80}
    copies = {200: clean[1], 201: clean[1]}
    near = {300 + i: f"{clean[2]} {text(1)}" for i in range(3)}
    rows = [(i, t, "en", f"s{i % 2}", "x") for i, t in (clean | junk | copies | near).items()]
    schema = "doc_id long, text string, lang string, source string, row string"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(os.path.join(tmp_dir, "documents.parquet"))
    pieces = corpus_pipeline.run(spark, tmp_dir).collect()
    packed = {r.doc_id for r in pieces}
    assert not packed & junk.keys()
    assert len(packed & {1, *copies}) == 1 and len(packed & {2, *near}) == 1
    # The mix takes each source one and a half times over all, so no source is left out and most documents stay.
    assert len(packed & clean.keys()) >= 50
    fill = defaultdict(int)
    for r in pieces:
        fill[r.sequence_id] += r.length
    assert max(fill.values()) <= 2048
