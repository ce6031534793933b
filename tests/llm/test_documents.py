"""Every document operator against brute force, on small made-up documents with odd rows."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gantry.llm import exact_dedup, language, licenses, mixing, packing, quality_classifier, quality_rules
from gantry.llm import repeated_text, similarity_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Extra columns share their names with columns that the operators make.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size string, kept string"
SYLLABLES = {"en": "the ing er on tion wh".split(), "de": "sch ung keit ü ein ß".split()}


def invented(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang], rng.integers(1, 5))) for _ in range(words))


def make_rows():
    """Invented texts: copies, near copies, shared passages, repeats, and null, empty and very long ones."""
    rng = np.random.default_rng(7)
    texts = [(invented(rng, lang, int(rng.integers(30, 200))), lang) for lang in SYLLABLES for _ in range(25)]
    passage = invented(rng, "en", 40)
    texts += [(f"{invented(rng, 'en', 60)}\n{passage}\n{invented(rng, 'en', 20 + i)}", "en") for i in range(6)]
    for i in range(8):
        words = texts[3][0].split() * 2
        words[5 * i] = "changed"
        texts.append((" ".join(words), "en"))
    texts += [texts[0]] * 4 + [(None, "en"), ("", None), (" \n\t", "de"), ("one two", "en"), ("12 34 !!", "en")]
    texts += [("ab " * 300, "en"), (invented(rng, "de", 9000), "de"), (f"# * $ {texts[5][0]} | | |", None)]
    texts += [("Licensed under the Apache License, Version 2.0.\nAlso CC-BY and the mit license", "en")]
    return [(i, t, lang, f"s{i % 5}" if i % 7 else None, 0, "x", "y", "z") for i, (t, lang) in enumerate(texts)]


ROWS = make_rows()
TEXT = {r[0]: r[1] or "" for r in ROWS}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    rows = df.collect()
    assert len({r.doc_id for r in rows}) == len(rows) == len(ROWS)
    return {r.doc_id: r for r in rows}


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for i, text in TEXT.items():
        groups[text].append(i)
    for i, row in by_id(exact_dedup.mark_duplicates(docs)).items():
        same = groups[TEXT[i]]
        digest = hashlib.sha256(TEXT[i].encode()).hexdigest()
        assert tuple(row) == (i, max(same), len(same), i == max(same), digest)


@pytest.mark.parametrize("most_sent", [0, 1000])
def test_equal_digests_of_different_texts_are_told_apart(docs, most_sent):
    def short(text):
        return (F.length(text) % 3).cast("string")

    found = exact_dedup.find_duplicates(docs.select("doc_id", "text"), digest=short, most_sent=most_sent)
    best = {text: max(i for i in TEXT if TEXT[i] == text) for text in TEXT.values()}
    assert {(r.doc_id, r.keep_id, r.kept) for r in found.collect()} == {
        (i, best[t], i == best[t]) for i, t in TEXT.items()
    }


def test_one_of_repeated_rows_stays(docs):
    kept = exact_dedup.drop_duplicates(docs.union(docs)).collect()
    assert Counter(r.text or "" for r in kept) == Counter(set(TEXT.values()))


def test_near_duplicates(docs):
    sets = {}
    for i, text in TEXT.items():
        words = text.encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    reach = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(reach)
        for a, b in combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                reach[a] = reach[b] = min(reach[a], reach[b])
        if reach == before:
            break
    assert len(set(reach.values())) < len(sets) - 8
    found = by_id(similarity_join.mark_near_duplicates(docs))
    assert {i: tuple(r) for i, r in found.items()} == {i: (i, len(sets[i]), reach[i]) for i in sets}


def test_near_copies_are_dropped_whatever_their_ids(spark):
    # Invented texts: three groups of two near copies and one text alone.
    rng = np.random.default_rng(11)
    a, b, c, alone = (invented(rng, "en", 80) for _ in range(4))
    rows = [(1, a), (2, f"{a} more"), (1, b), (3, f"{b} more"), (None, c), (None, f"{c} more"), (1, alone), (None, "")]
    kept = similarity_join.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = [r.text for r in kept]
    assert len(texts) == 5 and {a, b, alone, ""} < set(texts) and (c in texts) != (f"{c} more" in texts)


def test_blocks_of_a_large_group_find_the_same_links(docs):
    rows = docs.select("doc_id", "text").withColumn("row", docs.doc_id)
    sets = similarity_join.describe_sets(rows, ["row", "doc_id"])
    linkable = similarity_join.linkable_sets(rows, sets, 80).cache()
    whole, blocks = (
        similarity_join.connected_components(similarity_join.link_sets(linkable, 80, block=b)) for b in (2048, 2)
    )
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, blocks.collect()))


def test_repeated_text(docs):
    seen, expected = set(), {}
    for i in sorted(TEXT):
        data = TEXT[i].encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            piece = data[k : k + 100]
            if piece in seen:
                gone[k : k + 100] = True
            seen.add(piece)
        rest = bytes(np.frombuffer(data, np.uint8)[~gone])
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        expected[i] = (i, len(data), int(gone.sum()), runs, hashlib.sha256(rest).hexdigest())
    found = by_id(repeated_text.remove_repeats(docs))
    assert {i: tuple(r) for i, r in found.items()} == expected


def test_crowded_triggers_find_the_same_repeats(docs):
    texts = docs.select(F.col("doc_id").alias("doc"), F.lit(0).cast("long").alias("variant"), "text")

    def windows(spans):
        return {(r.doc, s.start + k) for r in spans.collect() for s in r.spans for k in range(s.windows)}

    together = windows(repeated_text.find_repeats(texts))
    assert together and together == windows(repeated_text.find_repeats(texts, together=2))


def test_neighbouring_suffixes_give_the_later_places():
    # Invented phrases around one passage of 100 bytes, the first in corpus order listed last.
    passage = b"p" * 60 + b"q" * 40
    entries = [(0, 5, 0, 10, b"a" + passage), (0, 7, 0, 0, passage + b"b"), (0, 2, 0, 30, b"cc" + passage)]
    assert sorted(repeated_text.earlier_suffixes(entries)) == [(5, 0, 11), (7, 0, 0)]


def test_long_texts_are_parsed_in_segments(docs, monkeypatch):
    whole = list(repeated_text.segments("x" * 5000))
    assert len(whole) == 1
    monkeypatch.setattr(repeated_text, "SEGMENT", 700)
    parts = list(repeated_text.segments("x" * 5000))
    assert sum(len(d) - 99 for _, d in parts) == 5000 - 99


def test_packing(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = set()
    for i, text in TEXT.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for at in range(0, len(ids), 2048):
            piece = ids[at : at + 2048]
            expected.add((i, at // 2048, at, len(piece), zlib.crc32(piece.tobytes())))
    rows = packing.pack_documents(docs, path).collect()
    assert {tuple(r)[:5] for r in rows} == expected and len(rows) == len(expected)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) <= sum(r.length for r in rows) // 2048 + 2


@pytest.mark.parametrize("text", ["It's 42 élan ΑΣ ΣΑΣ.", "a\x1cb c d", "<|endoftext|> x", "é İI 漢字!?"])
def test_words_tokenize_like_whole_texts(text):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        settings = file.read()
    ids = Tokenizer.from_str(settings).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing.WordEncoder(settings)(text), "<u4").tolist() == ids


def test_exchanges_empty_bins():
    lengths = [6, 6, 4, 3, 3, 2]  # 24 in bins of 12
    assert len(packing.improve([[0, 2], [1, 3], [4, 5]], lengths, 12, 1000)) == 2


def test_no_exchange_is_left():
    rng = np.random.default_rng(5)
    lengths = rng.integers(50, 90, 120).tolist()
    bins = packing.improve(packing.best_fit(lengths, 204), lengths, 204)
    assert sorted(i for b in bins for i in b) == list(range(120))
    fill = [sum(lengths[i] for i in b) for b in bins]
    assert max(fill) <= 204

    def choices(b):
        return [(n, sum(lengths[i] for i in c)) for n in range(3) for c in combinations(b, n)]

    for g, t in combinations(sorted(range(len(bins)), key=fill.__getitem__), 2):
        moves = [x - y for n, x in choices(bins[g]) for m, y in choices(bins[t]) if n + m <= 3]
        assert not any(0 < moved <= 204 - fill[t] for moved in moves)


def test_middle_lengths_pack_better_than_best_fit():
    lengths = np.random.default_rng(1).integers(500, 901, 4000).tolist()
    assert len(packing.pack_group(lengths)) < 0.97 * len(packing.best_fit(lengths, 2048))


def test_mixing(docs):
    rows = by_id(mixing.mix_sources(docs))
    sizes = {i: len(WORD.findall(t)) for i, t in TEXT.items()}
    assert {i: r.size for i, r in rows.items()} == sizes
    taken, source = Counter(), {r[0]: r[3] for r in ROWS}
    for i, r in rows.items():
        taken[source[i]] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    targets = {source[i]: (r.target, r.source_size) for i, r in rows.items()}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(t <= 2 * n for t, n in targets.values())
    assert all(abs(taken[s] - t) <= 4 * mixing.BLOCK for s, (t, _) in targets.items())
    free = {s: t for s, (t, n) in targets.items() if t < 2 * n}
    order = sorted(targets, key=lambda s: (s is None, s or ""))
    assert len({round(t / (3, 1, 2)[order.index(s) % 3], 3) for s, t in free.items()}) <= 1


def test_quality_rules(docs):
    for i, row in by_id(quality_rules.judge_documents(docs)).items():
        words = WORD.findall(TEXT[i])
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(3)}
        lines = [x for x in TEXT[i].split("\n") if WORD.search(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", TEXT[i]))
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        expected = (i, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed)
        assert tuple(row)[:7] == expected
        assert not (failed and row.kept)


def test_small_hosts_need_more_evidence(spark):
    rows = [("small", True)] + [("large", i < 95) for i in range(100)] + [("good", i < 5) for i in range(200)]
    found = quality_rules.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean"), "host")
    rate = {r.host: r for r in found.collect()}
    assert rate["large"].host_rejected and not rate["good"].host_rejected
    assert rate["small"].failure_rate < rate["large"].failure_rate


def test_languages(docs):
    found = by_id(language.identify_languages(docs))
    for i, row in found.items():
        assert row.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, TEXT[i]))) and 0 <= row.score <= 1
    clear = [r for r in ROWS if r[2] and len(TEXT[r[0]]) > 200 and found[r[0]].held_out]
    assert clear and all(found[r[0]].lang_pred == r[2] for r in clear)


def test_licenses(docs):
    phrases = {("gnu", "general", "public", "license"): "gpl", ("apache", "license"): "apache", ("cc", "by"): "cc-by"}
    phrases[("mit", "license")] = "mit"
    found = by_id(licenses.scan_licenses(docs))
    for i, row in found.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", TEXT[i].lower())
        places = [(k, n) for p, n in phrases.items() for k in range(len(words)) if tuple(words[k : k + len(p)]) == p]
        at = [k for k, _ in places]
        labels = sorted({n for _, n in places})
        assert tuple(row)[:6] == (i, len(words), len(at), min(at, default=None), max(at, default=None), ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(row.labels)
    assert found[max(found)].labels == "apache,apache-2.0,cc-by,mit"


def license_labels(spark, texts):
    # Texts are notices altered for the test.
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(licenses.scan_licenses(docs).collect())
    return [set(r.labels.split(",")) - {"", *licenses.PHRASES.values()} for r in rows]


def test_notices_may_differ_by_one_word(spark):
    altered = []
    for label, notice in licenses.NOTICES.items():
        words = re.findall(r"[A-Za-z0-9]+", notice)
        telling = {"1", "2", "3", "4", "0", "Apache", "Boost", "Eclipse", "GNU", "Mozilla"}  # another word there is another license
        for i, word in enumerate(words):
            if word != "0":
                altered.append((label, [*words[:i], "extra", *words[i:]]))
            if word not in telling:
                altered += [(label, [*words[:i], "other", *words[i + 1 :]]), (label, words[:i] + words[i + 1 :])]
    found = license_labels(spark, [f"some text {' '.join(words)} and more" for _, words in altered])
    assert [(a, f) for a, f in zip(altered, found) if f != {a[0]}] == []


def test_related_licenses_are_told_apart(spark):
    named = {
        "Licensed under the Apache Software License, Version 2.0": {"apache-2.0"},
        "licensed under the Creative Commons Attribution 4.0 International License": {"cc-by-4.0"},
        "licensed under the GNU General Public License v. 3": {"gpl-3.0"},
        "licensed under the GNU General Public License, version 2. 3. Do not": {"gpl-2.0"},
        "licensed under the GNU General Public License, version 2 or version 3": {"gpl-2.0", "gpl-3.0"},
        "licensed under the GNU General Public License, version 1": set(),
        "licensed under the GNU Lesser General Public License, version 3": set(),
        "Licensed under the Apache License, Version 1.1": set(),
        "Licensed under the Educational Community License, Version 2.0": set(),
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": set(),
        "licensed under a Creative Commons Attribution 3.0 International License": set(),
        "version 2 " * 20: set(),
    }
    assert dict(zip(named, license_labels(spark, named))) == named


def test_classifier_finds_marked_documents(spark):
    # Invented insults and labels, made up for the test.
    rng = np.random.default_rng(3)
    texts = [invented(rng, "en", 60) + (" nastyword" if i % 4 == 0 else "") for i in range(400)]
    texts = [t if i % 5 else " ".join(f"{w}###" for w in t.split()) for i, t in enumerate(texts)] + [None]
    docs = spark.createDataFrame([(i, t, "en", f"h{i % 3}") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0), int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in quality_classifier.classify(docs, labels).collect()}
    assert len(found) == len(texts)
    unseen = range(300, 400)
    assert sum(found[i].kept == (i % 5 > 0 and i % 4 > 0) for i in unseen) >= 0.9 * len(unseen)
    unknown = quality_classifier.classify(docs, labels.limit(0)).distinct().select("quality", "toxic", "kept").distinct()
    assert [tuple(r) for r in unknown.collect()] == [(None, None, None)]


@pytest.mark.parametrize(
    "apply",
    [
        exact_dedup.mark_duplicates, exact_dedup.drop_duplicates, similarity_join.mark_near_duplicates,
        similarity_join.drop_near_duplicates, repeated_text.remove_repeats, packing.pack_documents, mixing.mix_sources,
        mixing.mixed_documents, quality_rules.judge_documents, quality_rules.reject_documents,
        language.identify_languages, licenses.scan_licenses,
    ],
)
def test_empty_tables_stay_empty(nothing, apply):
    assert apply(nothing).count() == 0


def test_texts_of_one_word_are_linked_by_the_word_itself(spark):
    # Two words with the same CRC-32, and one of them again in capitals.
    docs = spark.createDataFrame([(1, "plumless"), (2, "buckeroo"), (3, "PLUMLESS")], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in similarity_join.mark_near_duplicates(docs).collect()}
    assert found == {1: 1, 2: 2, 3: 1}


def test_blocks_of_very_different_sizes_never_meet(spark):
    sizes = [(i, 10 * 2 ** (i % 6), 1) for i in range(600)]
    met = similarity_join.block_meetings(spark.createDataFrame(sizes, "set_id long, size long, component long"), 80, 20)
    tasks = met.groupBy("part", "meeting").count().count()
    assert tasks == 6 * (5 * 6 // 2)  # six sizes of five blocks each, against 465 pairs of all thirty blocks
    close = [(i, 100 + i % 40, 1) for i in range(400)]
    met = similarity_join.block_meetings(spark.createDataFrame(close, "set_id long, size long, component long"), 80, 20)
    together = {(a, b) for group in met.groupBy("meeting").agg(F.collect_list("set_id")).collect() for a in group[1] for b in group[1]}
    assert all((a, b) in together for a, x, _ in close for b, y, _ in close if 80 * max(x, y) <= 100 * min(x, y))


def test_the_mix_does_not_depend_on_how_the_table_is_stored(docs):
    def taken(df):
        return {r.doc_id: r.taken for r in mixing.mix_sources(df).collect()}

    assert taken(docs.repartition(5, "n_chars", "doc_id")) == taken(docs.coalesce(1))


def test_state_of_an_earlier_run_goes_on_counting(spark, tmp_dir):
    source, checkpoint = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "state")
    schema = "digest string, doc_id long, row long"
    for i, rows in enumerate([[("a", 1, 1), ("b", 2, 2)], [("a", 5, 3), ("c", 3, 4)]]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(source)
        exact_dedup.update_digest_state(spark.readStream.schema(schema).parquet(source), checkpoint)
        state = {r.digest: (r.keep.doc_id, r.n) for r in exact_dedup.read_digest_state(spark, checkpoint).collect()}
        assert state == [{"a": (1, 1), "b": (2, 1)}, {"a": (5, 2), "b": (2, 1), "c": (3, 1)}][i]
