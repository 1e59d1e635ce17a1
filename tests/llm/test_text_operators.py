"""Operators on texts against plain Python on small rows, odd ones included."""

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pytest
import regex as re_unicode
import tiktoken
from pyspark.sql import functions as F

from tidewater.llm import bpe, fingerprints, license_scan, line_dedup, mixing, near_dedup, sharding, toxicity

SCHEMA = "doc_id bigint, text string, source string, n string, _id string"
SPACE = " \t\n\x0b\x0c\r"
FOOTER = "Subscribe to our newsletter for more stories like this one"
# Made up for the test: prose, odd characters, and no text at all.
TEXTS = [
    None, "", " ", "\n\n", "word", "Ünïcödé 语言 \U0001F600 it's 12ab aaaaaaa----", "a\r\nb\t c    dİK",
    "x" * 5000, "the quick brown fox jumps over the lazy dog " * 40, "the quick brown fox jumps over the lazy dog " * 40,
    *[f"Story {i} begins here\n  {FOOTER.upper() if i % 2 else FOOTER} \t\nand ends" for i in range(7)],
    "Licensed under CC  BY-NC 4.0. cc,by! All rights\nreserved", "GNU General Public License general public license",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 + 1, text, None if i % 5 == 0 else f"s{i % 3}", "kept", "kept") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def text_of(i):
    return TEXTS[(i - 1) // 3] or ""


def lower(text):
    return text.encode().lower().decode()


def test_encoding_equals_the_library_and_decodes_exactly(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = bpe.parse_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for i, row in by_id(bpe.with_tokens(docs, path)).items():
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == library.encode_ordinary(text_of(i)) and row.n_tokens == len(ids)
        assert bytes(row.decoded).decode() == text_of(i) and row.n == "kept"


def test_words_of_every_length_are_merged_and_laid_out_as_the_library_does():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = bpe.parse_ranks(file.read())
    library, rng = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={}), np.random.default_rng(1)
    # Made up for the test: words without meaning, from two letters to two hundred.
    letters = [*"aeiounrstthh", "é", "語", "я"]
    texts = ["", *(" ".join("".join(rng.choice(letters, n)) for _ in range(8)) for n in range(2, 200, 3)), "ab" * 90, "", "a" * 41]
    encoder = bpe.MergeReplay(ranks)
    for _ in range(2):  # the second time from the words it holds
        packed = encoder.encode(texts, bpe.splitter())
        assert [np.frombuffer(one, "<u4").tolist() for one in packed] == [*map(library.encode_ordinary, texts)]
    assert encoder.decode(packed) == [text.encode() for text in texts] and encoder.encode(["", ""], bpe.splitter()) == [b"", b""]


def test_texts_are_split_alike_within_and_beyond_the_basic_plane():
    # Made up for the test: one character of every kind between words and spaces.
    full = re_unicode.compile(bpe.SPLIT).findall
    for start in range(0, 1 << 17, 509):
        text = "".join(f" a{chr(i)}{chr(i)} 1" for i in range(start, start + 509) if not 0xD800 <= i < 0xE000)
        assert bpe.splitter()(text) == full(text)


def test_repeated_lines_stay_in_the_last_document(docs):
    held = defaultdict(set)
    for i in range(len(TEXTS)):
        for line in text_of(3 * i + 1).split("\n"):
            held[lower(line.strip(SPACE))].add(3 * i + 1)
    drops = {key for key, ids in held.items() if len(key) >= 40 and len(ids) >= 5}
    assert drops == {FOOTER.lower()}
    for i, row in by_id(line_dedup.drop_repeated_lines(docs)).items():
        lines = text_of(i).split("\n")
        kept = [x for x in lines if lower(x.strip(SPACE)) not in drops or i == max(held[lower(x.strip(SPACE))])]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_license_phrases_are_counted_at_every_place(docs):
    for i, row in by_id(license_scan.license_notices(docs)).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text_of(i)))
        places, labels = [], set()
        for phrase, label in license_scan.PHRASES.items():
            phrase = phrase.split()
            found = [k for k in range(len(words)) if words[k:k + len(phrase)] == phrase]
            places, labels = places + found, labels | ({label} if found else set())
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(sorted(labels)))
        assert (row.first_word, row.last_word) == (min(places, default=None), max(places, default=None))
        assert labels <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_a_notice_with_an_inserted_word_is_found(spark):
    text = "Permission is hereby granted, totally free of charge, to any person obtaining a copy of this software"
    row = license_scan.license_notices(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert row.labels == "mit" and row.n_base == 0 and 0.7 <= row.score < 1


def test_fingerprints_estimate_similarity(spark):
    words = [f"w{i}" for i in range(400)]
    changed = {n: " ".join(words[:400 - n] + [f"x{i}" for i in range(n)]) for n in (0, 40, 200, 400)}
    df = spark.createDataFrame([(" ".join(words), n, text) for n, text in changed.items()], "a string, n int, b string")
    df = fingerprints.with_fingerprint(fingerprints.with_fingerprint(df, F.col("a"), "fa"), F.col("b"), "fb")
    for row in df.select("n", fingerprints.likeness(F.col("fa"), F.col("fb")).alias("near")).collect():
        shared = max(0, 396 - row.n)
        assert row.near == pytest.approx(shared / (2 * 396 - shared), abs=0.12)
        assert row.near == 1 or row.n


def test_next_row_in_id_order_wraps_around(docs):
    ids = sorted(by_id(docs))
    found = by_id(fingerprints.with_next(docs.select("doc_id", "text"), "doc_id", ["doc_id"]))
    assert {i: row.next_doc_id for i, row in found.items()} == dict(zip(ids, ids[1:] + ids[:1]))


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = np.random.default_rng(3), []
    for _ in range(25):
        words = [f"w{k}" for k in rng.integers(0, 500, 60)]
        for _ in range(4):  # copies with up to three changed words
            copy = list(words)
            for at in rng.integers(0, 60, rng.integers(0, 4)):
                copy[at] = "Changed"
            texts.append(" ".join(copy))
    texts += ["", None, "", "one", "ONE", "one two"]
    sets = []
    for text in texts:
        words = lower(text or "").split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = by_id(near_dedup.near_duplicates(df.unionByName(df.limit(3))))
    assert {i: row.component_id for i, row in found.items()} == dict(enumerate(root))
    assert all(row.n_shingles == len(sets[i]) and row.kept == (root[i] == i) for i, row in found.items())


def test_shards_have_exact_sizes_and_gapless_slots(spark):
    df = spark.range(1003).select(F.col("id").alias("doc_id"), F.lit("x").alias("shard"))
    shards = defaultdict(list)
    for row in sharding.into_shards(df.unionByName(df.limit(2)), 40, "doc_id").collect():
        shards[row.shard].append(row.slot)
    assert {len(slots) for slots in shards.values()} == {25, 26} and set(shards) == set(range(40))
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())


def test_communication_matrix_keeps_both_margins(monkeypatch):
    monkeypatch.setattr(sharding, "TRANCHE_ROWS", 100)
    counts = [17, 60, 33, 90, 5, 0, 41]
    matrix = sharding.communication_matrix(counts, 7, seed=1)
    assert matrix.sum(axis=1).tolist() == counts and np.ptp(matrix.sum(axis=0)) <= 1 and matrix.min() >= 0


def test_mix_meets_its_targets(spark):
    # Four sources and a missing one; s3 is too small for its weight.
    sizes = {"s0": 400, "s1": 400, "s2": 400, "s3": 5, None: 100}
    rows = [(k * 1000 + i, s, "a b c d") for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    df = mixing.with_copies(spark.createDataFrame([*rows, (9999, "s0", None)], "doc_id bigint, source string, text string"))
    out = {r.source: r for r in df.groupBy("source").agg(F.max("target").alias("target"), F.max("copies").alias("most"),
                                                       F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()}
    total = 4 * sum(sizes.values())
    assert out["s3"].target == 3 * 4 * 5  # its limit; the others share the rest as 5, 2, 1 and 2
    for source, weight in (("s0", 5), ("s1", 2), ("s2", 1), (None, 2)):
        assert out[source].target == pytest.approx((total - 60) * weight / 10)
    assert all(r.taken == pytest.approx(r.target, abs=4) and r.most <= 3 for r in out.values())


def test_mix_takes_documents_as_often_as_their_own_odds_say(spark):
    """Copies against Pareto sampling written out plainly, and against the odds themselves."""
    lengths = [1, 2, 3, 9, 40, 0]
    rows = [(i, "s", " ".join("w" * lengths[i % 6]), "kept") for i in range(12_000)]
    rows += [(20_000 + i, "t", "some more words", "kept") for i in range(30_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, of_source string")
    out = by_id(mixing.with_copies(docs, weights=[1.0, 1.0]).withColumn("u", mixing.random_number(F.col("doc_id"), 11)))
    assert all(r.of_source == "kept" for r in out.values())
    ours = [r for r in out.values() if r.source == "s"]
    target, low, high = ours[0].target, 0.0, 3.0
    due = lambda r, rate: min(3.0, rate * r.size.bit_length() if r.size else rate)
    for _ in range(60):
        rate = (low + high) / 2
        low, high = (rate, high) if sum(due(r, rate) * r.size for r in ours) < target else (low, rate)
    whole = {r.doc_id: int(due(r, low) + 1e-7) for r in ours}
    chance = {r.doc_id: due(r, low) - whole[r.doc_id] for r in ours}
    odds = lambda p: p / (1 - p)
    order = sorted((r for r in ours if chance[r.doc_id] > 1e-7), key=lambda r: odds(r.u) / odds(chance[r.doc_id]))
    left, taken = sum(chance[r.doc_id] * r.size for r in order), set()
    for r in order:
        if r.size > 2 * left:
            break
        taken.add(r.doc_id)
        left -= r.size
    wrong = [r for r in ours if r.size and r.copies != whole[r.doc_id] + (r.doc_id in taken)]
    assert len(wrong) <= 1 and len(taken) > 1000  # the one at the cut may go either way
    for length in lengths[:5]:
        alike = [r for r in ours if r.size == length]
        assert sum(r.copies for r in alike) / len(alike) == pytest.approx(due(alike[0], low), abs=0.05)


def test_toxicity_is_learned_and_held_out(spark):
    # Made-up insults stand for real ones.
    rng, rows = np.random.default_rng(5), []
    for i in range(1200):
        words = [f"w{k}" for k in rng.integers(0, 300, 40)]
        for at in rng.integers(0, 40, 2) if i % 4 == 0 else ():
            words[at] = ["grumbleface", "Zorkling", "zork1ing"][rng.integers(0, 3)]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    df = spark.createDataFrame([*rows, (5000, None, None), (5001, "", None)], "doc_id bigint, text string, toxic int")
    scored = by_id(toxicity.with_toxicity(df, df.where("doc_id < 800").select("doc_id", "toxic")))
    assert all((scored[i].toxicity >= 0.3) == bool(toxic) for i, _, toxic in rows if i >= 800)
    assert scored[5000].toxicity == scored[5001].toxicity < 0.3


def test_harmless_phrases_and_lookalikes(spark):
    df = spark.createDataFrame([(1, "What an 1dіot!"), (2, "Put it in the trash can."), (3, "trash")], "doc_id int, text string")
    found = toxicity.lexicon_weight(F.col("text"), {" idiot ": 2.0, " idi": 1.0, " trash ": 2.0}).alias("f")
    assert [r.f.weight for r in df.select("doc_id", found).orderBy("doc_id").collect()] == [2.0, 0.0, 2.0]


def test_empty_tables(docs):
    none, path = docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    labels = none.select("doc_id", F.lit(1).alias("toxic"))
    for df in (bpe.with_tokens(none, path), line_dedup.drop_repeated_lines(none), license_scan.license_notices(none),
               near_dedup.near_duplicates(none), sharding.into_shards(none, 4, "doc_id"), mixing.with_copies(none),
               toxicity.with_toxicity(none, labels), fingerprints.with_next(none, "doc_id", ["text"])):
        assert df.count() == 0


def test_digest_of_an_edited_text(spark, tmp_path):
    rows = [(1, "abcdefgh"), (5, "XYZ"), (9, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = by_id(fingerprints.document_fingerprints(spark, str(tmp_path)))
    assert [found[i].edited_sha256 for i in (1, 5, 9)] == [hashlib.sha256(x).hexdigest() for x in (b"abcdefXY", b"XYZ", b"")]


def test_large_groups_of_near_copies_keep_their_components(spark, monkeypatch):
    """Chains, far members and a second group among many near copies, against comparing all pairs."""
    monkeypatch.setattr(near_dedup, "TEXT_BLOCK_ROWS", 5)
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 5)
    # Made up for the test: each text changes some words of a common one.
    words = [f"w{i}" for i in range(60)]
    edited = lambda places, mark: " ".join(f"{mark}{i}" if i in places else word for i, word in enumerate(words))
    texts = [edited({(7 * i) % 60}, f"x{i}-") for i in range(40)] + [edited(set(range(k)), "y") for k in range(0, 24, 2)]
    texts += [" ".join(f"{mark}{i}" for i in range(30)) for mark in "vvu"]
    got = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), shingle=1, percent=85)
    sets = [set(text.split()) for text in texts]
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j, other in enumerate(sets) if 100 * len(one & other) >= 85 * len(one | other)) for one in sets]
    assert {row.doc_id: row.component_id for row in got.collect()} == dict(enumerate(component))


def test_blocks_of_one_group_tell_each_link_once():
    """Links inside a block are told where it meets itself; other meetings only join blocks."""
    ids, linked = np.arange(40), ~np.eye(40, dtype=bool)
    linked[[7, 39]] = linked[:, [7, 39]] = False
    linked[7, 39] = linked[39, 7] = True
    assert near_dedup._star(ids[:20], np.zeros(20, int), linked[:20, :20]) == [{"a": i, "b": 0} for i in range(1, 20) if i != 7]
    found = near_dedup._star(ids, ids // 20, linked)
    assert found == [{"a": 20, "b": 0}, {"a": 39, "b": 7}]


@pytest.mark.parametrize("text, labels", [
    ("released under " * 3, ""), ("released under " * 9 + "the MIT license", "mit"), ("mit license the under released", ""),
    ("This work is licensed under the GNU General Public License, version 3", "gpl,gpl-3.0"),
    ("this work is now licensed under the gnu general public license version 3", "gpl,gpl-3.0"),
    ("subject to the terms, subject to the terms, subject to the terms", ""),
    ("subject to the terms of our house", ""), ("subject to the terms of the Mozilla public license", "mpl"),
])
def test_a_notice_needs_its_own_word_pairs(spark, text, labels):
    assert license_scan.license_notices(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first().labels == labels
