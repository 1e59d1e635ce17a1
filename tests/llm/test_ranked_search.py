"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import pytest

from tidewater.llm import ranked_search as rs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, item bigint, term string, n string"


def terms(text):
    return TERM.findall((text or "").encode().lower().decode())


def brute_force(docs, items, best):
    bags = [(i, Counter(terms(text))) for i, text in docs if i is not None]
    bags = [(i, bag) for i, bag in bags if bag]
    n, total = len(bags), sum(bag.total() for _, bag in bags)
    df = Counter(term for _, bag in bags for term in bag)
    merged = {}
    for key, text in set(items):
        merged.setdefault(key, []).extend(terms(text))
    out = []
    for key, wanted in merged.items():
        scored = []
        for i, bag in bags:
            m = 75 + 25 * bag.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
                        for t in wanted if bag[t])
            if score:
                scored.append((-score, i))
        out += [(key, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out, key=str)


def made_up(n):
    """Texts of words that are rarer the longer they are, with ties and repeats."""
    words = ["the", "of", "Ärger", "x1", *[f"w{i}" for i in range(60)]]
    texts = [" ".join(words[(i * 7 + j * j) % (4 + (i + j) % 60)] for j in range(i % 23)) for i in range(n)]
    return [(i * 3, text) for i, text in enumerate(texts)] + [(1, None), (2, ""), (4, "THE, the; ärger"), (4, "THE, the; ärger"), (None, "the of")]


@pytest.mark.parametrize("shard_rows, bundle_items, best", [(8192, 256, 20), (16, 2, 3)])
def test_search_equals_scoring_every_document(spark, monkeypatch, shard_rows, bundle_items, best):
    monkeypatch.setattr(rs, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(rs, "BUNDLE_ITEMS", bundle_items)
    docs = made_up(400)
    items = [(1, "The w3 w3 of x1"), (1, "The w3 w3 of x1"), (2, "w59 w40, w12"), (3, "absent"), (4, None), (5, "ÄRGER"), (5, "ärger w7"),
             (None, "w1 w2"), (6, "the the the")]
    frame = spark.createDataFrame([(i, text, 7, "kept", "kept") for i, text in docs], SCHEMA).repartition(5)
    got = rs.ranked_search(frame, spark.createDataFrame(items, "item_id bigint, text string"), best).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(docs, items, best)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "word")], "item_id bigint, text string")
    some = spark.createDataFrame([(1, "word", 1, "", "")], SCHEMA)
    assert rs.ranked_search(docs, items).count() == rs.ranked_search(some, items.limit(0)).count() == 0
    assert [tuple(row)[:3] for row in rs.ranked_search(some, items).collect()] == [(1, 1, 1)]
