"""Personal data against the plain patterns, and disclosure against counting by hand."""

import random
import re

import pytest

from tidewater.llm import privacy

# Made up for the test: addresses and numbers that belong to nobody.
TEXTS = [
    None, "", "plain text", "mail a.b+c@mail-1.example.com, or x@y.z@q.r. No: a@b @c.d", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.255 1.2.3",
    "card 4111 1111-1111 1111 and 4111111111111112, 12", "+1 (017) 555-7713 +49.30.1234567890123456 ++123456789012 +1((((", "é" * 50 + " ü@x.de z@x.de 8.8.8.8",
    "+4111111111111111 4111111111111111.1.1.1", "a@b.c-d.e-.f 10.0.0.1.", "x" * 200_000 + "@example.org " + "1" * 200_000 + "@" * 1000,
]
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def holds(kind, match):
    digits = [int(d) for d in re.sub("[^0-9]", "", match)]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain(text):
    return sorted((m.start(), number, m.end()) for number, (kind, pattern) in enumerate(PATTERNS.items())
                  for m in re.finditer(pattern, text) if holds(kind, m[0]))


def test_entities_equal_the_plain_patterns():
    pick = random.Random(5)
    made = ["".join(pick.choice("a.@1-+ (2)3é%.@19") for _ in range(60)) for _ in range(20_000)]
    for text in [text or "" for text in TEXTS[:-1]] + made:
        assert [span[:3] for span in privacy.entities(text)] == plain(text), text
    assert len(privacy.entities(TEXTS[-1])) == 1  # a long text takes no longer than its length asks for


@pytest.fixture(scope="module")
def docs(spark):
    """Two addresses, one of them always near the same rare name, among other texts."""
    words = ["river", "stone", "cloud", "paper", "green", "seven"]
    some = lambda i: " ".join(words[(i * k + k) % 6] for k in range(1, 5))
    rows = [(i, f"{some(i)} Zaphira {some(i + 1)} zaph@example.com {some(i + 2)} {i}") for i in range(6)]
    rows += [(10 + i, f"{some(i)} {i} other@example.com {some(i + 3)}") for i in range(6)]
    rows += [(20, "copied Quorvane copy@example.com end")] * 9
    rows += [(100 + i, f"{some(i)} {some(i + 1)}") for i in range(400)] + [(None, "Zaphira alone"), (900, None)]
    return spark.createDataFrame([(*row, "kept", "kept") for row in rows], "doc_id bigint, text string, row string, start string").repartition(4)


def test_terms_that_stand_with_one_entity_only_are_marked(docs):
    found = privacy.private_spans(docs).collect()
    assert len(found) == docs.count()
    texts = {row.doc_id: row.text for row in docs.collect()}
    marked = {(row.doc_id, texts[row.doc_id][s.start:s.end]) for row in found for s in row.spans if s.kind not in privacy.KINDS}
    # The name stands with the address in six texts and once without: log(6 * 423 / (6 * 7)) / log(423 / 6) = 0.96.
    assert marked == {(i, "Zaphira") for i in range(6)}
    assert {s.kind for row in found for s in row.spans} == {"email", privacy.REVEALS}
    assert all(row.base == [s for s in row.spans if s.kind in privacy.KINDS] for row in found)


def test_texts_are_sanitised(docs):
    out = privacy.sanitised(docs)
    assert out.columns == docs.columns and out.count() == docs.count()
    texts = {row.doc_id: row.text for row in out.collect()}
    assert "Zaphira" not in texts[3] and "[email]" in texts[3] and "@" not in texts[3]
    assert texts[20] == "copied Quorvane [email] end" and texts[900] is None and texts[None] == "Zaphira alone"


def test_an_empty_table(docs):
    assert privacy.private_spans(docs.limit(0)).count() == privacy.sanitised(docs.limit(0)).count() == 0
