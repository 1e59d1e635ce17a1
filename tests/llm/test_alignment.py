"""Aligned tokens against a plain comparison of all token pairs."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidewater.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
# Made up for the test: prose, odd characters, a changed text, and no text at all.
TEXTS = [None, "", " ", "\n\n", "word", "Ünïcödé 语言 \U0001F600 it's 12ab aaaaaaa----", "a\r\nb\t c    dİK\x00",
         "x" * 5000, "the quick brown fox jumps over the lazy dog " * 40, "the quick brown fox jumps over the lazy dog " * 40,
         "this ▁ sign stands for a space", "<|endoftext|> </s> <unk> <0x41>", "  two  spaces  ", " " * 1_200_000 + "end"]


def spans(tokens):
    at, out = 0, []
    for i, data in tokens:
        out.append((i, at, at + len(data)))
        at += len(data)
    return out


def brute_force(texts):
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    letters = {chr(i): i for i in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    letters |= {chr(256 + n): i for n, i in enumerate(i for i in range(256) if chr(i) not in letters)}
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    out, links = [], []
    for text in texts:
        x = spans((i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids)
        y = spans((i, piece(i)) for i in b.encode(text or ""))
        whole = (" " + (text or "")).encode()
        if not text or b"".join(piece(i) for i, _, _ in y) != whole:
            x = y = []
        ends = sorted({e for _, _, e in x} & {e for _, _, e in y})
        groups = [";".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (x, y)).replace(";", "|")
                  for start, end in zip([0, *ends], ends)] if len(x) < 3000 else None
        links.append([(i, j) for i, s, e in x for j, t, f in y if s < f and t < e] if len(x) < 10_000 else None)
        out.append((len(x), len(y), len(ends), ";".join(groups) if groups is not None else None))
    return out, links


def test_alignment_equals_comparing_all_tokens(spark):
    rows = [(i, text, "kept", "kept") for i, text in enumerate(TEXTS[:-1])] + [(None, "word", "", ""), (4, "word", "", "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, chunk string, id string").repartition(3)
    expected, links = brute_force([row[1] for row in rows])
    counts = Counter(pair for found in links for pair in found)
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    wanted = []
    for (i, *_), (n_a, n_b, n_groups, groups), found in zip(rows, expected, links):
        digest = hashlib.sha256(groups.encode()).hexdigest() if n_a else ""
        wanted.append((i, n_a, n_b, n_groups, len(found), digest, groups.encode(),
                       sum(counts[pair] == most[pair[1]] for pair in found), sum(counts[pair] for pair in found)))
    got = [(*row[:6], bytes(row.groups), *row[7:]) for row in alignment.with_alignment(docs, *FILES, keep_groups=True).collect()]
    assert sorted(got, key=str) == sorted(wanted, key=str)


def test_a_long_run_of_white_space_is_encoded():
    a, b = alignment._load(*(open(path, "rb").read() for path in FILES))
    (figures,), pairs = alignment.align(TEXTS[-1:], a, b)
    assert figures[0] > 1_000_000 and figures[3] == len(pairs) == figures[0] + figures[1] - figures[2]


def test_small_chunks_give_the_same_counts(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"some words, {i} and {i * i}") for i in range(200)], "doc_id bigint, text string").coalesce(1)
    whole = alignment.with_alignment(docs, *FILES).collect()
    a, b = alignment._load(*(open(path, "rb").read() for path in FILES))
    _, pairs = alignment.align([row.text for row in docs.collect()], a, b)
    counts = Counter(pairs.tolist())
    assert sum(row.count_sum for row in whole) == sum(n * n for n in counts.values())


@pytest.mark.parametrize("texts", [[], [(1, None)]])
def test_without_tokens(spark, texts):
    rows = alignment.with_alignment(spark.createDataFrame(texts, "doc_id bigint, text string"), *FILES).collect()
    assert [row[:6] for row in rows] == [(1, 0, 0, 0, 0, "")][:len(texts)]
