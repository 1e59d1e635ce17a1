"""Aligning the tokens that two tokenizers make of the same texts.

Both token lists of a text cover the same bytes. Cumulative ends are hashed to
their index in the list; the ends that both lists hold, sorted, slice the two
lists into groups that cover equal bytes. Within a group
every token of one side is linked with the tokens of the other side whose bytes
it shares. How often two token ids are linked in the whole corpus tells which
links are usual ones.

Texts are tokenized once, in chunks. A chunk sends each distinct pair of ids
once, with its count, and gets back the corpus-wide count of each; so what is
exchanged grows far more slowly than the links, and no worker holds the counts
of the whole corpus.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.text import read_table
from tidewater.session import run_path

# How a byte-level BPE splits texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_MARK = "▁"
#: Characters tokenized at a time, and in the texts that share one list of pairs.
BATCH_CHARS, CHUNK_CHARS = 60_000, 8_000_000

_FIGURES = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, groups binary"
_CHUNKS = f"chunk bigint, docs array<struct<id bigint, {_FIGURES}>>, pairs array<bigint>, times array<bigint>, links binary"


class ByteLevelTokens:
    """Ids of a byte-level BPE given as the JSON file of the tokenizers library."""

    def __init__(self, definition: bytes):
        model = json.loads(definition)["model"]
        # Printable bytes stand for themselves, the others for code points from 256.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
        ids = {bytes(map(letters.__getitem__, token)): i for token, i in model["vocab"].items()}
        # The fast encoder merges by ascending id, so ids have to follow the merges.
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of this tokenizer do not follow the order of its merges")
        self.tokens = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.tokens[i] = token
        self._fast = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})
        self._whole = Tokenizer.from_str(definition.decode())
        self._whole.encode_special_tokens = True

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._one(" " + text) for text in texts]

    def _one(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        except ValueError:  # about a million white space characters in a row exceed its stack
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, np.int64)


class PieceTokens:
    """Ids of a sentencepiece model with byte fallback, which puts a space first."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.tokens = [bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()
                       for i, piece in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


class Side:
    """A tokenizer with the lengths and printed ids of its tokens."""

    def __init__(self, tokenizer: ByteLevelTokens | PieceTokens, after_group: str):
        self.encode, self.tokens = tokenizer.encode, tokenizer.tokens
        self.lengths = np.array(list(map(len, self.tokens)))
        # Each id in decimal with the sign that follows it, in the eight bytes of one number.
        printed = lambda sign: np.array([f"{i}{sign}" for i in range(len(self.tokens))], "S8").view(np.uint64)
        self.within, self.last = printed(","), printed(after_group)
        self.widths = np.array([len(str(i)) + 1 for i in range(len(self.tokens))])

    def printed(self, ids: np.ndarray, stops: np.ndarray) -> np.ndarray:
        out = self.within[ids]
        out[stops - 1] = self.last[ids[stops - 1]]
        return out


_sides: dict[tuple[bytes, bytes], tuple[Side, Side]] = {}


def _load(byte_level: bytes, pieces: bytes) -> tuple[Side, Side]:
    """Both tokenizers, kept by the worker process between tasks."""
    key = (byte_level, pieces)
    if key not in _sides:
        _sides.clear()
        _sides[key] = Side(ByteLevelTokens(byte_level), "|"), Side(PieceTokens(pieces), ";")
    return _sides[key]


def align(texts: list[str], a: Side, b: Side) -> tuple[list[tuple], np.ndarray]:
    """The figures of each text (tokens of either side, groups, links, the
    printed groups) and the pair of ids behind every link, text after text.

    The texts are laid end to end, so that one pass aligns all of them: the
    end of a text is an end of both sides. A text that either tokenizer
    changes has no tokens.
    """
    ids_a, ids_b, sizes = [], [], []
    for text, x, y in zip(texts, a.encode(texts), b.encode(texts)):
        data = (" " + text).encode()
        # A byte-level encoder keeps every byte; a piece model may change some.
        if not text or b"".join(map(b.tokens.__getitem__, y)) != data:
            x, y, data = x[:0], [], b""
        ids_a.append(x)
        ids_b += y
        sizes.append(len(data))
    x, y = np.concatenate(ids_a), np.array(ids_b, np.int64)
    if not len(x):
        return [(0, 0, 0, 0, b"")] * len(texts), x
    ends_x, ends_y = np.cumsum(a.lengths[x]), np.cumsum(b.lengths[y])

    # The dictionary from ends to indexes of the second side, looked up with the
    # ends of the first; these ascend, so the common ones come out sorted.
    index_y = pc.index_in(pa.array(ends_x), pa.array(ends_y))
    stop_x, stop_y = np.flatnonzero(index_y.is_valid()) + 1, index_y.drop_null().to_numpy() + 1

    # Two tokens share bytes exactly where one of the two ends next, so every
    # end of either side closes one link.
    is_x, is_y = np.zeros(ends_x[-1] + 1, bool), np.zeros(ends_x[-1] + 1, bool)
    is_x[ends_x], is_y[ends_y] = True, True
    cuts = np.flatnonzero(is_x | is_y)
    is_x, is_y = is_x[cuts], is_y[cuts]
    pairs = x[np.cumsum(is_x) - is_x] << 32 | y[np.cumsum(is_y) - is_y]

    # Print the groups: tokens of the first side, then those of the second.
    lines = np.zeros(len(x) + len(y), np.uint64)
    before = lambda stops, others: np.repeat(others, np.diff(stops, prepend=0))
    lines[np.arange(len(x)) + before(stop_x, np.concatenate([[0], stop_y[:-1]]))] = a.printed(x, stop_x)
    lines[np.arange(len(y)) + before(stop_y, stop_x)] = b.printed(y, stop_y)
    printed = lines.tobytes().translate(None, b"\0")

    bounds = np.cumsum([0, *sizes])
    places = [np.searchsorted(ends, bounds, "right") for ends in (ends_x, ends_y, ends_x[stop_x - 1], cuts)]
    width = lambda side, ids, at: np.concatenate([[0], np.cumsum(side.widths[ids])])[at]
    at = (width(a, x, places[0]) + width(b, y, places[1])).tolist()
    # The sign after a text's last group is left out.
    groups = [printed[start:max(start, end - 1)] for start, end in zip(at, at[1:])]
    return list(zip(*(np.diff(place).tolist() for place in places), groups)), pairs


def _packed(links: np.ndarray, sizes: list[int]) -> bytes:
    """Positions of links in the list of pairs, each text's in ascending order
    and as differences, which compress well."""
    start = 0
    for size in sizes:
        links[start:start + size].sort()
        start += size
    return pa.compress(np.diff(links, prepend=np.int32(0)).tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, n_links: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(pa.decompress(data, 4 * n_links, "zstd", asbytes=True), np.int32))


def _chunks(batches: Iterator[pa.RecordBatch], byte_level: bytes, pieces: bytes, keep_groups: bool) -> Iterator[pa.RecordBatch]:
    a, b = _load(byte_level, pieces)
    schema = _arrow_chunks()
    number, size, docs, found = TaskContext.get().partitionId() << 32, 0, [], []

    def chunk() -> pa.RecordBatch:
        coded = pa.array(np.concatenate(found)).dictionary_encode()
        pairs, links = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        order = np.argsort(pairs)
        rank = np.empty(len(pairs), np.int32)
        rank[order] = np.arange(len(pairs), dtype=np.int32)
        return pa.RecordBatch.from_pylist([{
            "chunk": number, "docs": docs, "pairs": pairs[order], "times": np.bincount(links, minlength=len(pairs))[order],
            "links": _packed(rank[links], [doc["n_links"] for doc in docs])}], schema)

    def take(ids: list, texts: list[str]) -> None:
        figures, pairs = align(texts, a, b)
        found.append(pairs)
        for i, (n_a, n_b, n_groups, n_links, groups) in zip(ids, figures):
            digest = hashlib.sha256(groups).hexdigest() if n_a else ""
            docs.append({"id": i, "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links,
                         "groups_sha256": digest, "groups": groups if keep_groups else None})

    for batch in batches:
        ids, texts, length = [], [], 0
        for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(i)
            texts.append(text.as_py() or "")
            length += len(texts[-1])
            if length >= BATCH_CHARS:
                take(ids, texts)
                size += length
                ids, texts, length = [], [], 0
                if size >= CHUNK_CHARS:
                    yield chunk()
                    number, size, docs, found = number + 1, 0, [], []
        if ids:
            take(ids, texts)
            size += length
    if docs:
        yield chunk()


def _arrow_chunks() -> pa.Schema:
    whole = pa.int64()
    doc = pa.struct([("id", whole), ("n_a", whole), ("n_b", whole), ("n_groups", whole), ("n_links", whole),
                     ("groups_sha256", pa.string()), ("groups", pa.binary())])
    return pa.schema([("chunk", whole), ("docs", pa.list_(doc)), ("pairs", pa.list_(whole)), ("times", pa.list_(whole)),
                      ("links", pa.binary())])


def _scored(chunk: pa.Table, counts: pa.Table) -> pa.Table:
    """Each text's links weighed by the counts of their pairs."""
    counts = counts.sort_by("pair")
    times, usual = (counts[name].to_numpy() for name in ("count", "usual"))
    docs = chunk["docs"].combine_chunks().flatten()
    out = {name: docs.field(name) for name in docs.type.names}
    sizes = out["n_links"].to_numpy()
    links = _unpacked(chunk["links"][0].as_py(), int(sizes.sum()))
    ends = np.cumsum(sizes)
    total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values[links])])[np.concatenate([[0], ends])])
    return pa.table(out | {"n_best": total(usual.astype(np.int64)), "count_sum": total(times)})


def with_alignment(docs: DataFrame, byte_level_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text",
                   keep_groups: bool = False) -> DataFrame:
    """One row per document that says how the tokens of two tokenizers align.

    The first is a byte-level BPE (JSON file) that encodes a space and the
    text, the second a sentencepiece model that adds the space itself. Columns:
    the id; ``n_a`` and ``n_b`` tokens; ``n_groups``; ``n_links``; ``n_best``,
    the links whose pair is the most frequent one of its second id in the whole
    corpus, ties included; ``count_sum``, the corpus-wide counts of the pairs
    summed over the links; ``groups_sha256``; and ``groups`` with the groups as
    text (``a1,a2|b1;a3|b2``) if they are to be kept, else null.

    Missing and empty texts, and those that a tokenizer changes, have no
    tokens: all figures are 0 and the digest is empty. Every row gives a row,
    also repeated ones and those without an id. Other columns are not carried.
    """
    with open(byte_level_path, "rb") as file:
        byte_level = file.read()
    with open(pieces_path, "rb") as file:
        pieces = file.read()
    spark, path = docs.sparkSession, run_path(docs.sparkSession, "aligned-tokens")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts.mapInArrow(lambda batches: _chunks(batches, byte_level, pieces, keep_groups), _CHUNKS).write.parquet(path)
    chunks = spark.read.schema(_CHUNKS).parquet(path)

    found = chunks.select("chunk", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    counts = found.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("second", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    # At most one row per id of the second tokenizer.
    most = counts.groupBy("second").agg(F.max("count").alias("most"))
    counts = counts.join(F.broadcast(most), "second").select("pair", "count", (F.col("count") == F.col("most")).alias("usual"))
    answers = found.select(F.col("chunk").alias("asker"), "pair").join(counts, "pair")
    figures = f"id bigint, {_FIGURES}, n_best bigint, count_sum bigint"
    return (chunks.select("chunk", "docs", "links").groupBy("chunk").cogroup(answers.groupBy("asker"))
            .applyInArrow(_scored, figures).withColumnRenamed("id", id_col))


def document_token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer align in each document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents")
    aligned = with_alignment(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
