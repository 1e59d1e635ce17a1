"""Byte-level BPE encoding and decoding with a given table of merge ranks.

Texts repeat their words, so a batch of texts is encoded as a corpus: the
merges are replayed in rank order on its distinct words, all at once. Words of
usual length are the rows of a matrix, in which each step merges the pair of
lowest rank in every row. Longer ones are laid end to end, with an index from
token pair to positions: a merge visits only the positions of its pair and
re-indexes only their neighbours. Words already met by the same worker are
looked up.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import read_table, whole_text

# How the texts are split before merging; merges never cross a match. All
# character classes stand in brackets, so that ranges can take their place.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"""
CHUNK_CHARS = 1_000_000
KNOWN_WORDS = 400_000
#: Words of up to so many bytes share a matrix; longer ones take the index of pairs.
WIDTHS = (6, 9, 13, 20, 40)
NO_RANK = np.iinfo(np.int32).max


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Each line of a rank file holds a token in base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, rank_file.splitlines()))}


@cache
def splitter() -> Callable[[str], list[str]]:
    """Finds the matches of SPLIT in a text.

    The standard engine is several times as fast as ``regex``, as it looks
    characters up in a table. It has no Unicode classes, so they are written
    out as ranges of the basic plane; texts with characters beyond it take
    ``regex``.
    """
    plane, basic = "".join(map(chr, range(1 << 16))), SPLIT
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        runs = regex.findall(f"[{name}]+", plane)
        basic = basic.replace(name, "".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in runs))
    quick, full = re.compile(basic).findall, regex.compile(SPLIT).findall
    return lambda text: (quick if len(text.encode("utf-16-le")) == 2 * len(text) else full)(text)


def laid_out(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given pieces of ``data`` end to end, and where each begins, then the end."""
    lengths = lengths[pieces]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return data[np.arange(ends[-1]) + np.repeat(starts[pieces] - ends[:-1], lengths)], ends


def cut(data: bytes, at: np.ndarray) -> list[bytes]:
    at = at.tolist()
    return [data[a:b] for a, b in zip(at, at[1:])]


class MergeReplay:
    """Encodes lists of words; holds the words of earlier lists, up to a bound."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # Words that are one token, as far as a token is text by itself.
        self.whole = {token.decode(): rank.to_bytes(4, "little") for token, rank in ranks.items()
                      if token.decode(errors="ignore").encode() == token}
        self.ids = np.array([ranks[bytes([i])] for i in range(256)])
        # The rank of every pair of tokens that makes a token, by the pair's key.
        self.pairs = {ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank for token, rank in ranks.items()
                      for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks}
        self.first = np.array([self.pairs.get(a << 32 | b, -1) for a in self.ids.tolist() for b in self.ids.tolist()])
        self.keys = np.array([*sorted(self.pairs), np.iinfo(np.int64).max])
        self.merged = np.array([*map(self.pairs.get, self.keys[:-1].tolist()), NO_RANK], np.int32)
        # The bytes of all tokens end to end, and where each begins.
        self.data = np.frombuffer(b"".join(self.tokens.values()), np.uint8)
        self.lengths, self.starts = np.zeros((2, max(self.tokens) + 1), np.int64)
        self.lengths[list(self.tokens)] = sizes = [*map(len, self.tokens.values())]
        self.starts[list(self.tokens)] = np.cumsum(sizes) - sizes
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str], split) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        distinct = defaultdict(count().__next__)  # numbered as they come
        words = [np.fromiter(map(distinct.__getitem__, split(text)), np.int64) for text in texts]
        if len(self.known) > KNOWN_WORDS // 2:
            # Words met again since the last time move on; the others are forgotten.
            self.older, self.known = self.known, {}
        known, older, rest = self.known, self.older, []
        for word in distinct:
            if word not in known:
                ids = older.get(word) or self.whole.get(word)
                if ids is None:
                    rest.append(word)
                else:
                    known[word] = ids
        data = [word.encode() for word in rest]
        sizes, low = np.array([*map(len, data)]), 0
        for width in (*WIDTHS, np.inf):
            some = np.flatnonzero((sizes > low) & (sizes <= width)).tolist()
            if some:
                replay = self.replay if width < np.inf else self.replay_long
                known.update(zip(map(rest.__getitem__, some), replay([*map(data.__getitem__, some)])))
            low = width
        found = [*map(known.__getitem__, distinct)]
        lengths = np.array([*map(len, found)], np.int64) // 4
        ids, ends = laid_out(np.frombuffer(b"".join(found), "<u4"), np.cumsum(lengths) - lengths, lengths, np.concatenate(words))
        return cut(ids.tobytes(), 4 * ends[np.cumsum([0, *map(len, words)])])

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of pairs of tokens; a missing token is -1 and has none."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.merged[at], NO_RANK)

    def replay(self, words: list[bytes]) -> list[bytes]:
        """Merges words of similar length: a row each, one merge a row and step."""
        sizes = np.array([len(word) for word in words])
        inside = np.arange(sizes.max()) < sizes[:, None]
        done = np.full(inside.shape, -1, np.int32)
        codes = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        done[inside] = self.ids[codes]
        ranks = np.full(inside.shape, NO_RANK, np.int32)
        first = np.append(self.first[codes[:-1] * 256 + codes[1:]], -1)
        first[np.cumsum(sizes) - 1] = -1
        ranks[inside] = np.where(first < 0, NO_RANK, first)
        ids, row = done.copy(), np.arange(len(words))
        while len(row):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(row)), at]
            more = best < NO_RANK
            if not more.all():
                done[row[~more]] = -1
                done[row[~more], :ids.shape[1]] = ids[~more]
                ids, ranks, row, at, best = ids[more], ranks[more], row[more], at[more], best[more]
            if not len(row):
                break
            # The pair's first place takes the merged token, its second one goes.
            every, stay = np.arange(len(row)), np.ones(ids.shape, bool)
            ids[every, at], stay[every, at + 1] = best, False
            ids, ranks = (part[stay].reshape(len(row), -1) for part in (ids, ranks))
            last = ids.shape[1] - 1
            ranks[every, at] = np.where(at < last, self.ranks_of(best, ids[every, np.minimum(at + 1, last)]), NO_RANK)
            some = np.flatnonzero(at)
            ranks[some, at[some] - 1] = self.ranks_of(ids[some, at[some] - 1], best[some])
        alive = done >= 0
        return cut(done[alive].astype("<u4").tobytes(), 4 * np.cumsum([0, *alive.sum(axis=1)]))

    def decode(self, packed: list[bytes]) -> list[bytes]:
        """The bytes that each list of packed ids stands for."""
        data, ends = laid_out(self.data, self.starts, self.lengths, np.frombuffer(b"".join(packed), "<u4"))
        return cut(data.tobytes(), ends[np.cumsum([0, *(len(one) // 4 for one in packed)])])

    def replay_long(self, words: list[bytes]) -> list[bytes]:
        get, data = self.pairs.get, b"".join(words)
        ends = np.cumsum([len(w) for w in words])
        after, before = list(range(1, len(data) + 1)), list(range(-1, len(data) - 1))
        for end in ends.tolist():
            after[end - 1] = -1
            if end < len(data):
                before[end] = -1
        codes = np.frombuffer(data, np.uint8).astype(np.int64)
        pairs = np.append(self.first[codes[:-1] * 256 + codes[1:]], -1)
        pairs[ends - 1] = -1
        ids, current = self.ids[codes].tolist(), pairs.tolist()
        at = np.flatnonzero(pairs >= 0)
        at = at[np.argsort(pairs[at], kind="stable")]
        found, starts = np.unique(pairs[at], return_index=True)
        # The pair's rank stands for the pair: both say which token a merge makes.
        at, starts = at.tolist(), [*starts.tolist(), len(at)]
        index = {rank: at[a:b] for rank, a, b in zip(found.tolist(), starts, starts[1:])}
        queue = found.tolist()
        while queue:
            rank = heappop(queue)
            where = sorted(index.pop(rank))
            for done, i in enumerate(where, 1):
                if current[i] != rank:
                    continue  # an earlier merge took one of the two
                j = after[i]
                right, left = after[j], before[i]
                ids[i], ids[j], current[i], current[j], after[i] = rank, -1, -1, -1, right
                lower = False
                if right >= 0:
                    before[right] = i
                    new = get(rank << 32 | ids[right], -1)
                    if new >= 0:
                        current[i] = new
                        lower = new < rank
                        if new in index:
                            index[new].append(i)
                        else:
                            index[new] = [i]
                            heappush(queue, new)
                if left >= 0:
                    current[left] = new = get(ids[left] << 32 | rank, -1)
                    if new >= 0:
                        lower = lower or new < rank
                        if new in index:
                            index[new].append(left)
                        else:
                            index[new] = [left]
                            heappush(queue, new)
                if lower:  # a new pair goes first; come back for the others
                    if done < len(where):
                        index[rank] = where[done:]
                        heappush(queue, rank)
                    break
        packed = np.array(ids)
        alive = packed >= 0
        ids = packed[alive].astype("<u4").tobytes()
        cuts = (4 * np.cumsum(alive)[ends - 1]).tolist()
        return [ids[a:b] for a, b in zip([0, *cuts], cuts)]


def chunks(values: pa.Array, size: int) -> Iterator[list]:
    """The values in lists that end once they hold more than ``size`` characters or bytes."""
    chunk, held = [], 0
    for one in values:
        chunk.append(one.as_py())
        held += len(chunk[-1] or "")
        if held > size:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


_encoders: dict[bytes, MergeReplay] = {}


def _encoder(rank_file: bytes) -> MergeReplay:
    """One encoder per worker process, kept between tasks."""
    if rank_file not in _encoders:
        _encoders.clear()
        _encoders[rank_file] = MergeReplay(parse_ranks(rank_file))
    return _encoders[rank_file]


def encode(text: Column, rank_file: bytes) -> Column:
    """Token ids of a text, packed as little-endian unsigned 32-bit integers.
    A missing text gives null, an empty one no ids."""
    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        encoder, split, out = _encoder(rank_file), splitter(), []
        for chunk in chunks(texts, CHUNK_CHARS):
            out += encoder.encode([one or "" for one in chunk], split)
        return pa.array(out, pa.binary())

    return F.when(text.isNotNull(), ids(text))


def decode(ids: Column, rank_file: bytes) -> Column:
    """The bytes that packed token ids stand for."""
    @F.arrow_udf("binary")
    def data(packed: pa.Array) -> pa.Array:
        encoder, out = _encoder(rank_file), []
        for chunk in chunks(packed, CHUNK_CHARS):
            out += encoder.decode([one or b"" for one in chunk])
        return pa.array(out, pa.binary())

    return F.when(ids.isNotNull(), data(ids))


def with_tokens(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """Adds ``token_ids`` (packed), ``n_tokens`` and ``decoded``, the bytes
    that decoding the ids gives.

    A missing text is encoded as the empty one, which has no tokens. Other
    columns stay; input columns named like the added ones are replaced. The
    rank file is read here and sent to the workers, which need not see it.
    """
    with open(ranks_path, "rb") as file:
        rank_file = file.read()
    return (docs.withColumn("token_ids", encode(whole_text(text_col), rank_file))
            .withColumns({"n_tokens": (F.octet_length("token_ids") / 4).cast("long"),
                          "decoded": decode(F.col("token_ids"), rank_file)}))


def document_tokens(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of each document."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_tokens(docs, ranks_path).select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                                                F.sha2("decoded", 256).alias("decoded_sha256"))
