"""Finding and sanitising personal data, by pattern and by what gives it away.

Patterns find what must be protected: mail addresses, IP addresses, card and
phone numbers. Taking them out is not enough where other words still point to
them. How much a term says about a protected entity is estimated from the
corpus: the information that both share (how much oftener they stand together
than by chance) as a part of the information of the entity itself. It is 1 if
the term occurs with the entity only, and 0 if it says nothing. Terms beyond one
threshold are generalised, beyond a higher one removed.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import TERM_BYTES, broadcast_if_small, read_table
from tidewater.operators.ranking import stable
from tidewater.session import run_path

KINDS = ("email", "ip", "card", "phone")
#: Kinds of terms that give an entity away: what is removed and what is generalised.
REVEALS, HINTS = "reveals", "hints"
#: Share of an entity's information that a term gives away, from which it is removed or generalised.
REMOVE_FROM, GENERALISE_FROM = 0.95, 0.8
#: Characters on either side of an entity in which terms stand with it, and in
#: how many different surroundings they must do so. Copies share theirs.
REACH, MIN_SURROUNDINGS = 120, 3
#: Terms whose texts a worker counts before it passes the counts on.
COUNTED_TERMS = 500_000

# All take time in proportion to the text: a match starts at the start of its digits.
_AFTER_AT = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_BEFORE_AT = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NOT_DIGIT = re.compile(r"[^0-9]+")

_SPANS = "array<struct<start: int, kind: string, end: int>>"
_FOUND = f"struct<base: {_SPANS}, near: array<struct<entity: string, term: binary, around: bigint, first: boolean, start: int, end: int>>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for match in _AFTER_AT.finditer(text):
        at = match.start()
        before = text[max(done, text.rfind("@", done, at) + 1):at]
        size = len(before) - len(before.rstrip(_BEFORE_AT))
        if size:
            done = match.end()
            yield at - size, done


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    return (sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def entities(text: str) -> list[tuple[int, int, int, str]]:
    """Start, number of the kind, end and normal form of each entity, in that
    order. Matches of a kind don't overlap; those of different kinds may."""
    found = [(a, 0, b, text[a:b].lower()) for a, b in _emails(text)]
    for match in _IP.finditer(text):
        parts = match[0].split(".")
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in parts):
            found.append((match.start(), 1, match.end(), match[0]))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((match.start(), 2, match.end(), digits))
    for match in _PHONE.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if 10 <= len(digits) <= 15:
            found.append((match.start(), 3, match.end(), digits))
    return sorted(found)


def _terms_near(text: str, spans: list[tuple[int, int, int, str]]) -> Iterator[dict]:
    """The terms around each entity, those inside entities left out, and an
    entry with the empty term for the entity itself."""
    starts, seen = [span[0] for span in spans], set()
    for start, kind, end, value in spans:
        low, entity, terms = max(0, start - REACH), f"{kind} {value}", []
        for match in _TERM.finditer(text, low, end + REACH):
            a, b = match.span()
            inside = bisect_right(starts, b - 1)
            cut = a == low > 0 or b == end + REACH < len(text)  # maybe only a part of the word
            if not cut and not any(other[2] > a for other in spans[max(0, inside - len(KINDS)):inside]):
                terms.append((a, b, match[0].encode().lower()))
        closest = [term for a, _, term in terms if a < start][-2:] + [term for a, _, term in terms if a >= end][:2]
        around = int.from_bytes(hashlib.blake2b(b" ".join(closest), digest_size=8).digest(), "little", signed=True)
        for a, b, term in [(start, end, b""), *terms]:
            yield {"entity": entity, "term": term, "around": around, "first": (entity, term) not in seen, "start": a, "end": b}
            seen.add((entity, term))


def personal_data(text: Column) -> Column:
    """The entities of a text (``base``) and the terms near them (``near``)."""
    @F.arrow_udf(_FOUND)
    def found(texts: pa.Array) -> pa.Array:
        out = []
        for one in texts:
            text = one.as_py() or ""
            spans = entities(text)
            out.append({"base": [{"start": a, "kind": KINDS[kind], "end": b} for a, kind, b, _ in spans],
                        "near": list(_terms_near(text, spans))})
        whole, short = pa.int64(), pa.int32()
        base = pa.struct([("start", short), ("kind", pa.string()), ("end", short)])
        near = pa.struct([("entity", pa.string()), ("term", pa.binary()), ("around", whole), ("first", pa.bool_()), ("start", short), ("end", short)])
        return pa.array(out, pa.struct([("base", pa.list_(base)), ("near", pa.list_(near))]))

    return found(text)


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each term occurs, summed up as far as memory allows."""
    counts = Counter()

    def summed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["term", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(set((text.as_py() or b"").translate(TERM_BYTES).split()))
            if len(counts) > COUNTED_TERMS:
                yield summed()
                counts.clear()
    yield summed()


def disclosing_terms(near: DataFrame, texts: DataFrame, n_texts: int) -> DataFrame:
    """``entity`` and ``term`` pairs with the share of the entity's information
    that the term gives away (``disclosure``), from ``GENERALISE_FROM`` on."""
    together = near.groupBy("entity", "term", "around").agg(F.count_if("first").alias("n")).groupBy("entity", "term").agg(
        F.sum("n").alias("both"), F.count(F.lit(1)).alias("surroundings"))
    often = together.where(f"surroundings >= {MIN_SURROUNDINGS}")
    alone = often.where(F.octet_length("term") == 0).select("entity", F.col("both").alias("held"))
    pairs = stable(often.where(F.octet_length("term") > 0).join(alone, "entity"))
    counts = texts.select(F.col("text").cast("binary")).mapInArrow(_holders, "term binary, n bigint")
    known = counts.join(broadcast_if_small(stable(pairs.select("term").distinct())), "term").groupBy("term").agg(F.sum("n").alias("df"))
    # log(p(entity, term) / (p(entity) p(term))) / -log(p(entity))
    share = F.log(F.col("both") * n_texts / (F.col("held") * F.col("df"))) / F.log(n_texts / F.col("held"))
    return pairs.join(known, "term").select("entity", "term", share.alias("disclosure")).where(f"disclosure >= {GENERALISE_FROM}")


def private_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row: Column | None = None) -> DataFrame:
    """One row per document: its id, ``row``, the entities found (``base``) and
    with them the terms that give one of them away (``spans``), each with
    ``start``, ``kind`` and ``end`` in code points, in order of the start.

    A term is marked near the entity that it gives away, in every document that
    names it; a document without entities has no spans. Missing and empty texts
    have none. Repeated rows and rows without an id are documents of their own.
    ``row`` tells them apart; a column can be given for it.
    """
    row = F.monotonically_increasing_id() if row is None else row
    texts = docs.select(row.alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = stable(texts.select("row", "id", personal_data(F.col("text")).alias("found")).select("row", "id", "found.*"))
    near = found.select("row", F.inline("near"))
    disclosing = stable(disclosing_terms(near, texts, max(found.count(), 1)))
    kind = F.when(F.col("disclosure") >= REMOVE_FROM, REVEALS).otherwise(HINTS)
    marked = near.join(broadcast_if_small(disclosing), ["entity", "term"]).groupBy("row", "start", "end").agg(F.max(kind).alias("kind"))
    marked = marked.groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("terms"))
    order = lambda span: F.struct(span["start"], F.array_position(F.array(*map(F.lit, (*KINDS, REVEALS, HINTS))), span["kind"]), span["end"])
    compare = lambda a, b: F.when(order(a) < order(b), -1).when(order(a) > order(b), 1).otherwise(0)
    spans = F.when(F.col("terms").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "terms"), compare))
    return found.drop("near").join(marked, "row", "left").select(F.col("id").alias(id_col), "row", "base", spans.alias("spans"))


def sanitise(text: Column, spans: Column) -> Column:
    """The text without its spans: entities give way to their kind, terms that
    reveal an entity are removed, those that hint at one are generalised to
    ``[name]`` (with a capital letter), ``[number]`` or ``[word]``."""
    @F.arrow_udf("string")
    def clean(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist()):
            parts, done = [], 0
            for span in found or []:
                word = text[span["start"]:span["end"]]
                if span["start"] >= done:
                    form = "number" if word.isdigit() else "word" if word == word.lower() else "name"
                    parts += [text[done:span["start"]], "" if span["kind"] == REVEALS else f"[{form if span['kind'] == HINTS else span['kind']}]"]
                done = max(done, span["end"])
            out.append(text if text is None else "".join([*parts, text[done:]]))
        return pa.array(out, pa.string())

    return clean(text, spans)


def sanitised(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with personal data taken out of their texts; all columns
    and rows stay. Missing texts stay missing."""
    spark, path = docs.sparkSession, run_path(docs.sparkSession, "sanitised")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")).write.parquet(path)
    numbered = spark.read.parquet(path)
    texts = numbered.select("row", F.col("row").alias("doc_id"), F.col("doc")[text_col].alias("text"))
    spans = private_spans(texts, row=F.col("row")).select(F.col("doc_id").alias("of"), "spans")
    text = sanitise(F.col("doc")[text_col], F.col("spans"))
    return numbered.join(spans, F.col("row") == F.col("of")).select(F.col("doc").withField(text_col, text).alias("doc")).select("doc.*")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in each document."""
    printed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = private_spans(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(printed(F.col("base")), 256).alias("base_sha256"), printed(F.col("spans")).alias("spans"))
