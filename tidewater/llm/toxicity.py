"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and
digits that stand for letters become plain letters, everything else becomes a
space. One Aho-Corasick pass then finds all terms of the lexicon, whole words
and word beginnings; set phrases in which a term is harmless cancel it. The
weight found is set against the length of the text.

The weights, and how weight and length make a score, are learned from a
bounded sample of labelled documents. Only texts are inputs.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import read_table, whole_text

# Letters of other scripts that look like Latin ones, and the letters they pass for.
LOOKALIKES = "аесорхуіјѕԁһкмтвнαοερτυνικ", "aecopxyijsdhkmtbhaoeptuvik"
# Digits and signs that stand for letters.
STAND_INS = "013457@$", "oieastas"
# Insults counted before any labels are seen.
INSULTS = ("bastard", "clown", "disgusting", "dumbass", "idiot", "imbecile", "jerk", "loser", "moron", "pathetic",
           "retard", "scum", "stupid", "trash", "vermin", "worthless")
# Phrases in which a term is harmless.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "class clown", "idiot proof")
INSULT_WEIGHT = 3.0


def _fold_table() -> dict[int, str]:
    table = {i: " " for i in range(128) if not chr(i).isalpha()}
    for shown, meant in (LOOKALIKES, STAND_INS):
        table |= {ord(a): b for a, b in zip(shown, meant)}
    return table


FOLD = _fold_table()


def folded(text: str) -> str:
    """The words of a text with single spaces before, between and after them."""
    return f" {' '.join(text.lower().translate(FOLD).split())} "


def fold_text(text: str | Column) -> Column:
    @F.arrow_udf("string")
    def fold(texts: pa.Array) -> pa.Array:
        return pa.array((folded(one.as_py() or "") for one in texts), pa.string())

    return fold(text)


def lexicon_weight(text: Column, lexicon: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS) -> Column:
    """``weight`` found in a text and its ``words``.

    A term of the lexicon starts with a space; one that also ends with a space
    is a whole word, another the beginning of words. Of terms that start at
    one place the heaviest counts.
    """
    terms = list(lexicon.items())

    @F.arrow_udf("struct<weight: double, words: bigint>")
    def found(texts: pa.Array) -> pa.Array:
        machine = ahocorasick.Automaton()
        for term, weight in terms:
            machine.add_word(term, (len(term), weight))
        for phrase in exceptions:
            machine.add_word(f" {phrase} ", (len(phrase) + 2, None))
        if len(machine):
            machine.make_automaton()
        weights, words = [], []
        for one in texts:
            text = folded(one.as_py() or "")
            at: dict[int, float] = {}
            harmless = []
            for end, (size, weight) in machine.iter(text) if len(machine) else ():
                start = end - size + 1
                if weight is None:
                    harmless.append((start, end))
                elif weight > at.get(start, 0.0):
                    at[start] = weight
            for start, end in harmless:
                for place in range(start, end):
                    at.pop(place, None)
            weights.append(sum(at.values()))
            words.append(text.count(" ") - 1 if len(text) > 2 else 0)
        return pa.StructArray.from_arrays([pa.array(weights, pa.float64()), pa.array(words, pa.int64())],
                                          ["weight", "words"])

    return found(text)


def _terms(docs: DataFrame) -> DataFrame:
    """Each document's terms: its words, and their first four and five letters,
    with the word before them."""
    words = F.split(F.trim(fold_text("text")), " ")
    pairs = docs.select("doc_id", words.alias("_words")).select(
        "doc_id", F.explode(F.zip_with(F.concat(F.array(F.lit("")), "_words"), "_words",
                                       lambda a, b: F.struct(a.alias("before"), b.alias("word")))).alias("_pair"))
    word = F.col("_pair.word")
    terms = F.array(F.concat(F.lit(" "), word, F.lit(" ")),
                    F.when(F.length(word) > 5, F.concat(F.lit(" "), F.left(word, F.lit(5)))),
                    F.when(F.length(word) > 4, F.concat(F.lit(" "), F.left(word, F.lit(4)))))
    return (pairs.where(F.length(word) > 2).select("doc_id", "_pair.before", F.explode(terms).alias("term"))
            .where("term is not null"))


def learn_lexicon(toxic: DataFrame, clean: DataFrame, min_support: float = 0.007, min_weight: float = 2.0,
                  max_terms: int = 20_000) -> dict[str, float]:
    """Terms of ``toxic`` documents that ``clean`` ones seldom hold, with their
    log odds as weights. Their support must be ``min_support`` of the toxic
    documents, and three.

    A term's support is the number of documents or of words before it,
    whichever is smaller: a passage copied from text to text has many
    documents but one context.
    """
    n_toxic, n_clean = toxic.count(), clean.count()
    support = F.least(F.count_distinct("doc_id"), F.count_distinct("before"))
    seen = _terms(toxic).groupBy("term").agg(support.alias("toxic")).where(F.col("toxic") >= max(3, min_support * n_toxic))
    against = _terms(clean).select("term", "doc_id").join(seen.select("term"), "term", "left_semi")
    against = against.groupBy("term").agg(F.count_distinct("doc_id").alias("clean"))
    odds = (F.log((F.col("toxic") + 0.5) / (n_toxic + 1.0))
            - F.log((F.coalesce("clean", F.lit(0)) + 0.5) / (n_clean + 1.0)))
    rows = (seen.join(against, "term", "left").select("term", odds.alias("weight"))
            .orderBy(F.desc("weight"), "term").limit(max_terms).collect())
    lexicon = {f" {word} ": INSULT_WEIGHT for word in INSULTS} | {r.term: r.weight for r in rows}
    return {term: weight for term, weight in lexicon.items() if weight >= min_weight}


def _signals(weight, words, log, when):
    """What a score is made of: the weight, the weight by length, and whether there is any."""
    return log(1.0 + weight), log(1.0 + 100.0 * weight / (words + 20.0)), when(weight)


def fit_score(weight: np.ndarray, words: np.ndarray, toxic: np.ndarray, penalty: float = 1.0) -> list[float]:
    """Coefficients of a logistic regression on the signals, by Newton steps."""
    x = np.column_stack([*_signals(weight, words, np.log, lambda w: (w > 0).astype(float)), np.ones(len(words))])
    beta, keep = np.zeros(x.shape[1]), np.diag([penalty] * (x.shape[1] - 1) + [0.01])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (toxic - p) - keep @ beta
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + keep, slope)
    return beta.tolist()


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 24_000) -> tuple[dict[str, float], list[float]]:
    """Lexicon and score coefficients from ``labels`` (``doc_id``, ``toxic``).

    At most ``max_labelled`` labelled documents are used, chosen by a hash of
    their ids: three quarters for the lexicon, the others for the score.
    Without labels of both kinds only the built-in insults count.
    """
    order = F.xxhash64(F.lit(3), F.col("doc_id"))
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic", order.alias("_order"))
    chosen = chosen.orderBy("_order", "doc_id").limit(max_labelled)
    sample = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id").cache()
    learn, check = sample.where("pmod(_order, 4) > 0"), sample.where("pmod(_order, 4) = 0")
    lexicon = learn_lexicon(learn.where("toxic = 1"), learn.where("toxic = 0"))
    rows = check.select(lexicon_weight(F.col("text"), lexicon).alias("w"), "toxic").select("w.*", "toxic").collect()
    sample.unpersist()
    seen = np.array([tuple(r) for r in rows], float).reshape(-1, 3)
    if len(set(seen[:, 2])) < 2:
        return lexicon, [1.0, 1.0, 0.0, -4.0]
    return lexicon, fit_score(seen[:, 0], seen[:, 1], seen[:, 2])


def with_toxicity(docs: DataFrame, labels: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``toxicity``, from 0 to 1, to documents; ``labels`` teach it.

    Every text is scored whole; a missing or empty one gets the score of a
    text without any terms. Copies get equal scores. Other columns stay; an
    input column named ``toxicity`` is replaced.
    """
    lexicon, beta = learn_toxicity(docs.withColumn("text", F.col(text_col)), labels)
    signals = _signals(F.col("_found.weight"), F.col("_found.words"), F.log, lambda w: (w > 0).cast("double"))
    logit = sum((F.lit(b) * s for b, s in zip(beta, signals)), F.lit(beta[-1]))
    return (docs.withColumn("_found", lexicon_weight(whole_text(text_col), lexicon))
            .withColumn("toxicity", 1 / (1 + F.exp(-logit))).drop("_found"))


def may_teach(id_col: str = "doc_id") -> Column:
    """Labels with a remainder of 2 are held out to measure the score."""
    return F.crc32(F.col(id_col).cast("string")) % 4 != 2


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(may_teach())
    return with_toxicity(docs, labels).select("doc_id", (~may_teach()).alias("held_out"), F.col("toxicity").alias("score"),
                                              (F.col("toxicity") >= threshold).cast("int").alias("predicted"))
