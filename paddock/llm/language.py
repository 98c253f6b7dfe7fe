"""Language identification by character n-grams.

A sparse multinomial logistic regression on TF-IDF weights of hashed character
n-grams, trained with follow-the-regularised-leader (FTRL-Proximal) under L1
and L2 penalties; a temperature fitted on rows kept out of training calibrates
its probabilities.  Document frequencies come from every labelled document,
the weights from a bounded sample of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from paddock.sources.tables import read_table

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
BITS = 14  # n-grams are hashed into 2**BITS features
ORDERS = (1, 2, 3)
CHUNK = 1 << 20
FEW = 20  # texts of a language, all of which are used for training if there are no more


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram occurs in a text, in lower case."""
    counts = np.zeros(1 << BITS, dtype=np.int64)
    text = text.lower()
    for at in range(0, len(text), CHUNK):
        part = text[at : at + CHUNK + ORDERS[-1] - 1]
        chars = np.frombuffer(part.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        code = np.zeros(len(chars), dtype=np.uint64)
        for n in range(1, ORDERS[-1] + 1):
            if n > len(chars):
                break
            code = (code[: len(chars) - n + 1] + chars[n - 1 :] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(29)
            if n in ORDERS:
                firsts = code[:CHUNK]  # n-grams that start in the overlap belong to the next chunk
                counts += np.bincount((firsts * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BITS), minlength=1 << BITS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the n-grams for each language, ready for scoring."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray  # features x languages
    bias: np.ndarray
    temperature: float

    def features(self, counts: np.ndarray) -> np.ndarray:
        """TF-IDF weights of length one; the term frequency is damped by a square root."""
        x = np.sqrt(counts) * self.idf
        return x / max(float(np.sqrt(x @ x)), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0
        p = softmax((self.features(gram_counts(text)) @ self.weights + self.bias) / self.temperature)
        best = int(np.argmax(p))
        return self.languages[best], float(p[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_ftrl(
    rows: Sequence[tuple[np.ndarray, np.ndarray, int]], features: int, classes: int, epochs: int = 3,
    alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of a multinomial logistic regression.

    ``rows`` holds (feature numbers, values, class).  Each weight has its own
    learning rate, and stays exactly 0 until its gradients outweigh ``l1``.
    """
    z = np.zeros((features + 1, classes))
    n = np.zeros_like(z)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        zs, ns = z[at], n[at]
        return np.where(np.abs(zs) <= l1, 0.0, -(zs - np.sign(zs) * l1) / ((beta + np.sqrt(ns)) / alpha + l2))

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for r in order.permutation(len(rows)):
            at, x, label = rows[r]
            at, x = np.append(at, features), np.append(x, 1.0)
            w = weights(at)
            p = softmax(x @ w)
            p[label] -= 1
            g = x[:, None] * p
            squares = n[at]
            z[at] += g - (np.sqrt(squares + g * g) - np.sqrt(squares)) / alpha * w
            n[at] = squares + g * g
    w = weights(slice(None))
    return w[:-1], w[-1]


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature at which the true classes of unseen rows are most likely."""
    if not len(labels):
        return 1.0
    options = np.geomspace(0.02, 20, 240)
    loss = [-np.log(np.maximum(softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in options]
    return float(options[int(np.argmin(loss))])


def document_frequencies(labelled: DataFrame, text: str) -> np.ndarray:
    """In how many documents each hashed n-gram occurs; the last value is the number of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << BITS) + 1, dtype=np.int64)
        for batch in batches:
            for t in batch.column(0).to_pylist():
                total[:-1] += gram_counts(t) > 0
                total[-1] += 1
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(total[at])], ["feature", "n"])

    parts = labelled.select(F.col(text).alias("text")).mapInArrow(run, "feature long, n long")
    out = np.zeros((1 << BITS) + 1, dtype=np.int64)
    for r in parts.groupBy("feature").agg(F.sum("n").alias("n")).collect():
        out[r["feature"]] = r["n"]
    return out


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", rows_per_language: int = 500) -> LanguageModel:
    """Learn the languages named in ``lang``.

    Rows with a NULL text or language are left out.  Document frequencies
    cover all others; ``rows_per_language`` different texts of each language, or
    all if it has fewer, give the weights, some of them the temperature.  They
    are chosen by a hash of the text, and no more than these reach the driver.
    Without any labelled row the model knows no language.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 1.0)
    frequency = document_frequencies(labelled, "text")
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1
    blank = LanguageModel(languages, idf, np.zeros((0, 0)), np.zeros(0), 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, values = [], []
            for t in batch.column(0).to_pylist():
                x = blank.features(gram_counts(t))
                at.append(np.flatnonzero(x).astype(np.int32))
                values.append(x[at[-1]].astype(np.float32))
            columns = [pa.array(at, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32())), batch.column(1)]
            yield pa.RecordBatch.from_arrays(columns, ["at", "x", "lang"])

    # Of each language the texts with the smallest hashes, each once however often it is repeated.
    hashed = labelled.withColumn("hash", F.xxhash64("text"))
    place = F.row_number().over(W.partitionBy("lang").orderBy("hash"))
    first = hashed.select("lang", "hash").distinct().withColumn("place", place).where(F.col("place") <= rows_per_language)
    chosen = hashed.join(F.broadcast(first.drop("place")), ["lang", "hash"]).dropDuplicates(["lang", "hash"]).select("text", "lang")
    sample = chosen.mapInArrow(run, "at array<int>, x array<float>, lang string").toPandas()
    rows = [(np.asarray(a), np.asarray(x), languages.index(y)) for a, x, y in zip(sample["at"], sample["x"], sample["lang"])]
    rows.sort(key=lambda r: (len(r[0]), r[2], r[0].tolist()[:50], float(r[1].sum())))  # tasks may answer in any order
    kept, learned = [], []
    for label in range(len(languages)):
        own = [r for r in rows if r[2] == label]
        kept += own[::5] if len(own) >= FEW else []
        # A language with few texts sees them several times, so that it isn't drowned out by the others.
        learned += own[1::5] + own[2::5] + own[3::5] + own[4::5] if len(own) >= FEW else own * -(-FEW // max(len(own), 1))
    weights, bias = train_ftrl(learned, 1 << BITS, len(languages))
    scores = np.array([x @ weights[at] + bias for at, x, _ in kept]).reshape(-1, len(languages))
    temperature = fit_temperature(scores, np.array([y for *_, y in kept], dtype=int))
    return LanguageModel(languages, idf, weights, bias, temperature)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred`` and ``score`` (its probability) added.

    Only the text is looked at, whole.  A NULL text or one without any letter
    gives ``und`` with score 0.  Columns of these names are replaced.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    rest = [c for c in docs.columns if c not in ("lang_pred", "score")]
    found = docs.select(*rest, predict(F.col(text)).alias("_found"))
    return found.select(*rest, "_found.lang_pred", "_found.score")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the three quarters that aren't held out."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = fit_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "text", "held_out"), model).drop("text")
