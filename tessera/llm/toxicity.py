"""Toxicity of whole texts, judged after disguised spellings are restored.

A word counts both as written and as restored, as "hello" may be either.

1. Character trigrams of all documents make the language model of the channel
   that restores disguised words (see deobfuscation).
2. Words and word beginnings are counted in labelled documents; those that are
   clearly more frequent in toxic ones, or in others, become features.
3. A logistic regression on these features gives the score.

Labels are learned from at most ``fit_rows`` documents, drawn by a hash of
their ids, none of them from fold 0 of 5.  Only text is an input of the score.
Null and empty texts get the score of a text without features.  Repeated rows
are scored each on its own.  Without labels of both kinds every score is 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.deobfuscation import LETTERS, Channel, trigram_counts
from tessera.llm.text import fold, free_name, read, text_bytes

FIT_ROWS = 20_000
MOST_FEATURES = 5_000
BEGINNINGS = (4, 5)
EDGES = ".,;:!?\"'()[]{}*%&$#|<>-_ "


def letter_model(docs: DataFrame) -> Channel:
    """The channel's language model, from every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS**3, np.int64)
        for batch in batches:
            for data in batch.column(0).to_pylist():
                if data and len(data) > 2:
                    total += trigram_counts(data)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["trigram", "n"])

    rows = docs.select(text_bytes().alias("text")).mapInArrow(run, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(LETTERS**3)
    for r in rows:
        counts[r["trigram"]] = r["n"]
    return Channel(counts)


class Scorer:
    """Features of a text and their weights."""

    def __init__(self, channel: Channel):
        self.channel, self.weights, self.base = channel, {}, -np.inf
        self.known: dict[str, tuple[str, ...]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def word_features(self, word: str) -> tuple[str, ...]:
        if (found := self.known.get(word)) is None:
            readings = dict.fromkeys(w for part in (word, *self.channel.restore(word).split()) if (w := part.strip(EDGES)))
            found = tuple(f for w in readings for f in (w, *(w[:n] + "*" for n in BEGINNINGS if len(w) >= n)))
            if self.weights:
                found = tuple(f for f in found if f in self.weights)
            if len(self.known) > 300_000:
                self.known.clear()
            self.known[word] = found
        return found

    def features(self, data: bytes | None) -> set[str]:
        words = self.channel.restored_words((data or b"").decode(errors="replace"))
        return {f for w in words for f in self.word_features(w)}

    def score(self, data: bytes | None) -> float:
        total = self.base + sum(self.weights.get(f, 0.0) for f in self.features(data))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def telling_features(sample: DataFrame, scorer: Scorer) -> list[str]:
    """Features whose share differs clearly between toxic and other texts, the clearest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for toxic, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts.update((f, toxic) for f in scorer.features(data))
            names, kinds = zip(*counts) if counts else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(kinds, pa.int32()), pa.array(counts.values(), pa.int64())], names=["feature", "toxic", "n"])

    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return []
    n = lambda kind: F.sum(F.when(F.col("toxic") == kind, F.col("n")).otherwise(0))
    counted = sample.mapInArrow(run, "feature string, toxic int, n long").groupBy("feature").agg(n(1).alias("bad"), n(0).alias("good"))
    bad, good = F.col("bad") / size[1], F.col("good") / size[0]
    deviation = (bad - good) / F.sqrt((bad + 1 / size[1]) / size[1] + (good + 1 / size[0]) / size[0])
    clear = counted.filter("bad + good >= 3").withColumn("clear", F.abs(deviation)).filter("clear > 3")
    return [r["feature"] for r in clear.orderBy(F.desc("clear"), "feature").limit(MOST_FEATURES).collect()]


def fit_regression(rows: list[tuple[int, list[int]]], width: int, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and base of a logistic regression on sets of feature numbers."""
    y = np.array([label for label, _ in rows], np.float64)
    row = np.repeat(np.arange(len(rows)), [len(f) for _, f in rows])
    column = np.array([k for _, f in rows for k in f], np.int64)
    w, base = np.zeros(width), np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6))
    seen = np.bincount(column, minlength=width) + 5.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(base + np.bincount(row, w[column], len(rows)), -30, 30)))
        w -= 1.5 * (np.bincount(column, (p - y)[row], width) + 0.1 * w) / seen
        base -= 1.5 * (p - y).mean()
    return w, float(base)


def fit_scorer(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Scorer:
    """Learn from labels (doc_id, toxic) outside fold 0."""
    scorer = Scorer(letter_model(docs))
    usable = labels.filter(F.col("toxic").isin(0, 1) & (fold("doc_id", 5) != 0)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    sample = docs.select("doc_id", text_bytes().alias("text")).join(F.broadcast(drawn), "doc_id").select("toxic", "text").persist()
    names = telling_features(sample, scorer)
    if names:
        number = {f: k for k, f in enumerate(names)}

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [sorted(number[f] for f in scorer.features(t) if f in number) for t in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], names=["toxic", "features"])

        rows = [(r["toxic"], r["features"]) for r in sample.mapInArrow(run, "toxic int, features array<int>").collect()]
        weights, scorer.base = fit_regression(rows, len(names))
        scorer.weights = dict(zip(names, weights.tolist(), strict=True))
        scorer.known = {}
    sample.unpersist()
    return scorer


def toxicity(scorer: Scorer, text: str = "text") -> Column:
    """Probability that each text is toxic."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(map(scorer.score, texts.to_pylist()), pa.float64())

    return F.arrow_udf(run, "double").asNondeterministic()(text_bytes(text))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; ``held_out`` marks those that no label was learned from."""
    docs = read(spark, folder, "documents")
    scorer = fit_scorer(docs, read(spark, folder, "labels"))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), toxicity(scorer).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_civil(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not judged toxic, with their columns as they were."""
    scorer = fit_scorer(docs, labels)
    name = free_name(docs, "toxicity")
    return docs.withColumn(name, toxicity(scorer)).filter(F.col(name) < 0.5).drop(name)
