"""Log-likelihood of whole documents under a gated recurrent language model.

Word counts come from all training documents.  The most frequent words have a
token of their own in the recurrent model, the more the larger the corpus.  All
others share tokens by a hash: such a word costs the model's probability of the
shared token, times the word's share in it by its count, so any text gets a
proper probability.  The model reads and predicts every word.

Training covers every training document once, in two rounds.  In each round
every task starts from the same weights and learns from its own documents;
the results are averaged by the number of tokens.  The state is carried
through each document, however long.

Tokens are words with A-Z lower-cased, then one end token per document.  Null
and empty texts are one end token.  Repeated rows are scored each on its own.
Rows without an id are scored and learned from.  With no training documents all
counts are 0 and the scores are still finite.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from math import isqrt, log, log10
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import recurrent
from tessera.llm.storage import stored
from tessera.llm.text import fold, lower_words, read, text_bytes

END = b"\n"  # never a word, as words hold no white space
KNOWN_WORDS = 200_000
SHARED_PART = 4  # one in so many classes holds shared tokens
BUFFER_TOKENS = 4_000_000
CHUNK = 4096
TOKENS_A_WEIGHT = 8  # in a training task, at least
MODEL = "chunk int, share int, tokens long, weights array<float>"
SCORED = (
    "row long, doc_id long, held_out boolean, n_tokens long, n_known long, known_log double, "
    "model_log double, outside_log double, word binary, times long"
)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, c) over all texts, the end token included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flushed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "c"])

        for batch in batches:
            for data in batch.column(0).to_pylist():
                counts.update(lower_words(data))
                counts[END] += 1
                if len(counts) > 500_000:
                    yield flushed()
                    counts.clear()
        if counts:
            yield flushed()

    return docs.select(text_bytes().alias("text")).mapInArrow(run, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


class Words:
    """The most frequent words with their counts; the first ones have a token each.

    ``masses`` has the count plus one half, summed over all words of each shared token's hash.
    """

    def __init__(self, rows: list, tokens: int, distinct: int, ends: int, side: int, masses: np.ndarray):
        self.rank = {bytes(r["word"]): k for k, r in enumerate(rows)}
        counts = np.array([r["c"] for r in rows], np.float64)
        self.logs = np.log10(counts + 0.5)
        self.shared = len(masses)
        self.first_shared = side * side - self.shared
        self.in_model = min(len(rows), self.first_shared - 1)
        self.tokens, self.ends = tokens, ends
        self.base_log = log10(tokens + 0.5 * (distinct + 1))
        inside = counts[: self.in_model]
        hashed = np.array([crc32(r["word"]) % self.shared for r in rows], np.int64)
        self.token = np.append(self.first_shared + hashed, 0).astype(np.int32)  # by rank; the last is for words without one
        self.token[: self.in_model] = np.arange(1, self.in_model + 1)
        masses = masses - np.bincount(hashed[: self.in_model], inside + 0.5, self.shared)
        self.shared_logs = np.log10(masses + 0.5)  # one half for words never seen
        self.frequency = np.zeros(side * side)
        self.frequency[0], self.frequency[1 : 1 + len(inside)], self.frequency[self.first_shared :] = ends, inside, masses

    def ranks(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.rank.get, words, repeat(-1)), np.int64, len(words))

    def steps(self, words: list[bytes], ranks: np.ndarray) -> np.ndarray:
        """The document as the model reads it: a token for every word, and the end."""
        tokens = np.append(self.token[ranks], np.int32(recurrent.END))
        outside = np.flatnonzero(ranks < 0)
        tokens[outside] = [self.first_shared + crc32(words[k]) % self.shared for k in outside.tolist()]
        return tokens


def frequent_words(counts: DataFrame, known_words: int = KNOWN_WORDS) -> Words:
    """The words above the least count that keeps them to ``known_words`` at most, or to the model's grid if that is larger."""
    total = counts.agg(F.sum("c").alias("tokens"), F.count("*").alias("distinct"), F.sum(F.when(F.col("word") == F.lit(END), F.col("c"))).alias("ends")).first()
    side = recurrent.grid_side(total["tokens"] or 0)
    words = counts.filter(F.col("word") != F.lit(END))
    least, held = 0, 0
    for r in words.groupBy("c").count().orderBy(F.desc("c")).collect():
        held += r["count"]
        if held > max(known_words, side * side):
            least = r["c"]
            break
    rows = sorted(words.filter(F.col("c") > least).collect(), key=lambda r: (-r["c"], r["word"]))
    masses = np.zeros(side * (side // SHARED_PART))
    for r in words.groupBy((F.crc32("word") % len(masses)).alias("at")).agg(F.sum(F.col("c") + 0.5).alias("mass")).collect():
        masses[r["at"]] = r["mass"]
    return Words(rows, total["tokens"] or 0, total["distinct"], total["ends"] or 0, side, masses)


def averaged(models: DataFrame, keys: list[str]) -> DataFrame:
    def run(group: pd.DataFrame) -> pd.DataFrame:
        mean = np.average(np.stack(group["weights"]), axis=0, weights=group["tokens"])
        return pd.DataFrame({"chunk": [group["chunk"].iloc[0]], "share": [group["share"].iloc[0]], "tokens": [group["tokens"].sum()], "weights": [mean.astype(np.float32)]})

    return models.groupBy(*keys).applyInPandas(run, MODEL)


def learn(docs: DataFrame, words: Words, weights: np.ndarray) -> np.ndarray:
    """Weights after every task has learned from its documents, averaged.

    The model grows with the corpus, so tasks take more documents each and
    what they send stays a small part of the input.
    """
    tasks = max(2 * docs.sparkSession.sparkContext.defaultParallelism, words.tokens // (TOKENS_A_WEIGHT * len(weights)))
    shares = isqrt(tasks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, held, size = recurrent.Trainer(weights), [], 0
        for batch in batches:
            for data in batch.column(0).to_pylist():
                split = lower_words(data)
                held.append(words.steps(split, words.ranks(split)))
                size += len(held[-1])
                if size > BUFFER_TOKENS:
                    recurrent.run_documents(trainer.weights, held, trainer)
                    held, size = [], 0
        recurrent.run_documents(trainer.weights, held, trainer)
        if trainer.tokens:
            chunks = [trainer.weights[k : k + CHUNK] for k in range(0, len(weights), CHUNK)]
            share = TaskContext.get().partitionId() % shares
            columns = [
                pa.array(range(len(chunks)), pa.int32()),
                pa.array([share] * len(chunks), pa.int32()),
                pa.array([trainer.tokens] * len(chunks), pa.int64()),
                pa.array(chunks, pa.list_(pa.float32())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["chunk", "share", "tokens", "weights"])

    models = docs.select(text_bytes().alias("text")).coalesce(tasks).mapInArrow(run, MODEL)
    rows = averaged(averaged(models, ["chunk", "share"]), ["chunk"]).orderBy("chunk").toArrow()
    return rows["weights"].combine_chunks().flatten().to_numpy() if len(rows) else weights


def score_documents(docs: DataFrame, words: Words, weights: np.ndarray) -> DataFrame:
    """One row per document, and one for each word of it that is not among the frequent ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        types = [pa.int64(), pa.int64(), pa.bool_(), *[pa.int64()] * 2, *[pa.float64()] * 3, pa.binary(), pa.int64()]
        names = [c.split()[0] for c in SCORED.split(", ")]
        documents: list[tuple] = []
        steps: list[np.ndarray] = []
        size = 0

        def table(columns: dict) -> pa.RecordBatch:
            n = len(columns["row"])
            return pa.RecordBatch.from_arrays([pa.array(columns[c], t) if c in columns else pa.nulls(n, t) for c, t in zip(names, types, strict=True)], names=names)

        def scored() -> pa.RecordBatch:
            logs = recurrent.run_documents(weights, steps) / log(10)
            fields = ["row", "doc_id", "held_out", "n_tokens", "n_known", "known_log", "outside_log"]
            return table(dict(zip(fields, zip(*documents), strict=True)) | {"model_log": logs})

        for batch in batches:
            rare = {"row": [], "word": [], "times": []}
            for doc_id, held_out, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                row += 1
                split = lower_words(data)
                ranks = words.ranks(split)
                known = ranks[ranks >= 0]
                logs = words.logs[known]
                steps.append(words.steps(split, ranks))
                shared = steps[-1][steps[-1] >= words.first_shared] - words.first_shared
                outside = logs[known >= words.in_model].sum() - words.shared_logs[shared].sum()
                documents.append((row, doc_id, held_out, len(split) + 1, len(known) + (words.ends > 0), logs.sum() + log10(words.ends + 0.5), outside))
                size += len(steps[-1])
                times = Counter(split[k] for k in np.flatnonzero(ranks < 0).tolist())
                rare["row"] += [row] * len(times)
                rare["word"] += times.keys()
                rare["times"] += times.values()
                if size > BUFFER_TOKENS:
                    yield scored()
                    documents, steps, size = [], [], 0
            if rare["row"]:
                yield table(rare)
        if documents:
            yield scored()

    held_out = F.coalesce(fold("doc_id", 5) == 1, F.lit(False))
    return docs.select("doc_id", held_out.alias("held_out"), text_bytes().alias("text")).mapInArrow(run, SCORED)


def likelihoods(docs: DataFrame) -> DataFrame:
    """Counts, the unigram score and the model's log10 probability of every text.

    Documents whose id falls in fold 1 of 5 are held out: nothing is learned from them.
    """
    part = F.coalesce(fold("doc_id", 5), F.lit(0))
    counts = stored(count_words(docs.filter(part != 1)), "word-counts")
    words = frequent_words(counts)
    weights = recurrent.first_weights(words.frequency)
    weights = learn(docs.filter(part == 2), words, weights)
    weights = learn(docs.filter(part.isin(0, 3, 4)), words, weights)
    rows = stored(score_documents(docs, words, weights), "scored-documents")
    c = F.coalesce("c", F.lit(0))
    rare = (
        rows.filter("word is not null").select("row", "word", "times").join(counts, "word", "left").groupBy("row")
        .agg(F.sum(F.col("times") * F.log10(c + 0.5)).alias("rare_log"), F.sum(F.when(c > 0, F.col("times")).otherwise(0)).alias("rare_known"))
    )
    rare_log, rare_known = F.coalesce("rare_log", F.lit(0.0)), F.coalesce("rare_known", F.lit(0))
    return rows.filter("word is null").drop("word", "times").join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + rare_known).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("known_log") + rare_log - F.col("n_tokens") * words.base_log).alias("base_score"),
        (F.col("model_log") + F.col("outside_log") + rare_log).alias("score"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document."""
    return likelihoods(read(spark, folder, "documents"))
