"""Token totals kept current by changes.

Totals by source, language and tokenizer version are sums, so a change only
adds or takes away: an insert adds a document's tokens, a delete takes them
away, and a revised count does both.  Each batch of changes is summed and
written once under its own name.  Committing a batch again changes nothing, so
a job that was stopped is simply run again.  The totals are the sum over all
batches, and groups without documents drop out.

Null sources and languages are groups of their own, and so are null tokenizer
versions.  A null count is 0 tokens.  Repeated rows are separate changes.
"""

from __future__ import annotations

import base64
import os
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import text_bytes
from tessera.sources import files

KEYS = ["source", "lang", "tokenizer"]
#: The vocabulary's own pattern for cutting text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


@cache
def encoding(ranks: bytes):
    import tiktoken

    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def token_count(vocabulary: str, text: str = "text", folder: str | None = None) -> Column:
    """Tokens of each text under a byte-pair vocabulary file of ranks; 0 for a null text.

    ``folder`` defaults to the environment's TOKENIZER_DIR.  The file is read
    where the query is planned and travels with the tasks.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], vocabulary), "rb") as f:
        ranks = f.read()

    def run(texts: pa.Array) -> pa.Array:
        own = encoding(ranks)
        return pa.array([len(own.encode_ordinary((t or b"").decode(errors="replace"))) for t in texts.to_pylist()], pa.int64())

    return F.arrow_udf(run, "long")(text_bytes(text))


def signed_totals(changes: DataFrame) -> DataFrame:
    """What a batch adds to each total.

    ``changes`` has source, lang, tokenizer, kind (insert, delete or revise),
    n_tokens and, for a revision, old_tokens.
    """
    new, old = F.coalesce("n_tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    documents = F.when(F.col("kind") == "insert", 1).when(F.col("kind") == "delete", -1).when(F.col("kind") == "revise", 0)
    tokens = F.when(F.col("kind") == "insert", new).when(F.col("kind") == "delete", -new).when(F.col("kind") == "revise", new - old)
    unknown = F.raise_error(F.concat(F.lit("unknown kind of change: "), F.coalesce("kind", F.lit("null"))))
    return changes.groupBy(*KEYS).agg(
        F.sum(F.coalesce(documents, unknown.cast("int"))).cast("long").alias("documents"), F.sum(tokens).cast("long").alias("tokens")
    )


class TokenTotals:
    """A table of batches in a shared folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def batches(self) -> list[str]:
        return [n for n in files.list_names(self.spark, self.path) if n.startswith("batch-")]

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Apply a batch once; False if its name is already there."""
        if f"batch-{batch}" in self.batches():
            return False
        files.committed_write(self.spark, f"{self.path}/batch-{batch}", signed_totals(changes).write.parquet)
        return True

    def totals(self) -> DataFrame:
        names = self.batches()
        if not names:
            return self.spark.createDataFrame([], TOTALS)
        rows = self.spark.read.schema(TOTALS).parquet(*[f"{self.path}/{n}" for n in names])
        return rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents != 0 or tokens != 0")
