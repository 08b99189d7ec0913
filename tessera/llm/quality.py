"""Quality rules whose cutoffs carry a statistical guarantee.

Each text is measured once (symbols, repeated lines, repeated passages,
capitals, word length).  A rule rejects a text when one share exceeds its
cutoff.  Cutoffs come from documents labelled good or bad: for every stratum
and rule, cutoffs are tried from the loosest to the strictest, and each must
pass an exact binomial test that it rejects no more than the allowed share of
good texts.  The test level is divided by the number of strata and rules, so
all chosen cutoffs hold together with the stated confidence.  Among the
cutoffs that pass, the loosest one that rejects the most bad texts is used.
A stratum with too few labelled texts certifies nothing and rejects nothing.

Null and empty texts measure as zero words.  Repeated rows are measured each
on its own.  An empty table gives an empty result, and no labels give no cutoffs.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import CONTINUATION_BYTES, SPACES, free_name, read, text_bytes
from tessera.session import ensure_checkpoint_dir

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]

#: Rule name: share that must stay at or below the cutoff, from the measures.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_passages": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
}
LEVELS = 50


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words that lie in a window of ``width`` words found twice or more in the text.

    Windows are compared through exact ranks that double in length: two
    windows of 2k words are equal when both their halves are.
    """
    index: dict[bytes, int] = {}
    rank = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
    if len(words) <= width or len(index) == len(words):
        return 0
    span = 1
    while span < width:
        pairs = rank[:-span] * len(words) + rank[span:]
        _, rank, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(counts) == len(pairs):
            return 0
        span *= 2
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[rank] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def measure_text(data: bytes | None) -> tuple[int, ...]:
    data = data or b""
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(data.translate(None, SPACES + CONTINUATION_BYTES)),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(data) - len(data.translate(None, CAPITALS)),
    )


def measures(text: str = "text") -> Column:
    """A struct of the measures of a text, computed in Arrow batches."""

    def run(texts: pa.Array) -> pa.Array:
        rows = [measure_text(t) for t in texts.to_pylist()]
        columns = zip(*rows) if rows else [[] for _ in MEASURES]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=MEASURES)

    udf = F.arrow_udf(run, ", ".join(f"{m} long" for m in MEASURES))
    return udf.asNondeterministic()(text_bytes(text))  # evaluated once, whatever reads its fields


def level(m: Column, rule: str) -> Column:
    """The share that a rule looks at, as a step from 0 to LEVELS."""
    part, whole = RULES[rule]
    share = m[part] / F.greatest(m[whole], F.lit(1))
    return F.least(F.ceil(share * LEVELS), F.lit(LEVELS)).cast("int")


def binomial_below(k: int, n: int, p: float) -> float:
    """Exact probability of at most ``k`` successes in ``n`` trials."""
    terms = [
        math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
        for i in range(k + 1)
    ]
    return math.fsum(math.exp(t) for t in terms)


def certified_cutoff(good: list[int], bad: list[int], limit: float, risk: float) -> int:
    """The cutoff level for one stratum and rule; LEVELS rejects nothing.

    ``good`` and ``bad`` count labelled texts per level.  Testing stops at the
    first cutoff that fails, which keeps the whole sequence at level ``risk``.
    """
    n, best, caught = sum(good), LEVELS, 0
    for cut in range(LEVELS - 1, -1, -1):
        wrong = sum(good[cut + 1 :])
        if wrong > n * limit or binomial_below(wrong, n, limit) > risk:
            break
        if sum(bad[cut + 1 :]) > caught:
            best, caught = cut, sum(bad[cut + 1 :])
    return best


def fit_cutoffs(
    measured: DataFrame, labels: DataFrame, false_rejections: float = 0.01, risk: float = 0.05
) -> dict[str, dict[str, int]]:
    """Cutoff levels per stratum and rule.

    ``measured`` has doc_id, stratum and the struct m; ``labels`` has doc_id
    and quality (1 good, 0 bad).  Good texts are rejected by all rules
    together with a share of at most ``false_rejections`` per stratum, with
    confidence 1 - ``risk``.  Only counts per stratum, rule and level reach
    the driver; strata are meant to be few, such as languages.
    """
    known = labels.filter("quality in (0, 1)").select("doc_id", "quality")
    levels = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), level(F.col("m"), r).alias("level")) for r in RULES]))
    counts = (
        measured.join(known, "doc_id")
        .select("stratum", "quality", levels.alias("x"))
        .groupBy("stratum", "x.rule", "x.level", "quality")
        .count()
        .collect()
    )
    table: dict = defaultdict(lambda: ([0] * (LEVELS + 1), [0] * (LEVELS + 1)))
    for r in counts:
        table[r["stratum"], r["rule"]][0 if r["quality"] else 1][r["level"]] += r["count"]
    cutoffs: dict[str, dict[str, int]] = defaultdict(dict)
    for (stratum, rule), (good, bad) in table.items():
        cutoffs[stratum][rule] = certified_cutoff(good, bad, false_rejections / len(RULES), risk / len(table))
    return dict(cutoffs)


def passes_base(m: Column) -> Column:
    """Texts of under 20 words, or with over 30 % repeated passages, always go."""
    return (m["n_words"] >= 20) & (100 * m["n_repeat_words"] <= 30 * m["n_words"])


def passes_cutoffs(m: Column, stratum: Column, cutoffs: dict[str, dict[str, int]]) -> Column:
    ok = F.lit(True)
    for rule in RULES:
        chosen = [F.lit(x) for s, c in sorted(cutoffs.items()) if c.get(rule, LEVELS) < LEVELS for x in (s, c[rule])]
        if chosen:
            ok = ok & (level(m, rule) <= F.coalesce(F.create_map(*chosen)[stratum], F.lit(LEVELS)))
    return ok


def measured_documents(docs: DataFrame) -> DataFrame:
    """doc_id, stratum (the language; null counts as its own) and the measures."""
    return docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), measures().alias("m"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures, and whether the base rules and certified cutoffs keep it."""
    ensure_checkpoint_dir(spark)
    measured = measured_documents(read(spark, folder, "documents")).checkpoint()
    cutoffs = fit_cutoffs(measured, read(spark, folder, "labels"))
    m = F.col("m")
    return measured.select(
        "doc_id",
        *[m[c].alias(c) for c in MEASURES[:5]],
        (~passes_base(m)).alias("base_failed"),
        (passes_base(m) & passes_cutoffs(m, F.col("stratum"), cutoffs)).alias("kept"),
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they were."""
    cutoffs = fit_cutoffs(measured_documents(docs), labels)
    name = free_name(docs, "measures")
    m = F.col(name)
    kept = passes_base(m) & passes_cutoffs(m, F.coalesce("lang", F.lit("")), cutoffs)
    return docs.withColumn(name, measures()).filter(kept).drop(name)
