"""URL filter: rules for known hosts and paths, boosted trees for the rest.

A rule is a host and a path, like ``example.org/en/``.  It fits its host and
all subdomains when the URL's path starts with the rule's, and the longest rule
that fits decides.  URLs that rules decide are labelled by them; gradient-boosted
trees learn from these labels and judge all other URLs by lexical features:
length, depth, digits, entropy, parameters and statistics of the host's suffix.

Null URLs and those without ``://`` have an empty host and path and are judged
by the trees.  Repeated rows are judged each on its own.  When the labels have
fewer than two kinds, the trees are left out and the only kind, or else
"allow", is the verdict.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.text import read

RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
FEATURES = ["length", "depth", "digits", "entropy", "parameters", "labels", "suffix_urls", "suffix_blocked"]
FIT_URLS = 20_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as text; null if none does."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        ours = (host == name) | host.endswith("." + name)
        fits.append(F.when(ours & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def entropy(text: Column) -> Column:
    """Shannon entropy of a text's characters, in bits."""
    n = F.greatest(F.length(text), F.lit(1)).cast("double")
    characters = F.array_distinct(F.split(text, ""))
    share = F.transform(characters, lambda c: (F.length(text) - F.length(F.replace(text, c))) / n)
    return F.aggregate(share, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))


def with_features(judged: DataFrame) -> DataFrame:
    """Lexical features of every URL; ``judged`` has url, host, path and label (1 block, 0 allow, else null)."""
    url = F.coalesce("url", F.lit(""))
    lexical = judged.withColumns(
        {
            "length": F.log1p(F.length(url)),
            "depth": F.size(F.filter(F.split("path", "/"), lambda s: s != "")).cast("double"),
            "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1)),
            "entropy": entropy(url),
            "parameters": F.regexp_count(url, F.lit("[?&][^&#=]+=")).cast("double"),
            "labels": F.size(F.split("host", r"\.")).cast("double"),
            "suffix": F.substring_index("host", ".", -1),
        }
    )
    labelled = F.count("label")
    suffixes = lexical.groupBy("suffix").agg(
        F.log1p(F.count("*")).alias("suffix_urls"), ((F.coalesce(F.sum("label"), F.lit(0)) + 1) / (labelled + 2)).alias("suffix_blocked")
    )
    return lexical.join(stored(suffixes, "url-suffixes"), "suffix")  # broadcast by Spark while it is small


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, fit_urls: int = FIT_URLS) -> DataFrame:
    """page_id, host, path, rule, verdict and the trees' probability that a URL should be blocked.

    The trees learn from at most ``fit_urls`` of the labelled URLs, drawn by hash.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    judged = ruled.withColumn("decided", by_rule).withColumn("label", (F.col("decided") == "block").cast("double"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(judged))
    sample = vectors.filter("label is not null").orderBy(F.xxhash64("url"), "page_id").limit(fit_urls).select("features", "label").persist()
    kinds = sorted(r["label"] for r in sample.select("label").distinct().collect())
    if len(kinds) == 2:
        trees = GBTClassifier(maxIter=20, maxDepth=4, seed=0).fit(sample)
        blocked = vector_to_array("probability")[1]
        scored = trees.transform(vectors).withColumn("block_probability", blocked)
    else:
        scored = vectors.withColumn("block_probability", F.lit(kinds[0] if kinds else 0.0))
    sample.unpersist()
    learned = F.when(F.col("block_probability") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("decided", learned).alias("verdict"), "block_probability")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return judge_urls(read(spark, folder, "pages"))
