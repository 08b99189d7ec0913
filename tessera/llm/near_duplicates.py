"""Near-duplicate documents by an exact Jaccard join on word shingles.

A document's set holds its distinct five-word shingles; a shorter text is one
shingle.  Two documents link when their sets have a Jaccard similarity of at
least 0.8.  Every document gets the smallest doc_id that links reach.

1. Copies share a set and are handled as one from here on.
2. Linked sets must share some of their smallest shingle hashes (a prefix in
   one global order).  Counting which of these occur in another set rules out
   most documents without comparing any.
3. The remaining sets are grouped by the rarest shingles that they share.
   Linked sets always meet in a group.  Large groups are cut into blocks, and
   each pair of blocks is searched by its own task.
4. A task searches by T-occurrence: for each set the required overlap T is
   known, so the shingles' inverted lists are divided.  The short lists are
   heap-merged to find candidates, which are then looked up in the long lists
   by binary search.  Candidates that are already connected are not looked up.

Only links in the form (set, representative) leave a task, never all pairs.
Null, empty and blank texts have no shingles and link with nothing.  Repeated
rows are copies.  Documents without an id take part like all others, and a group
of nothing else has no component_id.  Sets and shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from math import log2

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import connected_components, stored
from tessera.llm.text import free_name, read, text_bytes
from tessera.llm.wordhash import shingle_sets

BLOCK_SHINGLES = 200_000
BROADCAST_ROWS = 2_000_000


def set_id(shingles: np.ndarray) -> int | None:
    """A signed 64-bit name of a set; null for the empty one."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None


def least_overlap(n: int) -> int:
    """Shingles that a set of n must share with any set it links with."""
    return (4 * n + 4) // 5


def spare(n: int) -> int:
    """How many shared shingles a prefix must show: the longer the set, the more."""
    return 1 + n // 20


def prefix_length(n: int) -> int:
    return min(n, n - least_overlap(n) + spare(n))


def document_sets(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = [(len(s), set_id(s)) for s in shingle_sets(batch.column(1).to_pylist())]
            columns = [batch.column(0), *(pa.array([x[k] for x in named], pa.int64()) for k in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_id"])

    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(run, "doc_id long, n_shingles long, set_id long")


def prefixes(docs: DataFrame) -> DataFrame:
    """(shingle, set_id) for the prefix of every text's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for at in range(0, len(texts), 1000):
                sets = {set_id(s): s[: prefix_length(len(s))] for s in shingle_sets(texts[at : at + 1000]) if len(s)}
                if sets:
                    names = np.repeat(np.array(list(sets), np.int64), [len(s) for s in sets.values()])
                    shingles = np.concatenate(list(sets.values())).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(names)], names=["shingle", "set_id"])

    return docs.select(text_bytes().alias("text")).mapInArrow(run, "shingle long, set_id long")


def least_overlap_of(n: Column) -> Column:
    return F.floor((4 * n + 4) / 5).cast("int")


def sets_with_company(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """(set_id, doc_id) of sets whose prefix shares as many shingles with other sets as any link needs."""
    rows = prefixes(docs)
    shared = rows.groupBy("shingle").agg(F.min("set_id").alias("lo"), F.max("set_id").alias("hi")).filter("lo != hi")
    hits = rows.join(shared.select("shingle"), "shingle").groupBy("set_id").agg(F.count("*").alias("hits"))
    copies = sets.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    must_share = 1 + F.floor(least_overlap_of(F.col("n")) / 20)
    return hits.join(copies, "set_id").filter(F.col("hits") >= must_share).select("set_id", "doc_id")


def search_groups(sets: DataFrame) -> DataFrame:
    """(set_id, n, group) so that linked sets are in one group, from full sets.

    With a set's shingles in order from rare to frequent, linked sets share one
    of the first n - T + 1.  Shingles that no other set holds take up places
    there; a set that has no place left links with nothing.
    """
    members = sets.select("set_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    frequency = members.groupBy("shingle").agg(F.count("*").alias("f")).filter("f > 1")
    held = members.join(frequency, "shingle").groupBy("set_id", "n").agg(F.collect_set(F.struct("f", "shingle")).alias("common"))
    places = F.size("common") - least_overlap_of(F.col("n")) + 1
    first = F.slice(F.sort_array("common"), F.lit(1), F.col("places"))["shingle"]
    rare = stored(held.withColumn("places", places).filter("places > 0").select("set_id", "n", first.alias("shingles")), "rare-shingles")
    placed = rare.select("set_id", F.explode("shingles").alias("shingle"))
    hubs = placed.groupBy("shingle").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")).filter("hub != last")
    edges = placed.join(hubs, "shingle").select(F.col("set_id").alias("a"), F.col("hub").alias("b"))
    return rare.select("set_id", "n").join(connected_components(edges).toDF("set_id", "group"), "set_id")


def full_sets(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """(set_id, shingles) of the documents in ``chosen``, whose ids are broadcast unless they are too many."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for at in range(0, len(texts), 500):
                sets = [s.view(np.int64) for s in shingle_sets(texts[at : at + 500]) if len(s)]
                columns = [pa.array(map(set_id, sets), pa.int64()), pa.array(sets, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["set_id", "shingles"])

    def sets_of(rows: DataFrame) -> DataFrame:
        return rows.select(text_bytes().alias("text")).mapInArrow(run, "set_id long, shingles array<long>")

    ids = chosen.select("doc_id")
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids
    named = sets_of(docs.join(ids, "doc_id", "left_semi"))
    unnamed = chosen.filter("doc_id is null")
    if unnamed.isEmpty():
        return named
    found = sets_of(docs.filter("doc_id is null")).join(unnamed.select("set_id"), "set_id", "left_semi")
    return named.union(found.dropDuplicates(["set_id"]))


def occurrence_links(ids: list[int], sets: list[np.ndarray], blocks: list[int], across: bool) -> Iterator[tuple[int, int]]:
    """Links (set, representative) that connect all sets with Jaccard of at least 0.8.

    With ``across`` only sets of different blocks are compared.
    """
    order = sorted(range(len(ids)), key=lambda i: (len(sets[i]), ids[i]))
    lists: dict[int, list[int]] = {}
    root = list(range(len(order)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for q, i in enumerate(order):
        n = len(sets[i])
        shingles = sets[i].tolist()
        found = sorted((lists[s] for s in shingles if s in lists), key=len)
        overlap = least_overlap(n)  # partners so far are no larger than this set
        if len(found) >= overlap:
            longest = len(found[-1])
            n_long = min(overlap - 1, int(overlap / (0.01 * log2(longest + 1) + 1)))
            short, long = found[: len(found) - n_long], found[len(found) - n_long :]
            merged = ((sum(1 for _ in same), d) for d, same in groupby(heapq.merge(*short)))
            for count, d in sorted((c for c in merged if c[0] >= overlap - n_long), reverse=True):
                if across and blocks[order[d]] == blocks[i] or find(d) == find(q):
                    continue
                needed = -(-4 * (n + len(sets[order[d]])) // 9)
                for k, candidates in enumerate(long):
                    if count >= needed or count + n_long - k < needed:
                        break
                    at = bisect_left(candidates, d)
                    count += at < len(candidates) and candidates[at] == d
                if count >= needed:
                    root[find(q)] = find(d)
        for s in shingles:
            lists.setdefault(s, []).append(q)
    for q, i in enumerate(order):
        if find(q) != q:
            yield ids[i], ids[order[find(q)]]


def search(sets: DataFrame, placed: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Links (a, b) within groups, from full sets and (set_id, n, group).

    Small groups share a task; large ones are cut into pairs of blocks.
    """
    sizes = stored(placed.groupBy("group").agg(F.sum("n").alias("shingles")), "group-sizes")
    bins = -(-(sizes.agg(F.sum("shingles")).first()[0] or 1) // block_shingles)
    large = F.col("shingles") > block_shingles
    blocks = F.when(large, F.ceil(2 * F.col("shingles") / block_shingles)).otherwise(1).cast("int")
    bin_name = F.when(large, F.col("group")).otherwise(F.pmod(F.xxhash64("group"), F.lit(bins)))
    dealt = placed.join(sizes, "group").select("set_id", bin_name.alias("bin"), blocks.alias("blocks"), F.pmod(F.hash("set_id"), blocks).alias("block"))
    tasks = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "set_id", "bin", "blocks", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    )

    def run(group: pd.DataFrame) -> pd.DataFrame:
        across = bool(group["i"].iloc[0] != group["j"].iloc[0])
        found = occurrence_links(group["set_id"].tolist(), list(group["shingles"]), group["block"].tolist(), across)
        return pd.DataFrame(list(found), columns=["a", "b"], dtype="int64")

    return tasks.join(sets, "set_id").groupBy("bin", "blocks", "i", "j").applyInPandas(run, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document."""
    sets = stored(document_sets(docs), "document-sets")
    company = stored(sets_with_company(docs, sets.filter("set_id is not null")), "sets-with-company")
    full = stored(full_sets(docs, company), "full-sets")
    merged = connected_components(search(full, stored(search_groups(full), "search-groups")))
    named = stored(
        sets.join(merged, sets["set_id"] == merged["node"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component")),
        "components",
    )
    # From files, both sides of the join are plain shuffles, which Spark splits where one group is large.
    least = stored(named.groupBy("component").agg(F.min("doc_id").alias("least")), "least-ids")
    return named.join(least, "component", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(read(spark, folder, "documents"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """One row of each group, with its columns as they were: that with the smallest doc_id, null ids last.

    Rows are told apart by a written key, as a doc_id may be missing or repeat.
    Rows without shingles link with nothing and all stay.
    """
    row = free_name(docs, "row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-rows")
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    groups = stored(groups.join(rows.select(row, "doc_id"), row), "row-groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", row))
    kept = groups.groupBy("component_id").agg(first[row].alias(row)).select(row)
    extra = stored(groups.select(row).join(kept, row, "left_anti"), "extra-copies")
    return rows.join(extra, row, "left_anti").select(*docs.columns)
