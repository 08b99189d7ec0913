"""Latest-version snapshots of versioned dense rows.

Feature rows arrive as versions ``row_id, vec, loaded_at``.  The snapshot
keeps, per ``row_id``, the valid version with the latest ``loaded_at`` (a
null time is older than any time).  When several versions share that latest
time they must carry the same vector; otherwise the row is a conflict and
is left out.  Exact copies count once and arrival order never matters.

The merge is an associative, idempotent aggregate, so batch and streaming
upserts share it and a re-applied portion changes nothing.  Its state per
``row_id`` is the latest time plus the greatest and least vector seen at
that time; the row is a conflict exactly when the two differ.  One aggregate
with map-side combining computes it, so a row_id holding many versions does
not land whole in one task before being reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATE_COLUMNS = ["row_id", "loaded_at", "vec_hi", "vec_lo"]


def _versions_to_state(versions: DataFrame) -> DataFrame:
    """Aggregate ``row_id, vec, loaded_at`` versions to snapshot state."""
    ts = F.col("loaded_at")
    newest_hi = F.struct(ts.isNotNull().alias("has"), ts.alias("t"), F.col("vec").alias("v"))
    newest_lo = F.struct(
        ts.isNull().alias("none"), (-F.unix_micros(ts)).alias("t"), F.col("vec").alias("v")
    )
    return (
        versions.groupBy("row_id")
        .agg(F.max(newest_hi).alias("hi"), F.min(newest_lo).alias("lo"))
        .select(
            "row_id",
            F.col("hi.t").alias("loaded_at"),
            F.col("hi.v").alias("vec_hi"),
            F.col("lo.v").alias("vec_lo"),
        )
    )


def state_to_versions(state: DataFrame) -> DataFrame:
    """Expand stored state back into the versions it summarises."""
    return state.select("row_id", F.col("vec_hi").alias("vec"), "loaded_at").unionByName(
        state.select("row_id", F.col("vec_lo").alias("vec"), "loaded_at")
    )


def merge_state(valid_versions: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """New snapshot state from earlier ``state`` and newly arrived valid versions."""
    versions = valid_versions.select("row_id", "vec", "loaded_at")
    if state is not None:
        versions = versions.unionByName(state_to_versions(state))
    return _versions_to_state(versions)


def snapshot_from_state(state: DataFrame) -> DataFrame:
    """Snapshot rows ``row_id, vec, loaded_at``: state rows without a tie conflict."""
    return state.filter(F.col("vec_hi") == F.col("vec_lo")).select(
        "row_id", F.col("vec_hi").alias("vec"), "loaded_at"
    )


def conflicts_from_state(state: DataFrame) -> DataFrame:
    """Row ids whose latest versions disagree."""
    return state.filter(~(F.col("vec_hi") == F.col("vec_lo"))).select("row_id", "loaded_at")


def latest_snapshot(valid_versions: DataFrame) -> DataFrame:
    """Snapshot of a set of valid versions: ``row_id, vec, loaded_at``."""
    return snapshot_from_state(merge_state(valid_versions))
