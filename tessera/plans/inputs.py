"""The matrices of a data folder, derived once per job from the raw tables.

* ``X``: user feature rows (``user_features``), 32 wide; either every valid
  record or the latest-version snapshot per user.
* ``U``: the user × item matrix (``user_cells`` summed per cell).
* ``T``: the user × term matrix (``user_terms`` sparse rows).
* ``G``: the item × group matrix (``item_groups``).
* weights (``class_weights``), offset vectors (``offset_vectors``) and
  dimension files (``dim_files``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.validation import dense_finite, dense_valid, sparse_valid
from tessera.operators import cells as C
from tessera.operators.snapshot import latest_snapshot
from tessera.session import ship_library
from tessera.sources import dimensions as D
from tessera.sources.tables import read_table
from tessera.sources.vectors import offset_vector
from tessera.sources.weights import load_weights

FEATURES = 32
TERMS = 5000
ITEMS = 10000
GROUPS = 50


class MatrixData:
    """Lazy accessors for the matrices of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, width: int = FEATURES, items: int = ITEMS, terms: int = TERMS):
        ship_library(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.width = width
        self.items = items
        self.terms = terms

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # Features -----------------------------------------------------------
    def valid_features(self) -> DataFrame:
        """Every valid feature record (copies and repeated row ids kept)."""
        return self.table("user_features").filter(dense_valid("vec", self.width))

    def snapshot(self) -> DataFrame:
        """Latest valid version per user: ``row_id, vec, loaded_at``."""
        return latest_snapshot(self.valid_features())

    def finite_snapshot(self) -> DataFrame:
        """Snapshot rows whose elements are all finite."""
        return self.snapshot().filter(dense_finite("vec"))

    # Weights and vectors --------------------------------------------------
    def weights_df(self) -> DataFrame:
        return load_weights(self.table("class_weights"), self.width)

    def weights(self) -> list[tuple[str, list[float]]]:
        from tessera.operators.scores import collect_weights

        return collect_weights(self.weights_df(), self.width)

    def offset(self, file: str) -> list[float]:
        return offset_vector(self.table("offset_vectors"), file, self.width)

    # Dimensions -----------------------------------------------------------
    def dims(self, dir_name: str = "dims") -> dict[str, int]:
        return D.dimensions_dict(self.table("dim_files"), dir_name)

    @cached_property
    def n_users(self) -> int:
        return int(self.dims("dims")["users"])

    # User x item ----------------------------------------------------------
    @cached_property
    def n_records(self) -> int:
        """User-item records, valid or not, as a measure of size."""
        return self.table("user_cells").count()

    def cells(self, finite_only: bool = False) -> DataFrame:
        """``i, j, v`` per cell with at least one valid record (zero sums kept)."""
        return C.matrix_cells(self.table("user_cells"), self.items, finite_only=finite_only, n_records=self.n_records)

    # User x term ----------------------------------------------------------
    def valid_terms(self, dedup: bool = False) -> DataFrame:
        """Valid sparse term rows; with ``dedup`` exact copies count once.

        Rows equal in ``row_id`` are exact copies, so dropping repeated
        row ids removes exactly the copies.
        """
        rows = self.table("user_terms").filter(sparse_valid(self.terms))
        return rows.dropDuplicates(["row_id"]) if dedup else rows

    # Item x group ---------------------------------------------------------
    def groups(self) -> DataFrame:
        return self.table("item_groups").select("i", "j", "v")


# The same derivations in SQL (DuckDB dialect), used to check the jobs ----------

# Valid feature records: non-null vec of exactly 32 non-null elements.
VALID_FEATURES_SQL = """
SELECT row_id, vec, loaded_at, row_number() OVER () AS rid
FROM user_features
WHERE vec IS NOT NULL AND len(vec) = 32 AND len(list_filter(vec, lambda x: x IS NULL)) = 0
"""

# Latest valid version per row_id; conflicting ties left out.
SNAPSHOT_SQL = f"""
SELECT row_id, any_value(vec) AS vec, any_value(loaded_at) AS loaded_at
FROM (
    SELECT *, rank() OVER (PARTITION BY row_id ORDER BY loaded_at DESC NULLS LAST) AS rk
    FROM ({VALID_FEATURES_SQL})
)
WHERE rk = 1
GROUP BY row_id
HAVING count(DISTINCT vec) = 1
"""

# Winning weight per name among part- files, 32 non-null elements.
WEIGHTS_SQL = """
SELECT name, file, pos, vec
FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY file DESC, pos DESC) AS rn
    FROM class_weights
    WHERE starts_with(file, 'part-')
)
WHERE rn = 1 AND vec IS NOT NULL AND len(vec) = 32 AND len(list_filter(vec, lambda x: x IS NULL)) = 0
"""

# Valid user-item records summed per cell.
CELLS_SQL = """
SELECT i, j, sum(v) AS v FROM user_cells
WHERE v IS NOT NULL AND j >= 0 AND j < 10000
GROUP BY i, j
"""

# As CELLS_SQL over finite values only.
FINITE_CELLS_SQL = """
SELECT i, j, sum(v) AS v FROM user_cells
WHERE v IS NOT NULL AND isfinite(v) AND j >= 0 AND j < 10000
GROUP BY i, j
"""

# Valid sparse term rows.
VALID_TERMS_SQL = """
SELECT row_id, size, idx, vals, row_number() OVER () AS rid FROM user_terms
WHERE idx IS NOT NULL AND vals IS NOT NULL AND len(idx) = len(vals)
  AND len(list_filter(idx, lambda x: x IS NULL)) = 0 AND len(list_filter(vals, lambda x: x IS NULL)) = 0
  AND size = 5000 AND len(list_filter(idx, lambda x: x < 0 OR x >= 5000)) = 0
  AND len(list_distinct(idx)) = len(idx)
"""

# Valid term rows with exact copies counted once, as entries (stored values).
TERM_ENTRIES_SQL = f"""
SELECT row_id AS i, unnest(idx)::BIGINT AS j, unnest(vals) AS v
FROM (SELECT DISTINCT row_id, size, idx, vals FROM ({VALID_TERMS_SQL}))
"""

# The 'users' count of dimension directory 'dims'.
USERS_SQL = """
SELECT CAST(arg_max(json_extract_string(trim(line), '$.users'), file) AS BIGINT)
FROM dim_files
WHERE dir = 'dims' AND line_no = 1 AND json_extract_string(trim(line), '$.users') IS NOT NULL
"""

# Snapshot rows exploded to (row_id, k, x), zeros included.
SNAPSHOT_ELEMENTS_SQL = f"""
SELECT row_id, unnest(range(32)) AS k, unnest(vec) AS x FROM ({SNAPSHOT_SQL})
"""
