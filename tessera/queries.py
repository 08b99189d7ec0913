"""Named analyses over a data folder of matrix tables.

Each function takes a session and the folder holding the tables and
returns a DataFrame.  Jobs that write folders live in
:mod:`tessera.plans.jobs`; decompositions in :mod:`tessera.plans.decompose`.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.validation import cell_reason, dense_reason, dense_valid, finite, sparse_reason, sparse_valid
from tessera.operators import layout as L
from tessera.operators import means as M
from tessera.operators import transpose as TR
from tessera.operators.cells import valid_records
from tessera.operators.scores import entry_scores, row_scores
from tessera.operators.vectorops import add_vector, narrow_row_key, select_columns, subtract_vector
from tessera.plans.inputs import (
    CELLS_SQL,
    FINITE_CELLS_SQL,
    GROUPS,
    SNAPSHOT_ELEMENTS_SQL,
    SNAPSHOT_SQL,
    TERM_ENTRIES_SQL,
    USERS_SQL,
    VALID_FEATURES_SQL,
    VALID_TERMS_SQL,
    WEIGHTS_SQL,
    MatrixData,
)
from tessera.plans.jobs import write_mean_vector
from tessera.session import work_dir
from tessera.sources import dimensions as D
from tessera.sources.vectors import last_vectors
from tessera.sources.weights import resolve_weights

DEFAULT_OFFSET_FILE = "baseline/part-00000"


# Scores -----------------------------------------------------------------------

def current_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's latest valid feature vector scored against every named weight."""
    data = MatrixData(spark, data_dir)
    return row_scores(data.snapshot(), data.weights_df(), data.width)


def project_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest feature vectors centred on the snapshot means, projected on every weight."""
    data = MatrixData(spark, data_dir)
    snap = data.snapshot()
    n, mean = M.dense_mean_vector(snap, data.width)
    centred = subtract_vector(snap, mean) if n else snap
    return row_scores(centred, data.weights_df(), data.width)


def score_users_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user with a valid cell scored against every item group's weight vector.

    The weight set (one vector over all items per group) is treated as too
    large for memory: scores come from a shuffle join of cells with group
    memberships, and the zero scores are restored per user.
    """
    data = MatrixData(spark, data_dir)
    cells = data.cells()
    groups = data.groups().select(F.col("j").alias("name"), F.col("i").alias("j"), F.col("v").alias("w"))
    users = valid_records(data.table("user_cells"), data.items).select(F.col("i").alias("row_id")).distinct()
    out = entry_scores(cells, groups, users, list(range(GROUPS)), name_type="bigint")
    return out.select("row_id", F.col("name").alias("grp"), "score")


# Means ------------------------------------------------------------------------

def column_means_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every feature position over the latest-version snapshot."""
    data = MatrixData(spark, data_dir)
    return M.dense_column_means(data.snapshot(), data.width)


def column_means_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every term position over the valid sparse term rows (row-count divisor)."""
    data = MatrixData(spark, data_dir)
    return M.sparse_column_means(spark, data.valid_terms(), data.terms)


def column_means_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every item over all declared users; users without entries are zero rows."""
    data = MatrixData(spark, data_dir)
    sums = data.table("user_cells").filter(
        F.col("v").isNotNull() & (F.col("j") >= 0) & (F.col("j") < data.items)
    ).groupBy("j").agg(F.sum("v").alias("s"))
    return M.fill_columns(spark, sums, data.items, data.n_users)


# Centring ---------------------------------------------------------------------

def center_snapshot(spark: SparkSession, data_dir: str, mean_dir: str | None = None) -> DataFrame:
    """Snapshot rows centred on their own column means, which are written as one record keyed 1."""
    data = MatrixData(spark, data_dir)
    snap = data.snapshot()
    n, mean = M.dense_mean_vector(snap, data.width)
    write_mean_vector(spark, mean, mean_dir or work_dir(spark, "snapshot-mean"), replace=False)
    if n == 0:
        return snap.select("row_id", "vec")
    return subtract_vector(snap, mean).select("row_id", "vec")


def center_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sparse term rows as dense rows minus the column means."""
    data = MatrixData(spark, data_dir)
    rows = data.valid_terms()
    n = rows.count()
    dense = L.sparse_to_dense(rows, data.terms)
    if n == 0:
        return dense
    mean = M.vector_from_sums(M.sparse_column_sums(rows), data.terms, float(n))
    return subtract_vector(dense, mean)


def add_offset_vector(spark: SparkSession, data_dir: str, file: str = DEFAULT_OFFSET_FILE) -> DataFrame:
    """Valid feature records plus a stored offset vector."""
    data = MatrixData(spark, data_dir)
    return add_vector(data.valid_features(), data.offset(file)).select("row_id", "vec")


def feature_block(spark: SparkSession, data_dir: str, offset: int = 8, length: int = 16) -> DataFrame:
    """A contiguous block of positions cut from every valid feature record."""
    data = MatrixData(spark, data_dir)
    return select_columns(data.valid_features(), offset, length, data.width).select("row_id", "vec")


def narrow_feature_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feature records with 32-bit row keys, failing on overflow."""
    data = MatrixData(spark, data_dir)
    return narrow_row_key(data.valid_features().select("row_id", "vec"))


# Layouts ----------------------------------------------------------------------

def sparse_terms_to_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid sparse term row in its dense 5000-element form."""
    data = MatrixData(spark, data_dir)
    return L.sparse_to_dense(data.valid_terms(), data.terms)


def snapshot_to_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature snapshot as entries, one per non-zero element."""
    data = MatrixData(spark, data_dir)
    return L.dense_to_entries(data.snapshot())


def terms_to_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated valid term rows as entries, one per stored non-zero value."""
    data = MatrixData(spark, data_dir)
    return L.sparse_to_entries(data.valid_terms(dedup=True))


def cells_to_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sparse row per user over its non-zero cells, items ascending."""
    data = MatrixData(spark, data_dir)
    nonzero = data.cells().filter(F.col("v") != 0)
    return L.entries_to_sparse_rows(nonzero, data.items, size_type="int", index_type="long")


# Transposes -------------------------------------------------------------------

def transpose_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item × user matrix as entries (non-zero cells only)."""
    data = MatrixData(spark, data_dir)
    return TR.transpose_entries(data.cells().filter(F.col("v") != 0))


def transpose_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sparse row per term listing the users holding a non-zero value there."""
    data = MatrixData(spark, data_dir)
    entries = L.sparse_to_entries(data.valid_terms(dedup=True))
    return TR.transpose_to_rows(entries, data.n_users)


def transpose_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature snapshot transposed into one long sparse row per feature."""
    data = MatrixData(spark, data_dir)
    entries = L.dense_to_entries(data.snapshot())
    return TR.transpose_to_rows(entries, data.n_users)


# Products ---------------------------------------------------------------------

def _dense_entries_all(rows: DataFrame) -> DataFrame:
    """Every element of dense rows as entries, zeros included."""
    return rows.select(F.col("row_id").alias("i"), F.posexplode("vec").alias("j", "v")).select(
        "i", F.col("j").cast("long"), "v"
    )


def _stored_entries(rows: DataFrame) -> DataFrame:
    """Every stored value of sparse rows as entries, zeros included."""
    pairs = F.arrays_zip(F.col("idx").alias("j"), F.col("vals").alias("v"))
    return rows.select(F.col("row_id").alias("i"), F.inline(pairs)).select("i", F.col("j").cast("long"), "v")


def _centred_cross_product(
    spark: SparkSession, gram_entries: DataFrame, sums: list[float], n_rows: int, dense_all: bool
) -> DataFrame:
    """Sample covariance entries from ``G = AᵀA`` and column sums over ``n_rows`` rows.

    ``C[a, b] = (G[a, b] - s_a s_b / n) / (n - 1)``.  Each output row ``a`` is
    assembled from its packed Gram row and the broadcast sum vector (bounded
    by the column count), so no pair grid is joined.  Only positions with a
    non-zero sum or a Gram entry appear; exact zeros are dropped unless
    ``dense_all``.
    """
    if n_rows < 2:
        raise ValueError(f"covariance needs at least two rows, found {n_rows}")
    s = np.asarray(sums, dtype=np.float64)
    bs = spark.sparkContext.broadcast(s)
    active = np.flatnonzero(s != 0)
    n = float(n_rows)
    rows = L.entries_to_sparse_rows(gram_entries, len(sums), size_type="int", index_type="long")
    if dense_all:
        present = spark.range(len(sums)).withColumnRenamed("id", "row_id")
    else:
        present = rows.select("row_id").union(
            spark.createDataFrame([(int(a),) for a in active], "row_id long")
        ).distinct()
    rows = present.join(rows, "row_id", "left")

    import pyarrow as pa

    def assemble(batches):
        sv = bs.value
        nz = np.flatnonzero(sv != 0)
        for rb in batches:
            keys = rb.column(0).to_numpy(zero_copy_only=False)
            idx, vals = rb.column(1), rb.column(2)
            for r in range(rb.num_rows):
                a = int(keys[r])
                ix = idx[r].values.to_numpy(zero_copy_only=False) if idx[r].is_valid else np.zeros(0, np.int64)
                vs = vals[r].values.to_numpy(zero_copy_only=False) if vals[r].is_valid else np.zeros(0)
                if dense_all:
                    cols = np.arange(len(sv))
                else:
                    cols = np.union1d(nz, ix) if sv[a] != 0 else np.sort(ix)
                g = np.zeros(len(sv))
                g[ix] = vs
                with np.errstate(all="ignore"):
                    c = (g[cols] - sv[a] * sv[cols] / n) / (n - 1.0)
                keep = np.ones(len(cols), bool) if dense_all else (c != 0)
                if keep.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(int(keep.sum()), a, np.int64)), pa.array(cols[keep].astype(np.int64)), pa.array(c[keep])],
                        names=["i", "j", "v"],
                    )

    return rows.select("row_id", "idx", "vals").mapInArrow(assemble, "i long, j long, v double")


# Validation -------------------------------------------------------------------

def feature_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid feature records with the first rule each one breaks."""
    data = MatrixData(spark, data_dir)
    f = data.table("user_features")
    return (
        f.withColumn("reason", dense_reason("vec", data.width))
        .filter(F.col("reason").isNotNull())
        .select("row_id", "loaded_at", F.size("vec").cast("int").alias("n_elements"), "reason")
        .withColumn("n_elements", F.when(F.col("n_elements") < 0, None).otherwise(F.col("n_elements")))
    )


def terms_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid sparse term rows with the first rule each one breaks."""
    data = MatrixData(spark, data_dir)
    t = data.table("user_terms")
    return (
        t.withColumn("reason", sparse_reason(data.terms))
        .filter(F.col("reason").isNotNull())
        .select(
            "row_id",
            "size",
            F.when(F.col("idx").isNull(), None).otherwise(F.size("idx")).cast("int").alias("n_idx"),
            "reason",
        )
    )


def cells_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid user-item records (null value or impossible item) with a reason."""
    data = MatrixData(spark, data_dir)
    items = data.dims("dims").get("items", data.items)
    c = data.table("user_cells")
    return c.withColumn("reason", cell_reason(items)).filter(F.col("reason").isNotNull()).select(
        "i", "j", "v", "reason"
    )


# Sources ----------------------------------------------------------------------

def offset_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per single-vector file, its last record with a validity flag."""
    data = MatrixData(spark, data_dir)
    return last_vectors(data.table("offset_vectors"), data.width)


def dimensions(spark: SparkSession, data_dir: str, dirs: tuple[str, ...] = ("dims", "dims_override")) -> DataFrame:
    """Merged dimensions of each dimension directory."""
    data = MatrixData(spark, data_dir)
    return D.merge_dimensions(data.table("dim_files"), dirs).select("dir", "name", "value")


def _inferred_shapes(data: MatrixData) -> dict[str, tuple[DataFrame, ...]]:
    cells = data.table("user_cells").filter(F.col("v").isNotNull() & (F.col("j") >= 0))
    return {
        "U": cells.agg((F.max("i") + 1).alias("r"), (F.max("j") + 1).alias("c")),
        "T": data.valid_terms().agg((F.max("row_id") + 1).alias("r"), F.lit(data.terms).cast("long").alias("c")),
        "G": data.groups().agg((F.max("i") + 1).alias("r"), (F.max("j") + 1).alias("c")),
        "X": data.valid_features().agg((F.max("row_id") + 1).alias("r"), F.lit(data.width).cast("long").alias("c")),
    }


SHAPE_NAMES = {"U": ("users", "items"), "T": ("users", "terms"), "G": ("items", "groups"), "X": ("users", "features")}


def infer_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matrix's shape from its data alone: largest index plus one."""
    data = MatrixData(spark, data_dir)
    parts = [
        df.select(F.lit(name).alias("matrix"), F.col("r").cast("long").alias("n_rows"), F.col("c").cast("long").alias("n_cols"))
        for name, df in _inferred_shapes(data).items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resolve_shapes(
    spark: SparkSession,
    data_dir: str,
    literals: dict[str, tuple[int | None, int | None]] | None = None,
    dirs: tuple[str, ...] = ("dims", "dims_override"),
) -> DataFrame:
    """Each matrix's shape: literal, then the dimension directories (later wins), then the data."""
    data = MatrixData(spark, data_dir)
    literals = literals or {}
    layers = [data.dims(d) for d in dirs]
    inferred_dfs = _inferred_shapes(data)
    out = []
    for name, (rn, cn) in SHAPE_NAMES.items():
        lit = literals.get(name, (None, None))
        need = [lit[k] is None and not any(n in layer for layer in layers) for k, n in enumerate((rn, cn))]
        inferred = None
        if any(need):
            r = inferred_dfs[name].collect()[0]
            inferred = (r.r, r.c)
        rows, cols = D.resolve((rn, cn), layers, lit, inferred)
        out.append((name, rows, cols))
    schema = "matrix string, n_rows bigint, n_cols bigint"
    return spark.createDataFrame(out, schema)


# Check SQL (DuckDB dialect) for the queries above --------------------------------

LATEST_VECTOR_SCORES_SQL = f"""
SELECT s.row_id, w.name, list_sum(list_transform(range(1, 33), lambda k: s.vec[k] * w.vec[k])) AS score
FROM ({SNAPSHOT_SQL}) s, ({WEIGHTS_SQL}) w
"""

SNAPSHOT_MEANS_SQL = f"""
SELECT k, avg(x) AS m FROM ({SNAPSHOT_ELEMENTS_SQL}) GROUP BY k
"""

CENTRED_SNAPSHOT_SCORES_SQL = f"""
SELECT e.row_id, w.name, sum((e.x - m.m) * w.vec[e.k + 1]) AS score
FROM ({SNAPSHOT_ELEMENTS_SQL}) e JOIN ({SNAPSHOT_MEANS_SQL}) m USING (k), ({WEIGHTS_SQL}) w
GROUP BY e.row_id, w.name
"""

USER_GROUP_SCORES_SQL = f"""
WITH c AS ({CELLS_SQL}),
users AS (SELECT DISTINCT i AS row_id FROM c),
p AS (SELECT c.i AS row_id, g.j AS grp, sum(c.v * g.v) AS score
      FROM c JOIN item_groups g ON c.j = g.i GROUP BY c.i, g.j)
SELECT u.row_id, r.grp, coalesce(p.score, 0.0) AS score
FROM users u CROSS JOIN (SELECT range::BIGINT AS grp FROM range(50)) r
LEFT JOIN p ON p.row_id = u.row_id AND p.grp = r.grp
"""

SNAPSHOT_COLUMN_MEANS_SQL = f"""
SELECT k::INT AS j, m AS mean FROM ({SNAPSHOT_MEANS_SQL})
"""

SPARSE_COLUMN_MEANS_SQL = f"""
WITH t AS ({VALID_TERMS_SQL}),
n AS (SELECT count(*) AS n FROM t),
s AS (SELECT j, sum(x) AS s FROM (SELECT unnest(idx) AS j, unnest(vals) AS x FROM t) GROUP BY j)
SELECT r.range::INT AS j, coalesce(s.s, 0.0) / n.n AS mean
FROM range(5000) r CROSS JOIN n LEFT JOIN s ON s.j = r.range
WHERE n.n > 0
"""

CELL_COLUMN_MEANS_SQL = f"""
WITH s AS (SELECT j, sum(v) AS s FROM user_cells WHERE v IS NOT NULL AND j >= 0 AND j < 10000 GROUP BY j)
SELECT r.range::BIGINT AS j, coalesce(s.s, 0.0) / ({USERS_SQL}) AS mean
FROM range(10000) r LEFT JOIN s ON s.j = r.range
"""

CENTRED_SNAPSHOT_SQL = f"""
SELECT e.row_id, list(e.x - m.m ORDER BY e.k) AS vec
FROM ({SNAPSHOT_ELEMENTS_SQL}) e JOIN ({SNAPSHOT_MEANS_SQL}) m USING (k)
GROUP BY e.row_id
"""

CENTRED_TERMS_SQL = f"""
WITH t AS ({VALID_TERMS_SQL}),
n AS (SELECT count(*) AS n FROM t),
e AS (SELECT rid, unnest(idx) AS j, unnest(vals) AS x FROM t),
m AS (SELECT r.range AS j, coalesce(sum(e.x), 0.0) / any_value(n.n) AS m
      FROM range(5000) r CROSS JOIN n LEFT JOIN e ON e.j = r.range GROUP BY r.range),
grid AS (SELECT t.rid, t.row_id, m.j, m.m FROM t CROSS JOIN m)
SELECT g.row_id, list(coalesce(e.x, 0.0) - g.m ORDER BY g.j) AS vec
FROM grid g LEFT JOIN e ON e.rid = g.rid AND e.j = g.j
GROUP BY g.rid, g.row_id
"""

DENSE_TERMS_SQL = f"""
WITH t AS ({VALID_TERMS_SQL}),
e AS (SELECT rid, unnest(idx) AS j, unnest(vals) AS x FROM t),
grid AS (SELECT t.rid, t.row_id, r.range AS j FROM t CROSS JOIN range(5000) r)
SELECT g.row_id, list(coalesce(e.x, 0.0) ORDER BY g.j) AS vec
FROM grid g LEFT JOIN e ON e.rid = g.rid AND e.j = g.j
GROUP BY g.rid, g.row_id
"""

BASELINE_OFFSET_SQL = """
SELECT arg_max(vec, pos) AS o FROM offset_vectors WHERE file = 'baseline/part-00000'
"""

PLUS_OFFSET_SQL = f"""
SELECT f.row_id, list_transform(range(1, 33), lambda k: f.vec[k] + o.o[k]) AS vec
FROM ({VALID_FEATURES_SQL}) f, ({BASELINE_OFFSET_SQL}) o
"""

FEATURE_BLOCK_SQL = f"""
SELECT row_id, vec[9:24] AS vec FROM ({VALID_FEATURES_SQL})
"""

NARROW_KEYS_SQL = f"""
SELECT row_id::INTEGER AS row_id, vec FROM ({VALID_FEATURES_SQL})
"""

SNAPSHOT_ENTRIES_SQL = f"""
SELECT row_id AS i, k::BIGINT AS j, x AS v FROM ({SNAPSHOT_ELEMENTS_SQL}) WHERE x <> 0
"""

TERM_NONZERO_ENTRIES_SQL = f"""
SELECT i, j, v FROM ({TERM_ENTRIES_SQL}) WHERE v <> 0
"""

USER_ROWS_SQL = f"""
SELECT i AS row_id, 10000::INTEGER AS size, list(j ORDER BY j) AS idx, list(v ORDER BY j) AS vals
FROM ({CELLS_SQL}) WHERE v <> 0 GROUP BY i
"""

ITEM_USER_ENTRIES_SQL = f"""
SELECT j AS i, i AS j, v FROM ({CELLS_SQL}) WHERE v <> 0
"""

TERM_ROWS_SQL = f"""
SELECT j AS row_id, ({USERS_SQL}) AS size, list(i ORDER BY i) AS idx, list(v ORDER BY i) AS vals
FROM ({TERM_ENTRIES_SQL}) WHERE v <> 0 GROUP BY j
"""

FEATURE_ROWS_SQL = f"""
SELECT k::BIGINT AS row_id, ({USERS_SQL}) AS size, list(row_id ORDER BY row_id) AS idx,
       list(x ORDER BY row_id) AS vals
FROM ({SNAPSHOT_ELEMENTS_SQL}) WHERE x <> 0 GROUP BY k
"""

FEATURE_ITEM_PRODUCT_SQL = f"""
SELECT e.k::INT AS i, c.j, sum(e.x * c.v) AS v
FROM ({SNAPSHOT_ELEMENTS_SQL}) e JOIN ({CELLS_SQL}) c ON c.i = e.row_id
GROUP BY e.k, c.j HAVING sum(e.x * c.v) <> 0
"""

SNAPSHOT_GRAM_SQL = f"""
SELECT a.k::INT AS i, b.k::INT AS j, sum(a.x * b.x) AS v
FROM ({SNAPSHOT_ELEMENTS_SQL}) a JOIN ({SNAPSHOT_ELEMENTS_SQL}) b USING (row_id)
GROUP BY a.k, b.k
"""

TERM_GRAM_SQL = f"""
WITH e AS ({TERM_ENTRIES_SQL})
SELECT a.j AS i, b.j AS j, sum(a.v * b.v) AS v
FROM e a JOIN e b ON a.i = b.i GROUP BY a.j, b.j HAVING sum(a.v * b.v) <> 0
"""

USER_GROUP_TOTALS_SQL = f"""
SELECT c.i, g.j, sum(c.v * g.v) AS v FROM ({CELLS_SQL}) c JOIN item_groups g ON c.j = g.i GROUP BY c.i, g.j
"""

GROUP_GRAM_SQL = f"""
WITH m AS ({USER_GROUP_TOTALS_SQL})
SELECT a.j AS i, b.j AS j, sum(a.v * b.v) AS v
FROM m a JOIN m b ON a.i = b.i GROUP BY a.j, b.j HAVING sum(a.v * b.v) <> 0
"""

GROUP_COVARIANCE_SQL = f"""
WITH m AS (SELECT c.i, g.j, sum(c.v * g.v) AS v FROM ({FINITE_CELLS_SQL}) c JOIN item_groups g ON c.j = g.i GROUP BY c.i, g.j),
n AS (SELECT ({USERS_SQL})::DOUBLE AS n),
present AS (SELECT DISTINCT i FROM m),
grid AS (SELECT p.i, r.range::BIGINT AS j FROM present p CROSS JOIN range(50) r),
d AS (SELECT g.i, g.j, coalesce(m.v, 0.0) AS v FROM grid g LEFT JOIN m ON m.i = g.i AND m.j = g.j),
mu AS (SELECT r.range::BIGINT AS j, coalesce(sum(d.v), 0.0) / any_value(n.n) AS mu
       FROM range(50) r CROSS JOIN n LEFT JOIN d ON d.j = r.range GROUP BY r.range),
c AS (SELECT d.i, d.j, d.v - mu.mu AS x, mu.mu FROM d JOIN mu USING (j)),
absent AS (SELECT n.n - (SELECT count(*) FROM present) AS k FROM n)
SELECT a.j AS i, b.j AS j,
       (coalesce(p.s, 0.0) + absent.k * a.mu * b.mu) / (n.n - 1) AS v
FROM mu a CROSS JOIN mu b CROSS JOIN n CROSS JOIN absent
LEFT JOIN (SELECT x.j AS a, y.j AS b, sum(x.x * y.x) AS s FROM c x JOIN c y ON x.i = y.i GROUP BY x.j, y.j) p
  ON p.a = a.j AND p.b = b.j
"""

FEATURE_QUARANTINE_SQL = """
SELECT row_id, loaded_at, CASE WHEN vec IS NULL THEN NULL ELSE len(vec) END::INTEGER AS n_elements,
       CASE WHEN vec IS NULL THEN 'null_vec' WHEN len(vec) <> 32 THEN 'wrong_length'
            ELSE 'null_element' END AS reason
FROM user_features
WHERE vec IS NULL OR len(vec) <> 32 OR len(list_filter(vec, lambda x: x IS NULL)) > 0
"""

TERMS_QUARANTINE_SQL = """
SELECT row_id, size, n_idx, reason FROM (
  SELECT row_id, size, CASE WHEN idx IS NULL THEN NULL ELSE len(idx) END::INTEGER AS n_idx,
    CASE WHEN idx IS NULL OR vals IS NULL THEN 'null_arrays'
         WHEN len(idx) <> len(vals) THEN 'length_mismatch'
         WHEN len(list_filter(idx, lambda x: x IS NULL)) > 0 OR len(list_filter(vals, lambda x: x IS NULL)) > 0 THEN 'null_value'
         WHEN size <> 5000 THEN 'bad_size'
         WHEN len(list_filter(idx, lambda x: x < 0 OR x >= size)) > 0 THEN 'index_out_of_range'
         WHEN len(list_distinct(idx)) <> len(idx) THEN 'repeated_index'
    END AS reason
  FROM user_terms)
WHERE reason IS NOT NULL
"""

CELLS_QUARANTINE_SQL = """
SELECT i, j, v, CASE WHEN v IS NULL THEN 'null_v' ELSE 'bad_item' END AS reason
FROM user_cells WHERE v IS NULL OR j < 0 OR j >= 10000
"""

WEIGHT_SET_SQL = WEIGHTS_SQL

LAST_VECTORS_SQL = """
SELECT file, max(pos) AS pos, arg_max(vec, pos) AS vec, count(*) AS n_records,
       coalesce(len(arg_max(vec, pos)) = 32 AND len(list_filter(arg_max(vec, pos), lambda x: x IS NULL)) = 0, false) AS valid
FROM offset_vectors GROUP BY file
"""

MERGED_DIMENSIONS_SQL = """
WITH f AS (SELECT dir, file, trim(line) AS t FROM dim_files
           WHERE dir IN ('dims', 'dims_override') AND line_no = 1 AND trim(line) <> ''),
kv AS (SELECT dir, file, unnest(json_keys(t)) AS name, t FROM f),
vals AS (SELECT dir, file, name, json_extract(t, '$."' || name || '"') AS x FROM kv),
ok AS (SELECT dir, file, name,
              CASE WHEN json_type(x) IN ('UBIGINT', 'BIGINT') THEN x::VARCHAR::BIGINT
                   WHEN json_type(x) = 'VARCHAR' AND regexp_full_match(x ->> '$', '-?[0-9]+') THEN (x ->> '$')::BIGINT
              END AS value FROM vals)
SELECT dir, name, arg_max(value, file) AS value FROM ok WHERE value IS NOT NULL GROUP BY dir, name
"""

INFERRED_SHAPES_SQL = f"""
SELECT 'U' AS matrix, max(i) + 1 AS n_rows, max(j) + 1 AS n_cols FROM user_cells WHERE v IS NOT NULL AND j >= 0
UNION ALL SELECT 'T', max(row_id) + 1, 5000 FROM ({VALID_TERMS_SQL})
UNION ALL SELECT 'G', max(i) + 1, max(j) + 1 FROM item_groups
UNION ALL SELECT 'X', max(row_id) + 1, 32 FROM ({VALID_FEATURES_SQL})
"""

RESOLVED_SHAPES_SQL = f"""
WITH d AS ({MERGED_DIMENSIONS_SQL}),
v AS (SELECT name, coalesce(max(value) FILTER (WHERE dir = 'dims_override'), max(value) FILTER (WHERE dir = 'dims')) AS value
      FROM d GROUP BY name),
s(matrix, r, c) AS (VALUES ('U', 'users', 'items'), ('T', 'users', 'terms'), ('G', 'items', 'groups'), ('X', 'users', 'features'))
SELECT s.matrix, rv.value AS n_rows, cv.value AS n_cols
FROM s JOIN v rv ON rv.name = s.r JOIN v cv ON cv.name = s.c
"""
