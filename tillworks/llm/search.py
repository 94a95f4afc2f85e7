"""Exact top-k inner product search using the no-random-access (NRA) algorithm over sorted lists.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2001). Vectors and queries are both
partitioned into blocks of bounded size. Each task searches one vector block for one query block, and the
per-block results are then merged into each query's global top k. Nothing is broadcast.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions import ColumnOrName
from tillworks.llm.executors import ship_package
from tillworks.operators.ranking import top_n_per_key

_QUERY_BATCH_SIZE = 32
_INT64_INFO = np.iinfo(np.int64)


class SortedLists:
    """Per-dimension lists for a vector block, sorted by descending magnitude so one order works for both signs."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._rows = np.argsort(-np.abs(vectors), axis=0, kind="stable")
        self._values = np.take_along_axis(vectors, self._rows, axis=0)
        self._readings = [
            (0, np.zeros_like(vectors), np.ones(vectors.shape, bool), None)
        ]

    def best(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `k` rows (unordered) and their scores. Ties go to the lower row index.

        The components scanned so far give each row a partial score. Each unscanned component is at most as large
        in magnitude as the last value read from its list, which gives lower and upper bounds on the score. A query
        terminates once no other row can reach the `k` highest lower bounds. Only then are the top rows looked up
        to compute their exact scores.
        """
        n_rows = len(self._vectors)
        k = min(k, n_rows)
        top_rows = np.empty((len(queries), k), np.int64)
        pending = np.arange(len(queries))
        rows = np.arange(n_rows)
        scan_round = 0
        while len(pending):
            scan_round += 1
            seen, unseen_bounds = self._read(scan_round)
            # Scale the scores and subtract the row index to break ties.
            scaled_queries = queries[pending] * n_rows
            partial = scaled_queries @ seen[rows].T - rows
            margin = np.abs(scaled_queries) @ unseen_bounds[rows].T
            lower_bounds = partial - margin
            lower_bounds.partition(-k, axis=1)
            is_candidate = partial + margin >= lower_bounds[:, -k, None]
            is_resolved = is_candidate.sum(1) == k
            top_rows[pending[is_resolved]] = rows[
                is_candidate[is_resolved].nonzero()[1].reshape(-1, k)
            ]
            pending = pending[~is_resolved]
            rows = rows[is_candidate[~is_resolved].any(0)]
        return top_rows, (self._vectors[top_rows] * queries[:, None]).sum(2)

    def _read(self, scan_round: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the scanned values and bounds on the rest. Each round scans two thirds of the remaining entries."""
        if scan_round == len(self._readings):
            start, seen, is_unseen, _ = self._readings[-1]
            depth = len(self._rows) - (len(self._rows) - start) // 3
            seen, is_unseen = seen.copy(), is_unseen.copy()
            np.put_along_axis(
                seen, self._rows[start:depth], self._values[start:depth], axis=0
            )
            np.put_along_axis(is_unseen, self._rows[start:depth], False, axis=0)
            self._readings.append(
                (depth, seen, is_unseen, is_unseen * np.abs(self._values[depth - 1]))
            )
        _, seen, _, unseen_bounds = self._readings[scan_round]
        return seen, unseen_bounds


def quantise(vector: ColumnOrName, scale: int = 256) -> Column:
    """Quantise each component to `floor(scale * x)`. Return null if any component is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    block_values: int = 1 << 18,
) -> DataFrame:
    """Return each query's top `k` integer vectors by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    A query never matches its own id, and returns all other vectors if there are fewer than `k`. Ties go to the
    smaller id. Rows with a null id, vector or component are dropped; rows are deduplicated by id, keeping the
    greatest vector. Shorter vectors are zero-padded, and scores are clamped to the int64 range. Other columns are
    ignored. Each block holds about `block_values` components.
    """
    ship_package(vectors.sparkSession)
    rows, n_row_blocks = _assign_blocks(vectors, id_col, vector_col, block_values)
    probes, n_query_blocks = _assign_blocks(queries, id_col, vector_col, block_values)
    fanout = {
        n_blocks: F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        for n_blocks in (n_row_blocks, n_query_blocks)
    }
    rows = rows.select(
        "id",
        "vector",
        F.col("block").alias("row_block"),
        fanout[n_query_blocks].alias("query_block"),
    )
    probes = probes.select(
        "id",
        "vector",
        fanout[n_row_blocks].alias("row_block"),
        F.col("block").alias("query_block"),
    )
    combined = rows.withColumn("asks", F.lit(False)).union(
        probes.withColumn("asks", F.lit(True))
    )

    def search(group: pa.Table) -> pa.Table:
        return _search_block(
            group.filter(pc.invert(group["asks"])).sort_by("id"),
            group.filter(group["asks"]),
            k,
        )

    hits = combined.groupBy("row_block", "query_block").applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    ranked = top_n_per_key(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _assign_blocks(
    df: DataFrame, id_col: str, vector_col: str, block_values: int
) -> tuple[DataFrame, int]:
    projected = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<long>").alias("vector"),
    )
    valid = projected.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    n_rows, max_dim = valid.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_blocks = n_rows * max(max_dim or 0, 16) // block_values + 1
    deduplicated = top_n_per_key(valid, ["id"], [F.desc("vector")], 1, "block")
    return (
        deduplicated.withColumn(
            "block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
        ),
        n_blocks,
    )


def _search_block(rows: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    """Return each query's top-k candidates in this block. Fetch `k + 1`, since one may be the query itself."""
    query_ids, row_ids, scores = ([np.empty(0, np.int64)] for _ in range(3))
    if len(rows) and len(probes):
        vectors, queries = _to_exact_matrices(rows["vector"], probes["vector"])
        index = SortedLists(vectors)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            top_rows, top_scores = index.best(queries[batch], k + 1)
            query_ids.append(
                np.repeat(probes["id"][batch].to_numpy(), top_rows.shape[1])
            )
            row_ids.append(rows["id"].take(top_rows.ravel()).to_numpy())
            scores.append(
                top_scores.ravel()
                .clip(_INT64_INFO.min, _INT64_INFO.max)
                .astype(np.int64)
            )
    hits = pa.table(
        [np.concatenate(parts) for parts in (query_ids, row_ids, scores)],
        ["query_id", "vec_id", "score"],
    )
    return hits.filter(pc.not_equal(hits["query_id"], hits["vec_id"]))


def _to_exact_matrices(
    vectors: pa.ChunkedArray, queries: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert both inputs to equal-width matrices: float64 if all score bounds stay exact, otherwise Python ints."""
    combined = pa.chunked_array([*vectors.chunks, *queries.chunks])
    dims = pc.list_value_length(combined).to_numpy()
    matrix = np.zeros((len(combined), max(dims.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < dims[:, None]] = pc.list_flatten(
        combined
    ).to_numpy()
    max_abs = max(int(matrix.max()), -int(matrix.min()))
    matrix = matrix.astype(
        np.float64
        if (max_abs**2 * matrix.shape[1] + 1) * len(vectors) < 2**53
        else object
    )
    return matrix[: len(vectors)], matrix[len(vectors) :]
