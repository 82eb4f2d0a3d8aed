"""Exact top-k inner-product search with a pivot table.

The distances of all vectors to a few pivots are computed once. For a query q and a vector x,
every pivot p gives |d(q, p) - d(x, p)| <= d(q, x); the largest of these lower bounds limits
the inner product from above, since q.x = (|q|^2 + |x|^2 - d(q, x)^2) / 2. Candidates are
evaluated in the order of that limit until no other can reach the k-th best score.

Queries and candidates meet in blocks: each task holds one block of either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 16
QUERY_BLOCK = 512
CANDIDATE_BLOCK = 16_384
FIRST_BATCH = 256


def _pivots(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each length of vectors, up to ``PIVOTS`` that lie far apart, from a sample of 1,000."""
    found: dict[int, list[np.ndarray]] = {}
    for row in vectors.orderBy(F.xxhash64("vector"), "id").limit(1000).collect():
        found.setdefault(len(row["vector"]), []).append(np.array(row["vector"], dtype=np.float64))
    pivots = {}
    for size, sample in found.items():
        rows = np.array(sample)
        chosen, near = [0], np.linalg.norm(rows - rows[0], axis=1)
        while len(chosen) < PIVOTS and near.max() > 0:
            chosen.append(int(near.argmax()))
            near = np.minimum(near, np.linalg.norm(rows - rows[chosen[-1]], axis=1))
        pivots[size] = rows[chosen]
    return pivots


def _blocks(vectors: DataFrame, rows: int, name: str, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Pack vectors of equal length into blocks of about ``rows``, with their distances to the pivots."""
    def pack(table: pa.Table) -> pa.Table:
        matrix = np.array(table.column("vector").combine_chunks().flatten(), dtype=np.int64).reshape(table.num_rows, -1)
        centres = pivots.get(matrix.shape[1], np.zeros((1, matrix.shape[1])))
        far = np.stack([np.linalg.norm(matrix - c, axis=1) for c in centres], axis=1)
        values = [table.column("size")[0].as_py(), table.column("block")[0].as_py(),
                  np.array(table.column("id"), dtype=np.int64).tobytes(), matrix.tobytes(), far.tobytes()]
        return pa.table({c: [v] for c, v in zip(("size", name, f"{name}_ids", f"{name}_rows", f"{name}_far"), values)})

    counts = vectors.groupBy(F.size("vector").alias("size")).agg(F.ceil(F.count(F.lit(1)) / rows).alias("blocks"))
    dealt = (vectors.withColumn("size", F.size("vector")).join(F.broadcast(counts), "size")
             .withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.col("blocks")).cast("int")))
    return dealt.select("id", "vector", "size", "block").groupBy("size", "block").applyInArrow(
        pack, f"size long, {name} long, {name}_ids binary, {name}_rows binary, {name}_far binary")


def _search(query: tuple, ids: np.ndarray, rows: np.ndarray, far: np.ndarray, squares: np.ndarray, k: int) -> tuple:
    query_id, q, q_far = query
    apart = np.abs(far - q_far[:, None]).max(axis=0)
    # The allowance covers rounding in the distances.
    most = (q @ q + squares - apart ** 2) / 2 + 1e-6 * (1 + q @ q + squares)
    most[ids == query_id] = -np.inf
    if len(ids) > FIRST_BATCH + k:
        first = np.argpartition(-most, FIRST_BATCH)[:FIRST_BATCH]
    else:
        first = np.arange(len(ids))
    first = first[most[first] > -np.inf]
    scores = rows[first] @ q
    if len(first) < len(ids) and len(first) >= k:
        worst = np.partition(scores, -k)[-k]
        waiting = most >= worst
        waiting[first] = False
        others = np.flatnonzero(waiting)
        if 4 * len(others) > len(ids):  # one pass over the block costs less than picking so many rows
            first, scores = np.append(first, others), np.append(scores, (rows @ q)[others])
        else:
            others = others[np.argsort(-most[others])]
            for at in range(0, len(others), 1024):
                batch = others[at:at + 1024]
                if most[batch[0]] < worst:
                    break
                first, scores = np.append(first, batch), np.append(scores, rows[batch] @ q)
                worst = np.partition(scores, -k)[-k]
        high = scores >= np.partition(scores, -k)[-k]
        first, scores = first[high], scores[high]
    best = np.lexsort((ids[first], -scores))[:k]
    return ids[first][best], scores[best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The k highest inner products of each query: ``query_id, rank, id_col, score``.

    ``vectors`` and ``queries`` hold integer ids and arrays of integers. A query is never
    its own result: rows with its id are left out. Ties go to the smaller id. Rows with a
    null id, a null vector or a null component take no part, and vectors are only compared
    with those of their length. Repeated rows count as rows of their own.
    """
    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
        return rows.where("id is not null and vector is not null and size(vector) > 0 and not exists(vector, x -> x is null)")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                size = pair["size"]
                ids, q_ids = (np.frombuffer(pair[c], dtype=np.int64) for c in ("c_ids", "q_ids"))
                rows, q_rows = (np.frombuffer(pair[c], dtype=np.int64).reshape(-1, size).astype(np.float64)
                                for c in ("c_rows", "q_rows"))
                far, q_far = (np.frombuffer(pair[c]).reshape(len(i), -1) for c, i in (("c_far", ids), ("q_far", q_ids)))
                far, squares = np.ascontiguousarray(far.T), (rows ** 2).sum(axis=1)
                if squares.max() < 2 ** 23 and (q_rows ** 2).sum(axis=1).max() < 2 ** 23:  # exact in 32 bits as well
                    rows, q_rows = rows.astype(np.float32), q_rows.astype(np.float32)
                found = [_search(q, ids, rows, far, squares, k) for q in zip(q_ids, q_rows, q_far)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(q_ids, [len(f[0]) for f in found])), pa.array(np.concatenate([f[0] for f in found])),
                     pa.array(np.concatenate([f[1] for f in found]).astype(np.int64))], names=["query_id", "id", "score"])

    candidates = usable(vectors)
    pivots = _pivots(candidates)
    stored = _blocks(candidates, CANDIDATE_BLOCK, "c", pivots)
    asked = _blocks(usable(queries), QUERY_BLOCK, "q", pivots)
    # Each block of queries goes to every block of candidates of its length.
    pairs = asked.join(stored, "size").repartition("size", "q", "c")
    found = pairs.mapInArrow(search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
