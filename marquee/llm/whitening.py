"""Whitening of embeddings: uncorrelated directions of variance one, largest variance first.

Covariances come from variances alone: Var(a + b) = Var(a) + Var(b) + 2 Cov(a, b). So the
tasks only sum squares, one sum for each dimension and one for each pair of dimensions. The
vectors are integers and lose a whole number close to their mean before they are squared,
so every sum is exact, in whatever order the tasks finish. What reaches the driver is the
sums, whose number depends on the vectors' length and not on how many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.scratch import Scratch

#: Directions with a smaller share of the variance than this are rounding and left out.
LEAST_SHARE = 1e-13


@dataclass
class Centre:
    """A vector length's number of vectors, whole numbers near their means, and the sums that these leave."""
    n: int
    near: np.ndarray
    rest: np.ndarray


@dataclass
class Whitener:
    centre: Centre
    directions: np.ndarray
    explained: np.ndarray


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors of a batch, one matrix for each length."""
    sizes = pc.list_value_length(batch.column(1))
    for size in pc.unique(sizes).to_pylist():
        rows = batch.filter(pc.equal(sizes, size))
        yield rows.column(0), rows.column(1).flatten().to_numpy().reshape(-1, size)


def _centres(rows: DataFrame) -> dict[int, Centre]:
    totals = (rows.select(F.size("vector").alias("size"), F.posexplode("vector").alias("at", "x"))
              .groupBy("size", "at").agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("total")))
    found: dict[int, list] = {}
    for r in totals.orderBy("size", "at").collect():
        found.setdefault(r["size"], []).append((r["n"], r["total"]))
    return {size: Centre(sums[0][0], np.array([round(s / n) for n, s in sums]),
                         np.array([s - n * round(s / n) for n, s in sums])) for size, sums in found.items()}


def _pair_squares(centred: np.ndarray) -> np.ndarray:
    """Sums over rows of (a + b)^2 for every pair of dimensions, as Python integers.

    The diagonal holds those of a^2. Rows go in groups whose sums stay within 64 bits.
    """
    size = centred.shape[1]
    total = np.zeros((size, size), dtype=object)
    largest = 2 * int(np.abs(centred).max()) + 1
    step = 2 ** 62 // largest ** 2
    if not step:
        raise ValueError("a component is further than 2^30 from its mean")
    for at in range(0, len(centred), step):
        columns = np.ascontiguousarray(centred[at:at + step].T)
        for i, column in enumerate(columns):
            both = columns[i:] + column
            both[0] = column
            total[i, i:] += np.einsum("ij,ij->i", both, both)
    return total


def _covariances(rows: DataFrame, centres: dict[int, Centre]) -> dict[int, np.ndarray]:
    """The covariance matrix of each vector length, exact but for the last rounding."""
    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, matrix in _matrices(batch):
                size = matrix.shape[1]
                sums[size] = sums.get(size, 0) + _pair_squares(matrix - centres[size].near)
        for size, total in sums.items():
            i, j = np.triu_indices(size)
            yield pa.RecordBatch.from_pydict({"size": np.full(len(i), size), "i": i, "j": j,
                                              "squares": [str(x) for x in total[i, j]]})

    sums = (rows.mapInArrow(squares, "size long, i long, j long, squares string")
            .groupBy("size", "i", "j").agg(F.sum(F.col("squares").cast("decimal(38,0)")).alias("squares")))
    found = {size: np.zeros((size, size), dtype=object) for size in centres}
    for r in sums.collect():
        # n^2 times the variance of a dimension or of the sum of two.
        n, rest = centres[r.size].n, centres[r.size].rest
        left = int(rest[r.i]) + (int(rest[r.j]) if r.i != r.j else 0)
        found[r.size][r.i, r.j] = n * int(r.squares) - left ** 2
    for size, spread in found.items():
        single = spread.diagonal().copy()
        for i in range(size):
            for j in range(i + 1, size):
                spread[i, j] = spread[j, i] = spread[i, j] - single[i] - single[j]
        n = centres[size].n
        found[size] = np.array([[x / (n * n if i == j else 2 * n * n) for j, x in enumerate(row)]
                                for i, row in enumerate(spread)], dtype=np.float64)
    return found


def fit(rows: DataFrame, components: int) -> dict[int, Whitener]:
    """For each vector length, up to ``components`` scaled directions by falling variance."""
    centres = _centres(rows)
    found = {}
    for size, covariance in _covariances(rows, centres).items():
        variances, directions = np.linalg.eigh(covariance)
        total = np.trace(covariance)
        chosen = [i for i in np.argsort(-variances)[:components] if variances[i] > LEAST_SHARE * total]
        found[size] = Whitener(centres[size], directions[:, chosen] / np.sqrt(variances[chosen]), variances[chosen] / total)
    return found


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Each vector's place along the directions of most variance, scaled to variance one.

    ``vectors`` holds arrays of integers; scale and round real numbers first. Returns one row
    per vector and component: ``id_col, component`` (from 1, by falling variance), ``n`` (vectors
    fitted), ``deviation`` (sum over dimensions of (n * x - sum of x)^2, exact), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error`` (how far the
    covariance of the result is from the identity, at most).

    Vectors that are null, empty or hold a null take no part. Repeated rows and null ids count
    as vectors of their own. Vectors of another length form a space of their own. Where vectors vary
    in fewer directions than asked for, there are fewer components, and none if all are equal.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
            .where("vector is not null and size(vector) > 0 and not exists(vector, x -> x is null)"))
    fitted = fit(rows, components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, matrix in _matrices(batch):
                model = fitted[matrix.shape[1]]
                n, rest = model.centre.n, model.centre.rest
                centred = matrix - model.centre.near
                # (n * x - sum)^2 summed up, with x and the sum taken from the whole number near the mean.
                far = (n * n * (centred ** 2).sum(axis=1).astype(object) - 2 * n * (centred @ rest).astype(object)
                       + sum(int(r) ** 2 for r in rest))
                places = (centred - rest / n) @ model.directions
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.full(len(ids), matrix.shape[1])), pa.array([str(x) for x in far], pa.string()),
                     pa.array(list(places), pa.list_(pa.float64()))], names=["id", "size", "deviation", "places"])

    id_type = rows.schema["id"].dataType.simpleString()
    placed = Scratch(spark, "whitened").write(
        rows.mapInArrow(project, f"id {id_type}, size long, deviation string, places array<double>"))
    off = [F.abs(F.covar_pop(F.get("places", F.lit(i)), F.get("places", F.lit(j))) - float(i == j))
           for i in range(components) for j in range(i + 1)]
    errors = placed.groupBy("size").agg(F.array_max(F.array(*off)).alias("identity_error"))
    models = spark.createDataFrame([(size, m.centre.n, m.explained.tolist()) for size, m in fitted.items()],
                                   "size long, n long, shares array<double>")
    return (placed.join(models.join(errors, "size"), "size")
            .select("*", F.posexplode("places").alias("at", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), "n",
                    F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened",
                    F.get("shares", F.col("at")).alias("explained"), "identity_error"))
