"""Learning operators built from aggregations: a frequency classifier and k-means.

``frequency_classifier`` predicts a label from a key by the label most often seen with
that key in training, backing off through coarser keys to the overall majority label. Its
training is a pair of grouped counts and its scoring an equi-join, so it scales with the
data like any aggregation.

``kmeans_fixed_point`` runs Lloyd's algorithm to a fixed point: Spark ML's
k-means|| picks the starting centres. Many steps then run on sums of rows instead of the rows:
rows far from every border between clusters are added up by cluster, the others by small
cells, which get smaller as the centres settle. Last, each step assigns every row to its nearest
centre with column expressions and recomputes the centres with one grouped mean. Only the
centres and a bounded number of sums reach the driver. The loop stops when no centre moves by
more than rounding, since sums merged in another order differ in their last bits, at which point each centre is the mean of its members and every row is at
least as close to its own centre as to any other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineflow.operators.joins import broadcast_if_small


def majority_per_key(train: DataFrame, key: str, label: str) -> DataFrame:
    """``key, label``: the most frequent label per key (ties go to the smallest label)."""
    counts = train.groupBy(key, label).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key).orderBy(F.col("_n").desc(), F.col(label))
    return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(key, label)


def frequency_classifier(
    train: DataFrame, score: DataFrame, keys: Sequence[str], label: str, out: str = "prediction"
) -> DataFrame:
    """Predict ``label`` for ``score`` rows from the first of ``keys`` seen in training.

    ``keys`` go from most to least specific; a row whose keys were never seen gets the
    overall majority label. Every prediction is a label seen in training.
    """
    # The overall majority label is a scalar subquery over the per-label counts.
    overall = majority_per_key(train.withColumn("_all", F.lit(1)), "_all", label).select(label).scalar()
    result = score
    pred: Column | None = None
    for i, key in enumerate(keys):
        model = broadcast_if_small(majority_per_key(train.where(F.col(key).isNotNull()), key, label))
        name = f"_p{i}"
        result = result.join(model.withColumnRenamed(label, name), key, "left")
        pred = F.col(name) if pred is None else F.coalesce(pred, F.col(name))
    pred = overall if pred is None else F.coalesce(pred, overall)
    return result.withColumn(out, pred).drop(*[f"_p{i}" for i in range(len(keys))])


def _assign(features: Sequence[str], centres: list[list[float]]) -> tuple[Column, Column]:
    """Nearest-centre index and distance as column expressions over the feature columns."""
    d2 = []
    for c in centres:
        s = None
        for f, v in zip(features, c):
            term = (F.col(f) - F.lit(float(v))) * (F.col(f) - F.lit(float(v)))
            s = term if s is None else s + term
        d2.append(s)
    best = F.least(*d2) if len(d2) > 1 else d2[0]
    idx = None
    for j in reversed(range(len(d2))):
        idx = F.when(d2[j] == best, F.lit(j)) if idx is None else F.when(d2[j] == best, F.lit(j)).otherwise(idx)
    return idx.cast("int"), F.sqrt(best)


MOST_CELLS = 200_000  # sums that the driver takes at a time


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.sqrt(sum((x[:, i, None] - centres[:, i]) ** 2 for i in range(x.shape[1])))


def _cell_sums(points: DataFrame, features: Sequence[str], centres: np.ndarray, reach: float, size: float) -> DataFrame:
    """Count and sums of the rows by cluster or, where a centre that moves by ``reach`` may
    change the cluster, by cells of the given size (cluster -1)."""
    cells = [f"_cell{i}" for i in range(len(features))]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
            d = _distances(x, centres)
            nearest = np.partition(d, 1, axis=1)
            far = nearest[:, 1] - nearest[:, 0] > 2 * reach
            cell = np.where(far[:, None], 0, np.floor(x / size))
            columns = [np.where(far, d.argmin(axis=1), -1), *cell.T, *x.T]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["_cluster", *cells, *features])

    schema = ", ".join(["_cluster long", *[f"`{name}` double" for name in [*cells, *features]]])
    placed = points.select(*features).mapInArrow(place, schema)
    return placed.groupBy("_cluster", *cells).agg(F.count(F.lit(1)).alias("_n"), *[F.sum(f).alias(f) for f in features])


def _settle_on_sums(points: DataFrame, features: Sequence[str], centres: list[list[float]], passes: int = 40) -> list[list[float]]:
    """Centres close to a fixed point, found in few passes over the rows."""
    now, k = np.array(centres), len(centres)
    size = _distances(now, now).max() / 32
    if not size:  # one centre only
        return centres
    reach = math.inf
    for _ in range(passes):
        found = _cell_sums(points, features, now, reach, size).limit(MOST_CELLS + 1).toArrow()
        if len(found) > MOST_CELLS:
            reach = min(reach, 2 * size) / 4
            continue
        cluster, n = found["_cluster"].to_numpy(), found["_n"].to_numpy()
        sums = np.column_stack([found[f].to_numpy() for f in features])
        means, near, start = sums / n[:, None], cluster < 0, now
        for _ in range(2000):
            cluster = np.where(near, _distances(means, now).argmin(axis=1), cluster)
            members = np.bincount(cluster, n, k)
            if not members.all():
                return now.tolist()
            new = np.column_stack([np.bincount(cluster, column, k) for column in sums.T]) / members[:, None]
            settled, now = np.allclose(new, now, 1e-12, 1e-12), new
            if settled or np.sqrt(((now - start) ** 2).sum(axis=1)).max() > reach:
                break
        if settled and np.allclose(now, start, 1e-12, 1e-12):
            break
        if settled:
            reach, size = min(reach, 4 * size) / 4, size / 4
    return now.tolist()


def kmeans_fixed_point(
    points: DataFrame, features: Sequence[str], k: int, seed: int = 7, max_iter: int = 300
) -> tuple[DataFrame, list[list[float]]]:
    """Cluster ``points`` into ``k`` non-empty clusters; adds ``cluster`` and ``distance``.

    ``points`` should be checkpointed or cached by the caller: every step re-reads it.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=list(features), outputCol="_vec").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="_vec", maxIter=20).fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    centres = _settle_on_sums(points, features, centres)
    for _ in range(max_iter):
        idx, dist = _assign(features, centres)
        assigned = points.select(*features, idx.alias("cluster"), dist.alias("distance"))
        rows = assigned.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in features]).collect()
        new = [list(c) for c in centres]
        seen = set()
        for r in rows:
            new[r["cluster"]] = [float(r[f]) for f in features]
            seen.add(r["cluster"])
        empty = [j for j in range(len(centres)) if j not in seen]
        if empty:
            # Re-seed an empty cluster with the point farthest from its centre.
            far = assigned.orderBy(F.col("distance").desc()).limit(1).first()
            new[empty[0]] = [float(far[f]) for f in features]
        if not empty and all(
            math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) for c0, c1 in zip(centres, new) for a, b in zip(c0, c1)
        ):
            break
        centres = new
    else:
        raise RuntimeError(f"k-means did not reach a fixed point in {max_iter} steps")
    idx, dist = _assign(features, centres)
    return points.select("*", idx.alias("cluster"), dist.alias("distance")), centres
