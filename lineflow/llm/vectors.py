"""Links near-duplicate embeddings by Euclidean locality-sensitive hashing.

Vectors are scaled to length 1, projected on random directions and cut into steps of fixed
width; ten such step numbers make a bucket, and sixteen tables use different directions.
Two vectors at the cosine limit share a bucket in at least one table with a probability of 97%,
closer ones almost surely. Every pair that shares a bucket is then compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineflow.llm.hashing import mix
from lineflow.operators.graph import connected_components
from lineflow.session import materialize

CHUNK = 500  # vectors of one bucket that meet in one piece of work
ROWS_PER_TILE = 20_000
LINKS = "node long, links long, root long"


def bucket_codes(vectors: np.ndarray, tables: int, projections: int, width: float, seed: int) -> np.ndarray:
    """One bucket code per vector and table, for unit vectors of the same length."""
    rng = np.random.default_rng([seed, vectors.shape[1]])
    directions = rng.standard_normal((vectors.shape[1], tables * projections))
    steps = np.floor(vectors @ directions / width + rng.random(tables * projections)).astype(np.int64)
    steps = steps.reshape(len(vectors), tables, projections).astype(np.uint64)
    codes = np.zeros((len(vectors), tables), np.uint64)
    for k in range(projections):
        codes = mix(codes ^ steps[:, :, k])
    return codes.view(np.int64)


def _unit(vectors: pa.Array) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors.to_numpy(zero_copy_only=False)])
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps very large and very small numbers in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``n`` rows and links between rows a and b, the first row that each is connected to."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b, root[a], root[b]):
            np.minimum.at(new, end, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _usable(vector: str) -> Column:
    """Not null, not zero, and without null or non-finite components."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.forall(vector, number) & F.exists(vector, lambda x: x != 0)


def link_near_duplicates(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    least_cosine: float = 0.93,
    tables: int = 16,
    projections: int = 10,
    width: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Rows link if their labels are equal and not null and their cosine, in double precision, is
    ``least_cosine`` or more. ``n_links`` counts the other rows linked directly, ``component_id``
    is the smallest id reachable over links, the row's own included, and ``kept`` says that it
    is the row's own. Vectors that are null, zero or hold null or non-finite numbers link with
    nothing, and neither do vectors of different lengths. Equal vectors are compared once for
    all their rows. Null ids are never the smallest.
    """
    rows = vectors.select(
        F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label")
    )
    usable = F.coalesce(F.col("label").isNotNull() & _usable("vector"), F.lit(False))
    rows = materialize(
        rows.select("id", "label", F.when(usable, F.col("vector")).alias("vector"), F.when(usable, F.xxhash64("label", "vector")).alias("node")),
        "vectors",
    )
    distinct = rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("members"), F.min("id").alias("least")
    )

    def add_codes(batches):
        for batch in batches:
            sizes = np.array([len(v) for v in batch["vector"]], np.int64)
            codes = np.zeros((len(sizes), tables), np.int64)
            for size in np.unique(sizes):
                same = np.flatnonzero(sizes == size)
                codes[same] = bucket_codes(_unit(batch["vector"].take(pa.array(same))), tables, projections, width, seed)
            column = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, tables, dtype=np.int32), codes.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "codes"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema) + ", codes array<long>"
    coded = materialize(distinct.mapInArrow(add_codes, schema), "vector-codes")
    own = F.struct("node", "members", "vector", "codes").alias("own")
    placed = coded.select(own, F.posexplode("codes").alias("table", "code"), "label", F.size("vector").alias("size")).withColumn(
        "bucket", F.xxhash64("label", "size", "table", "code")
    )
    # A bucket of many vectors is cut into chunks, and each pair of chunks is work of its own.
    chunks = placed.groupBy("bucket").count().where("count > 1").select("bucket", F.ceil(F.col("count") / CHUNK).alias("chunks"))
    tiles = int(coded.count() * tables // ROWS_PER_TILE) + 1
    chunk = F.pmod(F.xxhash64("own.node"), F.col("chunks"))
    met = (
        placed.join(chunks, "bucket")
        .select("own", "table", "bucket", chunk.alias("chunk"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("other"))
        .withColumn("work", F.xxhash64("bucket", F.least("chunk", "other"), F.greatest("chunk", "other")))
        .select("own.*", "table", "work", "chunk", (F.col("chunk") == F.col("other")).alias("inner"), F.pmod("work", F.lit(tiles)).alias("tile"))
    )

    def compare(key: tuple, tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks().sort_by([("work", "ascending"), ("chunk", "ascending"), ("node", "ascending")])
        work, chunk, table = (tile[c].to_numpy() for c in ("work", "chunk", "table"))
        inner = tile["inner"].to_numpy()
        node, members = tile["node"].to_numpy(), tile["members"].to_numpy()
        codes = np.stack(tile["codes"].to_numpy())
        vectors = tile["vector"].combine_chunks()
        lengths = np.array([len(v) for v in vectors])
        units = np.zeros((len(work), lengths.max()))
        for size in np.unique(lengths):
            same = np.flatnonzero(lengths == size)
            units[same, :size] = _unit(vectors.take(pa.array(same)))
        pairs_a, pairs_b = [], []
        a = np.arange(len(work))
        for step in range(1, len(work)):  # rows of the same work stand side by side
            a = a[a + step < len(work)]
            a = a[work[a] == work[a + step]]
            if not len(a):
                break
            b = a + step
            new = inner[a] | (chunk[a] != chunk[b])
            for earlier in range(tables - 1):  # a pair counts in the first table where it meets
                new &= (table[a] <= earlier) | (codes[a, earlier] != codes[b, earlier])
            x, y = a[new], b[new]
            close = np.einsum("ij,ij->i", units[x], units[y]) >= least_cosine
            pairs_a.append(x[close])
            pairs_b.append(y[close])
        x, y = (np.concatenate(p) if p else np.empty(0, np.int64) for p in (pairs_a, pairs_b))
        links = np.bincount(x, members[y], len(work)) + np.bincount(y, members[x], len(work))
        root = node[_local_roots(len(work), x, y)]
        linked = links > 0
        return pa.table({"node": node[linked], "links": links[linked].astype(np.int64), "root": root[linked]})

    links = materialize(met.groupBy("tile").applyInArrow(compare, LINKS), "vector-links")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    edges = links.select(F.col("node").alias("src"), F.col("root").alias("dst")).where("src <> dst").distinct()
    groups = connected_components(edges)
    known = (
        coded.select("node", "members", "least")
        .join(counts, "node", "left")
        .join(groups, "node", "left")
        .withColumn("group", F.coalesce("component", "node"))
    )
    smallest = known.groupBy("group").agg(F.min("least").alias("smallest"))
    known = known.join(smallest, "group").select(
        "node", "smallest", (F.coalesce("links", F.lit(0)) + F.col("members") - 1).alias("links")
    )
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("smallest"))
    return rows.select("id", "node").join(known, "node", "left").select(
        F.col("id").alias(vec_id),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )
