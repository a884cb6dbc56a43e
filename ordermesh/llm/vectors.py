"""Near-duplicate vectors found with pruned neighbour graphs.

Equal vectors count as one. The rest are dealt to the clusters of a few
centroids, each vector to every cluster whose centroid is nearly as close as the
nearest, so that clusters overlap where close vectors could be parted. Each
cluster links its vectors in a flat graph whose neighbour lists are robustly
pruned: a neighbour is kept only if no kept one is much closer to it. A vector's
lists from all its clusters are united. Then each vector is searched for in its
nearest cluster: a greedy search from the cluster's medoid and the vector's own
list, which expands over every vector within range. Matches are verified by
cosine in double precision, and a sample of vectors is compared with all others
to audit the recall; where it is too low, clusters overlap more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.llm import graphs
from ordermesh.sources import sinks

#: Vectors that train the centroids, vectors to a cluster on average, and the most centroids (they are sent to every task).
SAMPLE, CLUSTER, CENTROIDS = 20_000, 1_000, 2_048
#: Vectors that one task compares; a larger cluster is cut into slices that are searched two by two.
SLICE = 6_000
#: Neighbours of a vector in a graph, candidates they are pruned from, and how much closer a kept one has to be to prune another.
DEGREE, POOL, SLACK = 24, 64, 1.2
#: Vectors kept open in a greedy search.
BEAM = 16
#: How much smaller than the best centroid's cosine another one's may be for its cluster to get the vector, by attempt.
MARGINS = (0.1, 0.2, 0.4)
AUDITED, RECALL = 64, 0.95


def centroids(sample: np.ndarray, count: int, rounds: int = 8, seed: int = 0) -> np.ndarray:
    """Unit centroids of a spherical k-means."""
    centres = sample[np.random.default_rng(seed).choice(len(sample), min(count, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([(sample[i : i + 4096] @ centres.T).argmax(1) for i in range(0, len(sample), 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def pruned_neighbours(unit: np.ndarray) -> list[np.ndarray]:
    """Each vector's robustly pruned neighbours among ``unit``, and the vectors whose two nearest it is among.

    The latter make sure that a path leads to every vector, however dense its surroundings are.
    """
    out = []
    for at in range(0, len(unit), 512):
        near = unit[at : at + 512] @ unit.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -2
        pool = np.argpartition(-near, min(POOL, len(unit) - 1), axis=1)[:, :POOL]
        for row, candidates in zip(near, pool, strict=True):
            candidates = candidates[np.argsort(-row[candidates], kind="stable")]
            candidates = candidates[row[candidates] > -2]
            apart = np.sqrt(np.maximum(0, 2 - 2 * unit[candidates] @ unit[candidates].T))
            away = np.sqrt(np.maximum(0, 2 - 2 * row[candidates]))
            open_, kept = np.ones(len(candidates), bool), []
            for i in range(len(candidates)):
                if open_[i]:
                    kept.append(i)
                    if len(kept) == DEGREE:
                        break
                    open_ &= SLACK * apart[i] > away
            out.append(candidates[kept])
    back: list[list[int]] = [[] for _ in out]
    for i, kept in enumerate(out):
        for near in kept[:2]:
            back[near].append(i)
    return [np.unique(np.append(kept, more).astype(np.int64)) for kept, more in zip(out, back, strict=True)]


def search(unit: np.ndarray, graph: list[np.ndarray], medoid: int, own: int, least: float) -> np.ndarray:
    """Places of the vectors within range of ``unit[own]``, itself left out.

    The beam follows the best open vectors until none of them is better than
    those seen; vectors in range are always followed, so the search expands
    over the whole range once it has reached it.
    """
    target = unit[own]
    seen = np.zeros(len(unit), bool)
    seen[own] = True
    fresh = np.unique(np.append(graph[own], medoid))
    fresh = fresh[fresh != own]
    places, near, done = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, bool)
    while len(fresh):
        seen[fresh] = True
        places, near, done = np.append(places, fresh), np.append(near, unit[fresh] @ target), np.append(done, np.zeros(len(fresh), bool))
        follow = ~done & (near >= min(least, np.partition(near, -BEAM)[-BEAM] if len(near) > BEAM else -2))
        done |= follow
        fresh = np.unique(np.concatenate([np.zeros(0, np.int64), *(graph[p] for p in places[follow])]))
        fresh = fresh[~seen[fresh]]
    return places[near >= least]


def _unit(values: pd.Series) -> np.ndarray:
    x = np.stack(values.to_numpy()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _clustered(vectors: DataFrame, centres: np.ndarray, margin: float) -> DataFrame:
    """(vec, copies, embedding, cluster, home): every cluster a vector is dealt to; home is its nearest."""
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 2048) for i in range(0, len(batch), 2048)):
                near = _unit(part.column("embedding").to_pandas()) @ shared.value.T
                best = near.argmax(1)
                row, cluster = np.nonzero(near >= near.max(1, keepdims=True) - margin)
                yield pa.RecordBatch.from_arrays([*(part.column(c).take(pa.array(row)) for c in ("vec", "copies", "embedding")), pa.array(cluster, pa.int32()), pa.array(best[row] == cluster)], ["vec", "copies", "embedding", "cluster", "home"])

    return vectors.mapInArrow(deal, "vec bigint, copies bigint, embedding array<double>, cluster int, home boolean")


def _paired_slices(dealt: DataFrame) -> DataFrame:
    """Adds (low, high), the pair of slices that a task compares; a cluster of one slice has the pair (0, 0)."""
    sizes = dealt.groupBy("cluster").agg(F.ceil(F.count("*") / SLICE).alias("slices"))
    cut = dealt.join(F.broadcast(sizes), "cluster").withColumn("slice", F.pmod(F.xxhash64("vec"), "slices"))  # at most CENTROIDS rows
    others = F.expr("CASE WHEN slices = 1 THEN array(0L) ELSE filter(sequence(0L, slices - 1), s -> s <> slice) END")
    return cut.withColumn("other", F.explode(others)).select("*", F.least("slice", "other").alias("low"), F.greatest("slice", "other").alias("high")).drop("other", "slices")


def _matches(dealt: DataFrame, least: float) -> DataFrame:
    """(vec, links, root): how many vectors each is linked with, copies counted, and one that links lead to."""
    groups = ["cluster", "low", "high"]

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["vec"].to_numpy()
        return pd.DataFrame({"vec": ids, "near": [ids[n] for n in pruned_neighbours(_unit(rows["embedding"]))]})

    def look(rows: pd.DataFrame) -> pd.DataFrame:
        ids, copies, home, piece = (rows[c].to_numpy() for c in ("vec", "copies", "home", "slice"))
        unit = _unit(rows["embedding"])
        order = np.argsort(ids)
        graph = []
        for near in rows["near"]:
            near = np.unique(np.concatenate(list(near)))
            at = np.minimum(np.searchsorted(ids, near, sorter=order), len(ids) - 1)
            graph.append(order[at][ids[order[at]] == near])
        medoid = int((unit @ unit.mean(0)).argmax())
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        found, parent = [], np.arange(len(ids))

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = i = parent[parent[i]]
            return i

        for own in np.flatnonzero(home):
            near = search(unit, graph, medoid, own, least)
            if low != high:  # pairs within a slice belong to the slice's first task
                near = near[(piece[near] != piece[own]) | (high == (1 if piece[own] == 0 else piece[own])) & (low == 0)]
            if len(near):
                found.append((own, copies[near].sum()))
                for other in near:
                    parent[root(other)] = root(own)
        links = dict(found)
        joined = [i for i in range(len(ids)) if i in links or root(i) != i]
        return pd.DataFrame({"vec": ids[joined], "links": [links.get(i, 0) for i in joined], "root": ids[[root(i) for i in joined]]}).astype("int64")

    cut = _paired_slices(dealt)
    lists = cut.groupBy(*groups).applyInPandas(build, "vec bigint, near array<bigint>").groupBy("vec").agg(F.collect_list("near").alias("near"))
    return cut.join(lists, "vec").groupBy(*groups).applyInPandas(look, "vec bigint, links bigint, root bigint")


def _recall(vectors: DataFrame, found: DataFrame, least: float) -> float:
    """Share of all links of a sample of vectors that were found, against a comparison with every vector."""
    sample = vectors.orderBy(F.xxhash64("vec")).limit(AUDITED // 2)
    # Half of the sample is drawn from vectors with links, so that there is something to miss.
    linked = found.select("vec").distinct().orderBy(F.xxhash64("vec")).limit(AUDITED // 2).join(vectors, "vec")
    queries = sample.unionByName(linked.select(*sample.columns)).dropDuplicates(["vec"]).toPandas()
    ids, unit = queries["vec"].to_numpy(), _unit(queries["embedding"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                near = _unit(batch.column("embedding").to_pandas()) @ unit.T >= least
                near &= batch.column("vec").to_numpy()[:, None] != ids
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array((near * batch.column("copies").to_numpy()[:, None]).sum(0))], ["vec", "real"])

    real = vectors.mapInArrow(compare, "vec bigint, real bigint").groupBy("vec").agg(F.sum("real").alias("real"))
    got = found.groupBy("vec").agg(F.sum("links").alias("links"))
    row = real.join(got, "vec", "left").agg(F.sum("real"), F.sum(F.least("real", F.coalesce("links", F.lit(0))))).first()
    return row[1] / row[0] if row[0] else 1.0


def link(embeddings: DataFrame, cosine: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings``.

    Two vectors are linked when their cosine is at least ``cosine``;
    ``component_id`` is the smallest vec_id reachable by links and ``kept`` marks
    the row that bears it. Vectors that are NULL, all zero, or hold a NULL, an
    infinity or a NaN have no links, and neither have vectors of different
    lengths with each other. Repeated rows are linked copies; a NULL vec_id has
    a NULL component; an empty table gives no rows; other columns are ignored.
    """
    sinks.work_root(embeddings.sparkSession)
    values = F.col("embedding").cast("array<double>")
    fit = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    # Adding 0.0 makes -0.0 equal to 0.0.
    rows = embeddings.select(F.col("vec_id").cast("bigint"), F.when(fit, F.transform(values, lambda x: x + F.lit(0.0))).alias("embedding"))
    same = F.sha2(F.to_json(F.struct("embedding")), 256)
    rows = rows.withColumn("same", F.when(F.col("embedding").isNotNull(), same))
    groups = rows.where("same IS NOT NULL").groupBy("same").agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")).where("vec IS NOT NULL").checkpoint()

    found = embeddings.sparkSession.createDataFrame([], "vec bigint, links bigint, root bigint")
    for size in [r[0] for r in groups.select(F.size("embedding")).distinct().collect()]:
        vectors = groups.where(F.size("embedding") == size).select("vec", "copies", "embedding")
        count = vectors.count()
        sample = vectors.where(F.pmod(F.xxhash64("vec"), F.lit(1_000_000)) < 1_000_000 * min(1.0, SAMPLE / count)).toPandas()
        centres = centroids(_unit(sample["embedding"]) if len(sample) else np.eye(1, size), min(CENTROIDS, -(-count // CLUSTER)))
        for margin in MARGINS:
            matches = _matches(_clustered(vectors, centres, margin), cosine).checkpoint()
            if _recall(vectors, matches, cosine) >= RECALL:
                break
        else:
            raise RuntimeError(f"fewer than {RECALL:.0%} of the links between vectors of length {size} were found")
        found = found.unionByName(matches)

    reached = graphs.components(found.select(F.col("vec").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec").agg(F.sum("links").alias("links"))
    labelled = groups.select("same", "vec", "copies").join(counts, "vec", "left").join(reached.withColumnRenamed("id", "vec"), "vec", "left")
    labelled = labelled.select("same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "vec").alias("component_id"))
    out = rows.drop("embedding").join(labelled, "same", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(F.col("same").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
