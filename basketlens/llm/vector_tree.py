"""Approximate nearest neighbours by a hierarchical k-means tree searched best bin first.

The tree is fitted on a bounded sample; every vector is then filed under a
leaf.  A query walks the tree through a priority queue and visits the most
promising leaves.  How many leaves it takes is calibrated: for some queries the
true neighbours are found by comparing with every vector, and the visits are
widened until enough of those neighbours are reached.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.tables import stored
from basketlens.session import ship_package

#: Vectors of one leaf, and queries visiting it, are compared in blocks of about this many rows.
BLOCK_ROWS = 4096


class Tree(NamedTuple):
    """Centre of each node, its children's numbers (none for a leaf); node 0 is the root."""

    centres: np.ndarray
    children: list[np.ndarray]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf each vector is filed under: the nearest child at every level."""
        at = np.zeros(len(vectors), np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            children = self.children[node]
            if len(children) and len(rows):
                nearest = children[_nearest(vectors[rows], self.centres[children])]
                waiting += [(child, rows[nearest == child]) for child in children]
            else:
                at[rows] = node
        return at

    def visits(self, query: np.ndarray, count: int, sizes: dict[int, int] | None = None, enough: int = 0) -> list[int]:
        """The first ``count`` leaves met when the node with the largest inner product is opened next.

        Goes on until the leaves, whose ``sizes`` count ids, hold ``enough`` ids besides the query's own.
        """
        queue, found, others = [(0.0, 0)], [], 0
        while queue and (len(found) < count or others < enough):
            _, node = heapq.heappop(queue)
            children = self.children[node]
            if not len(children):
                found.append(node)
                others += max(sizes.get(node, 0) - 1, 0) if sizes else 0
            for nearness, child in zip((self.centres[children] @ query).tolist(), children.tolist()):
                heapq.heappush(queue, (-nearness, child))
        return found


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def fit_tree(vectors: np.ndarray, branches: int = 8, leaf_share: float = 1 / 64, rounds: int = 8, seed: int = 5) -> Tree:
    """Split vectors by k-means into ``branches`` groups, and each again, until a group holds ``leaf_share`` of them or less."""
    leaf_size = max(1, len(vectors) * leaf_share)
    random = np.random.default_rng(seed)
    centres, children, waiting = [vectors.mean(axis=0) if len(vectors) else np.zeros(vectors.shape[1])], [np.zeros(0, np.int64)], [(0, vectors)]
    while waiting:
        node, rows = waiting.pop()
        if len(rows) <= leaf_size:
            continue
        middle = rows[random.choice(len(rows), min(branches, len(rows)), replace=False)]
        for _ in range(rounds):
            group = _nearest(rows, middle)
            middle = np.stack([rows[group == g].mean(axis=0) for g in np.unique(group)])
        group = _nearest(rows, middle)
        groups = np.unique(group)
        if len(groups) < 2:  # copies of one vector
            continue
        children[node] = np.arange(len(centres), len(centres) + len(groups))
        for child, g in zip(children[node], groups):
            centres.append(middle[g])
            children.append(np.zeros(0, np.int64))
            waiting.append((child, rows[group == g]))
    return Tree(np.array(centres), children)


def nearest_rows(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int) -> pd.DataFrame:
    """Each query's ``count`` vectors of largest inner product, ties to the smaller id, never one of its own id."""
    found = []
    keep = min(count, len(ids))
    for start in range(0, len(queries) if keep else 0, 64):
        own, some = query_ids[start : start + 64], queries[start : start + 64]
        rough = some @ vectors.T
        rough[own[:, None] == ids] = -np.inf
        # Matrix products may differ in the last bits for equal vectors: judge near ties row by row.
        least = np.partition(rough, len(ids) - keep, axis=1)[:, len(ids) - keep]
        query, row = np.nonzero((rough >= (least - 1e-9 * np.maximum(1, np.abs(least)))[:, None]) & (rough > -np.inf))
        exact = (vectors[row] * some[query]).sum(axis=1)
        order = np.lexsort((ids[row], -exact, query))
        best = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < count]
        found.append(pd.DataFrame({"query_id": own[query[best]], "vec_id": ids[row[best]], "score": exact[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": ids[:0], "vec_id": ids[:0], "score": np.zeros(0)})


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    if isinstance(column, pd.Series):
        return np.stack(column.to_numpy()).astype(np.float64)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _file(batches: Iterator[pa.RecordBatch], tree: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.value.leaves(_matrix(batch.column(1))))], ["id", "vector", "is_query", "leaf"])


def _visit(batches: Iterator[pa.RecordBatch], tree: Broadcast, visits: int, sizes: dict[int, int], enough: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            lists = [tree.value.visits(query, visits, sizes, enough) for query in _matrix(batch.column(1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.int64()))], ["id", "vector", "leaves"])


def _compare_all(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray, count: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            vec_ids = batch.column(0).to_numpy()
            near = nearest_rows(ids, queries, vec_ids, _matrix(batch.column(1)), count)
            leaf = pd.Series(batch.column(2).to_numpy(), vec_ids)
            near["leaf"] = leaf[~leaf.index.duplicated()].reindex(near["vec_id"]).to_numpy()
            yield pa.RecordBatch.from_pandas(near, preserve_index=False)


def _first(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def _slot(slots: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(slots)).cast("int")


def calibrated_visits(filed: DataFrame, tree: Broadcast, sample: pd.DataFrame, count: int, recall: float) -> int:
    """Leaves to visit so that the sampled queries reach ``recall`` of their true neighbours."""
    queries = _matrix(sample["vector"])
    near = filed.mapInArrow(partial(_compare_all, ids=sample["id"].to_numpy(), queries=queries, count=count), "query_id long, vec_id long, score double, leaf long")
    truth = _first(near, count).toPandas()
    order = {i: {leaf: at for at, leaf in enumerate(tree.value.visits(query, len(tree.value.children)), 1)} for i, query in zip(sample["id"], queries)}
    needed = sorted(order[q][leaf] for q, leaf in zip(truth["query_id"], truth["leaf"]))
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))] if needed else 1


def nearest_neighbours(
    vectors: DataFrame, id_column: str, vector_column: str, is_query: Column, count: int = 20, recall: float = 0.97, fit_rows: int = 20_000, calibration_queries: int = 100, leaf_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return (query_id, rank, vec_id, score): the ``count`` vectors of largest inner product for each query.

    Queries are the rows that meet ``is_query``; candidates are all rows of
    another id.  Nearest first, ties to the smaller id; the score is computed
    in double precision.  The tree is fitted on up to ``fit_rows`` vectors and
    calibrated on up to ``calibration_queries`` queries, each compared with every
    vector; all vectors are filed and searched.  A leaf holds about a 64th of the
    vectors, and ``leaf_rows`` at most as long as there are fewer leaves than
    sampled vectors, so that clustered vectors are compared with their
    surroundings only, however large the table.  A query opens more leaves than calibrated
    where those hold too few candidates.  Rows without an id, and vectors that are null,
    zero, of another length than most, or hold a null or non-finite component,
    take no part.  Equal rows count once.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    cells = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = cells.filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite).distinct()
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.filter(F.size("vector") == (lengths["n"] if lengths else 0))
    drawn = usable.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(fit_rows).toPandas()
    if drawn.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = spark.sparkContext.broadcast(fit_tree(_matrix(drawn["vector"]), leaf_share=min(1 / 64, leaf_rows / lengths["count"])))
    filed = stored(usable.select("id", "vector", "is_query").mapInArrow(partial(_file, tree=tree), "id long, vector array<double>, is_query boolean, leaf long"), "filed-vectors")
    trial = filed.filter("is_query").select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(calibration_queries).toPandas()
    if trial.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    visits = calibrated_visits(filed.select("id", "vector", "leaf"), tree, trial, count, recall)
    # One row per leaf, and there are fewer leaves than sampled vectors.
    sizes = dict(filed.groupBy("leaf").agg(F.count_distinct("id")).toPandas().itertuples(index=False))
    visiting = filed.filter("is_query").select("id", "vector").mapInArrow(partial(_visit, tree=tree, visits=visits, sizes=sizes, enough=count), "id long, vector array<double>, leaves array<long>")
    visiting = visiting.select("id", "vector", F.explode("leaves").alias("leaf"))
    # One row per leaf here, too.
    blocks = F.broadcast(
        filed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts")).join(visiting.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("turns")), "leaf")
    )
    part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    turn = F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn")
    members = filed.join(blocks, "leaf").select("id", "vector", "leaf", _slot("parts").alias("part"), turn).groupBy("leaf", "part", "turn")
    guests = visiting.join(blocks, "leaf").select("id", "vector", "leaf", _slot("turns").alias("turn"), part).groupBy("leaf", "part", "turn")

    def compare(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest_rows(queries["id"].to_numpy(), _matrix(queries["vector"]), rows["id"].to_numpy(), _matrix(rows["vector"]), count)

    near = members.cogroup(guests).applyInPandas(compare, "query_id long, vec_id long, score double")
    return _first(near, count).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
