"""Nearest vectors by cosine through cross-polytope hashing.

Every table turns the unit vectors with its own pseudo-random rotation (sign
flips and fast Hadamard transforms) and files each under the signed axis that
is nearest to it. A query looks into the cells of its several nearest axes in
every table, and all vectors found there are ranked by their exact cosine.

Equal vectors are searched once. Cells with many vectors are split over tasks,
and each task works through its cell in blocks, so no pair of vectors is ever
a row of its own; a task passes on only each query's best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayfunnel.llm.common import read_table
from stayfunnel.session import work_dir

TABLES = 8
#: Cells of each table that a query looks into.
PROBES = 10
#: Vectors of a cell that one task compares at a time.
CELL_ROWS = 20_000
QUERY_BLOCK = 256
#: Vectors that a cell passes on beyond those wanted, should the last ones differ by less than the ranking tells apart.
SPARE = 2
EVERY_CELL = 1 << 30


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; the length is a power of two."""
    n, half = rows.shape[1], 1
    while half < n:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), n)
        half *= 2
    return rows / np.sqrt(n)


def rotate(rows: np.ndarray, table: int) -> np.ndarray:
    """The pseudo-random rotation of one table, after padding to a power of two."""
    size = max(2, 1 << (rows.shape[1] - 1).bit_length())
    rows = np.pad(rows, ((0, 0), (0, size - rows.shape[1])))
    signs = np.random.default_rng([11, table, size]).choice([-1.0, 1.0], (3, size))
    for flip in signs:
        rows = hadamard(rows * flip)
    return rows


def nearest_axes(rows: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` signed axes nearest to each row, as cell numbers of the table."""
    turned = rotate(rows, table)
    both = np.concatenate([turned, -turned], axis=1)
    count = min(count, both.shape[1])
    axes = np.argsort(-both, axis=1, kind="stable")[:, :count] if count > 1 else both.argmax(1)[:, None]
    return axes + table * both.shape[1]


def _matrix(column) -> np.ndarray:
    flat = np.asarray(column.flatten().to_numpy(zero_copy_only=False), "float64")
    return flat.reshape(len(column), -1)


def _cells(probes: int, tables: int):
    """Adds to each vector the cells it belongs to (or looks into)."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                rows = _matrix(part.column(1))
                rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
                cells = np.concatenate([nearest_axes(rows, t, probes) for t in range(tables)], axis=1).astype("int32")
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(cells))], names=["id", "vector", "first", "cells"])
    return run


def _best_in_cell(keep: int):
    """The ``keep`` best vectors of a cell for each query that looks into it; of equally near ones those with the least ``first``."""
    def run(key, queries: pa.Table, points: pa.Table) -> pa.Table:
        out = [np.zeros(0, "int64")], [np.zeros(0, "int64")], [np.zeros(0, "int64")], [np.zeros(0)]
        if queries.num_rows and points.num_rows:
            q, p = _matrix(queries["vector"].combine_chunks()), _matrix(points["vector"].combine_chunks())
            p_norm, q_norm = (np.sqrt((x * x).sum(1)) for x in (p, q))
            q_ids, p_ids, first = queries["id"].to_numpy(), points["id"].to_numpy(), points["first"].to_numpy()
            # one whole number ranks by nearness, to about 12 digits, and then by ``first``
            steps = 2.0 ** (61 - len(p).bit_length())
            place = np.empty(len(p), "int64")
            place[np.lexsort((p_ids, first))] = np.arange(len(p))
            k = min(keep + SPARE, len(p))
            for i in range(0, len(q), QUERY_BLOCK):
                block = q[i:i + QUERY_BLOCK]
                near = (block @ p.T) / (p_norm * q_norm[i:i + QUERY_BLOCK, None])
                ranked = place - (near * steps).round().astype("int64") * len(p)
                top = np.argpartition(ranked, k - 1, axis=1)[:, :k]
                # the same sum for the same pair, whatever block it is in
                exact = (block[:, None, :] * p[top]).sum(2) / (q_norm[i:i + QUERY_BLOCK, None] * p_norm[top])
                for column, values in zip(out, (np.repeat(q_ids[i:i + QUERY_BLOCK], k), p_ids[top].ravel(), first[top].ravel(), exact.ravel())):
                    column.append(values)
        return pa.table({n: np.concatenate(c) for n, c in zip(("query", "point", "first", "score"), out)})
    return run


def nearest_vectors(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                    tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest other rows of each row that ``is_query`` (a Column) picks.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score`` (the
    cosine), ties going to the smaller id. Vectors that are NULL, zero, or hold
    NULL or non-finite components take no part, neither do NULL ids, nor
    vectors whose length is not the most common one. An id on several rows
    counts once for each of its distinct vectors. Other columns play no part.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                           is_query.alias("asks"))
            .where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (sizes["size"] if sizes else 0))

    # equal vectors: only the k + 1 smallest ids can be among anyone's k nearest
    order = Window.partitionBy("vector").orderBy("id")
    members = (rows.select("id", "vector").withColumn("place", F.row_number().over(order))
               .where(F.col("place") <= k + 1).groupBy("vector").agg(F.min("id").alias("first"), F.collect_set("id").alias("ids")))
    work_dir(vectors.sparkSession)
    members = members.withColumn("class", F.xxhash64("vector")).checkpoint()
    points = members.select(F.col("class").alias("id"), "vector", "first")
    asking = rows.where("asks").select("id", F.xxhash64("vector").alias("class"))
    queries = points.join(asking.select(F.col("class").alias("id")).distinct(), "id", "left_semi")

    kind = "id long, vector array<double>, first long, cells array<int>"
    filed = points.mapInArrow(_cells(1, tables), kind).select("id", "vector", "first", F.explode("cells").alias("cell"))
    largest = filed.groupBy("cell").count().agg(F.max("count")).first()[0] or 0
    splits = -(-largest // CELL_ROWS) or 1
    filed = filed.withColumn("split", F.pmod(F.xxhash64("id"), F.lit(splits)))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "first", "point")

    def search(asked: DataFrame, probes: int, tables: int) -> DataFrame:
        looking = asked.mapInArrow(_cells(probes, tables), kind).select(
            "id", "vector", F.explode("cells").alias("cell"),
        ).withColumn("split", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(splits - 1).cast("long"))))
        best = (looking.groupBy("cell", "split").cogroup(filed.groupBy("cell", "split"))
                .applyInArrow(_best_in_cell(k + 1), "query long, point long, first long, score double"))
        return (best.groupBy("query", "point").agg(F.max("score").alias("score"), F.min("first").alias("first"))
                .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1))

    near = search(queries, probes, tables).checkpoint()
    # whoever met too few vectors goes through all cells of the first table, which hold every vector
    enough = near.where(F.col("place") == min(k + 1, points.count())).select(F.col("query").alias("id"))
    near = near.join(enough.withColumnRenamed("id", "query"), "query", "left_semi").unionByName(
        search(queries.join(enough, "id", "left_anti"), EVERY_CELL, 1))
    found = (near.join(members.select(F.col("class").alias("point"), F.explode("ids").alias("found")), "point")
             .withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "found")))
             .where(F.col("place") <= k + 1))
    answers = asking.distinct().join(found, F.col("class") == F.col("query")).where(F.col("id") != F.col("found"))
    rank = F.row_number().over(Window.partitionBy("id", "class").orderBy("place"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.col("id").alias("query_id"), "rank", F.col("found").alias(id_col), "score")


def nearest_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
