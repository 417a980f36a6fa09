"""Approximate nearest neighbours by NN-descent and greedy graph search.

Every vector knows its nearest others found so far. Whoever is near a common
vector is probably near each other, so each round brings the neighbours of each
vector together, in both directions, and compares them. Rounds are Spark joins
between the graph and the vectors. The first graph comes from comparing all
vectors of small random neighbourhoods. A search starts at some vectors of the
graph and follows the nearest ones not yet visited until none is left among the
best.

While the graph is built, unit vectors are rounded to 16-bit numbers, whose
products are exact in any order; results are measured on the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sifter.llm.stored import stored
from sifter.llm.vectors import by_width, has_direction, signatures, units

_ONE = 4000  # a component of 1.0; its square fits the exact whole numbers of single precision
_FOUND = "id long, near array<struct<far:int,id:long>>"


def _rounded(points: DataFrame, tables: int, bits: int, seed: int) -> DataFrame:
    """``id``, ``code`` (rounded unit vector) and ``marks``, one random neighbourhood per table."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in by_width(batch.column(1)):
                unit = units(batch.column(1).take(pa.array(rows)))
                marks = signatures(unit, tables, bits, seed)
                codes = np.rint(unit * _ONE).astype("<i2")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array([c.tobytes() for c in codes], pa.binary()),
                     pa.array(marks.tolist(), pa.list_(pa.int64()))], ["id", "code", "marks"])

    return points.select("id", "vector").mapInArrow(run, "id long, code binary, marks array<long>")


def _vectors(codes: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), dtype="<i2").reshape(len(codes), -1).astype(np.float32)


def _nearest(ids: np.ndarray, far: np.ndarray, wanted: np.ndarray, most: int) -> pa.RecordBatch:
    """The ``most`` nearest wanted columns of each row, as lists; rows without any are left out."""
    far = np.where(wanted, far, np.iinfo(np.int32).max)
    top = np.argpartition(far, most - 1, axis=1)[:, :most] if far.shape[1] > most else np.tile(np.arange(far.shape[1]), (len(far), 1))
    values = np.take_along_axis(far, top, axis=1)
    keep = values < np.iinfo(np.int32).max
    some = keep.any(axis=1)
    offsets = np.concatenate(([0], np.cumsum(keep[some].sum(axis=1)))).astype(np.int32)
    items = pa.StructArray.from_arrays([pa.array(values[some][keep[some]].astype(np.int32)), pa.array(ids[top[some]][keep[some]])], ["far", "id"])
    return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.ListArray.from_arrays(pa.array(offsets), items)], ["id", "near"])


def _meet(groups: DataFrame, most: int) -> DataFrame:
    """Compare all members (``id``, ``code``, ``limit``) of each group; each learns of others nearer than its limit."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                own = batch.column(0).slice(i, 1).flatten()
                ids, limit = own.field("id").to_numpy(), own.field("limit").to_numpy()
                x = _vectors(own.field("code"))
                far = (_ONE * _ONE - x @ x.T).astype(np.int32)
                yield _nearest(ids, far, (far < limit[:, None]) & (ids[:, None] != ids[None, :]), most)

    return groups.select("members").mapInArrow(run, _FOUND)


def _merged(found: DataFrame, most: int) -> DataFrame:
    """The nearest of all that each vector learned."""
    return found.groupBy("id").agg(F.flatten(F.collect_list("near")).alias("near")) \
        .select("id", F.slice(F.array_sort(F.array_distinct("near")), 1, most).alias("near"))


def _first_graph(codes: DataFrame, most: int, block_rows: int) -> DataFrame:
    """Neighbours within random neighbourhoods; crowded ones are dealt into blocks at random."""
    places = codes.select("id", "code", F.posexplode("marks").alias("table", "mark")) \
        .withColumn("width", F.length("code"))
    keys = ["width", "table", "mark"]
    crowd = places.groupBy(*keys).agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    member = F.struct("id", "code", F.lit(2**31 - 1).alias("limit"))
    groups = places.join(crowd, keys).withColumn("block", F.pmod(F.xxhash64("id", "table"), "blocks")) \
        .groupBy(*keys, "block").agg(F.collect_list(member).alias("members"))
    return _merged(_meet(groups, most), most)


def _descend(graph: DataFrame, codes: DataFrame, most: int) -> DataFrame:
    """One round: neighbours of each vector, in both directions, meet each other.

    A vector that very many find near brings its ``most`` nearest of them.
    """
    edges = graph.select("id", F.explode("near").alias("n")).select("id", F.col("n.id").alias("other"), F.col("n.far").alias("far"))
    rank = F.row_number().over(Window.partitionBy("other").orderBy("far", "id"))
    back = edges.withColumn("rank", rank).where(F.col("rank") <= most).select(F.col("other").alias("hub"), "id")
    around = edges.select(F.col("id").alias("hub"), F.col("other").alias("id")).unionByName(back).distinct()
    limit = F.when(F.size("near") < most, F.lit(2**31 - 1)).otherwise(F.element_at("near", -1)["far"])
    known = codes.select("id", "code").join(graph.select("id", limit.alias("limit")), "id")
    groups = around.join(known, "id").groupBy("hub").agg(F.collect_list(F.struct("id", "code", "limit")).alias("members"))
    return _merged(graph.unionByName(_meet(groups, max(1, most // 3))), most)


def build_graph(points: DataFrame, neighbours: int = 32, tables: int = 12, rounds: int = 3,
                block_rows: int = 1500, seed: int = 3) -> tuple[DataFrame, DataFrame]:
    """Neighbour graph of ``points`` (``id``, ``vector``; ids unique, vectors with a direction).

    Returns the graph (``id``, ``near``: nearest first) and the rounded vectors.
    Every point is indexed.
    """
    n = points.count()
    bits = max(0, math.ceil(math.log2(max(1, n / block_rows))))
    codes = stored(_rounded(points, tables, bits, seed), "codes")
    graph = stored(_first_graph(codes, neighbours, 2 * block_rows), "graph")
    for _ in range(rounds):
        graph = stored(_descend(graph, codes, neighbours), "graph")
    return graph, codes


def _measured(pairs: DataFrame) -> DataFrame:
    """``query``, ``id`` and ``far`` of pairs with both codes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                far = np.full(batch.num_rows, _ONE * _ONE, dtype=np.int32)
                same = batch.column(2).cast(pa.large_binary())
                widths = np.array([len(c) for c in same.to_pylist()])
                for w in np.unique(widths):
                    rows = np.flatnonzero(widths == w)
                    a, b = (_vectors(batch.column(k).take(pa.array(rows))) for k in (2, 3))
                    far[rows] -= np.einsum("ij,ij->i", a, b).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(far)], ["query", "id", "far"])

    return pairs.select("query", "id", "a", "b").mapInArrow(run, "query long, id long, far int")


def search(queries: DataFrame, graph: DataFrame, codes: DataFrame, pool: int = 48, step: int = 16) -> DataFrame:
    """Greedy search from each query's own place in the graph: ``query``, ``id``, the best ``pool`` found.

    Each round visits the ``step`` nearest unvisited vectors of each query's
    pool and adds their neighbours, until all of the pool is visited.
    """
    start = graph.join(queries.select("id"), "id").select(F.col("id").alias("query"), F.explode("near").alias("n"))
    found = stored(start.select("query", "n.id", "n.far", F.lit(False).alias("seen")), "pool")
    asked = codes.join(queries.select("id"), "id").select(F.col("id").alias("query"), F.col("code").alias("a"))
    of_query = Window.partitionBy("query")
    while True:
        fresh = found.where("NOT seen").withColumn("rank", F.row_number().over(of_query.orderBy("far", "id"))) \
            .where(F.col("rank") <= step).select("query", "id")
        fresh = stored(fresh, "visit")
        if fresh.isEmpty():
            return found.select("query", "id")
        reached = fresh.join(graph, "id").select("query", F.explode("near").alias("n")).select("query", "n.id").distinct() \
            .where("query != id").join(found, ["query", "id"], "left_anti")
        new = _measured(reached.join(codes.select("id", F.col("code").alias("b")), "id").join(asked, "query")) \
            .withColumn("seen", F.lit(False))
        visited = found.join(fresh.withColumn("now", F.lit(True)), ["query", "id"], "left") \
            .select("query", "id", "far", (F.col("seen") | F.col("now").isNotNull()).alias("seen"))
        best = F.row_number().over(of_query.orderBy("far", "id"))
        found = stored(visited.unionByName(new).withColumn("rank", best).where(F.col("rank") <= pool).drop("rank"), "pool")


def nearest(rows: DataFrame, is_query, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5,
            neighbours: int = 32) -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``is_query`` holds, by cosine.

    Returns ``query_id``, ``rank`` (from 1), the id and ``score``, the cosine of
    the original vectors in double precision; equal scores rank the smaller id
    first. Vectors that are null, zero or hold a null or non-finite component,
    and rows without an id, take no part. Vectors of another width are never
    found. Equal vectors are one point of the graph and answer with their
    smallest ids. Ids should be unique; rows repeated under one id count as one.
    Other columns are not read.
    """
    table = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                        is_query.alias("asks")).where(F.col("id").isNotNull() & has_direction(F.col("vector"))) \
        .dropDuplicates(["id"])
    table = stored(table, "vectors")
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    copies = stored(table.withColumn("place", first).where(F.col("place") <= k + 1)
                    .withColumn("point", F.min("id").over(Window.partitionBy("vector"))), "copies")
    points = copies.where("id = point").select("id", "vector")
    graph, codes = build_graph(points, neighbours)
    asking = table.where("asks").select(F.col("id").alias("query_id"), "vector") \
        .join(points.withColumnRenamed("id", "point"), "vector")
    found = search(asking.select(F.col("point").alias("id")).distinct(), graph, codes)
    here = found.unionByName(points.select(F.col("id").alias("query"), "id"))  # its own copies are candidates too
    answers = asking.withColumnRenamed("vector", "a").join(here.withColumnRenamed("id", "near"), F.col("point") == F.col("query")) \
        .join(copies.select("id", F.col("point").alias("near"), F.col("vector").alias("b")), "near").where("id != query_id")
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)
    score = dot(F.col("a"), F.col("b")) / (F.sqrt(dot(F.col("a"), F.col("a"))) * F.sqrt(dot(F.col("b"), F.col("b"))))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return answers.select("query_id", "id", score.alias("score")).withColumn("rank", place).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
