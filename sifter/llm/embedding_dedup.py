"""Near-duplicate embeddings: random-hyperplane hashing, exact cosines, components.

Vectors at a small angle lie on the same side of most random hyperplanes. Each
of several tables cuts the space by its own hyperplanes, and only vectors that
share a table's bucket are compared, by exact cosine. A pair is counted in the
first table where it meets, so no list of pairs is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sifter.llm.components import connected_components
from sifter.llm.stored import stored
from sifter.llm.vectors import by_width, has_direction, signatures, units


def _signed(points: DataFrame, tables: int, bits: int, seed: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in by_width(batch.column(3)):
                part = batch.take(pa.array(rows))
                marks = signatures(units(part.column(3)), tables, bits, seed).astype(np.int32)
                lists = pa.ListArray.from_arrays(np.arange(len(marks) + 1, dtype=np.int32) * tables, marks.ravel())
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "marks"])

    return points.mapInArrow(run, "label string, id long, copies long, vector array<double>, marks array<int>")


def _local_roots(near: np.ndarray) -> np.ndarray:
    """Smallest row that each row reaches through a symmetric matrix of links."""
    root = np.arange(len(near))
    linked = near | np.eye(len(near), dtype=bool)
    while True:
        low = np.where(linked, root[None, :], len(near)).min(axis=1)
        low = low[low]
        if (low == root).all():
            return root
        root = low


def _compare(cells: DataFrame, least: float) -> DataFrame:
    """Links within each cell: ``id``, ``links`` (first met here), ``root`` (an id it is connected with)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                table, across = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
                own = batch.column(2).slice(i, 1).flatten()
                unit = units(own.field("vector"))
                near = unit @ unit.T >= least
                np.fill_diagonal(near, False)
                if across:  # of two blocks of one bucket, only pairs between them
                    block = own.field("block").to_numpy()
                    near &= block[:, None] != block[None, :]
                if not near.any():
                    continue
                ids = own.field("id").to_numpy()
                root = ids[_local_roots(near)]
                marks = own.field("marks").flatten().to_numpy().reshape(len(ids), -1)
                for t in range(table):
                    near &= marks[:, t][:, None] != marks[:, t][None, :]
                links = near @ own.field("copies").to_numpy()
                said = (links > 0) | (root != ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[said]), pa.array(links[said].astype(np.int64)), pa.array(root[said])],
                    ["id", "links", "root"])

    return cells.mapInArrow(run, "id long, links long, root long")


def near_duplicates(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    least_cosine: float = 0.98, tables: int | None = None, bits: int | None = None, seed: int = 7,
                    block_rows: int = 1024) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least_cosine``.

    Returns the id, ``n_links`` (other rows linked directly), ``component_id``
    (smallest id that links reach, itself included) and ``kept`` (whether the
    two ids are equal) for every row. Vectors that are null, zero or hold a
    null or non-finite component, rows without a label, and vectors of
    different widths link with nothing. Equal vectors are compared once and
    counted as often as they occur. Rows with a null id count as links of
    others; their own ``component_id`` may be null. Other columns are not read.

    ``bits`` hyperplanes cut each table; by default they grow with the logarithm
    of the largest label, so that buckets don't grow with the table. There are
    then as many ``tables`` as miss a pair at ``least_cosine`` once in a million.
    Buckets of more than
    ``block_rows`` vectors are compared block by block, each pair of blocks in
    a task of its own.
    """
    table = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                        F.col(vector_col).cast("array<double>").alias("vector"))
    comparable = F.col("label").isNotNull() & has_direction(F.col("vector"))
    good = table.where(comparable)
    points = good.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")) \
        .withColumn("id", F.coalesce("first", -F.abs(F.xxhash64("label", "vector")) - 1))
    points = stored(points, "points")
    if not bits:
        largest = points.groupBy("label").count().agg(F.max("count")).first()[0] or 1
        bits = min(30, 3 + largest.bit_length())
    if not tables:
        meet = (1 - math.acos(min(max(least_cosine, -1.0), 1.0)) / math.pi) ** bits
        tables = math.ceil(math.log(1e-6) / math.log1p(-meet)) if meet < 1 else 1
    marked = stored(_signed(points.select("label", "id", "copies", "vector"), tables, bits, seed), "marked")
    keys = ["label", "width", "table", "mark"]
    buckets = marked.select("label", F.size("vector").alias("width"), "id", F.posexplode("marks").alias("table", "mark"))
    full = buckets.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1") \
        .withColumn("blocks", F.ceil(F.col("n") / block_rows).cast("int"))
    met = buckets.join(full, keys).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = met.select(*keys, "id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    cells = placed.join(marked.select("id", "copies", "vector", "marks"), "id").groupBy(*keys, "low", "high") \
        .agg(F.collect_list(F.struct("id", "copies", "vector", "marks", "block")).alias("rows"))
    found = stored(_compare(cells.select("table", (F.col("low") != F.col("high")).alias("across"), "rows"), least_cosine), "near")
    groups = connected_components(found.where("root != id"), "id", "root")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    told = points.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left") \
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                F.coalesce("component", "id").alias("component"), "first")
    told = stored(told, "told")
    smallest = told.groupBy("component").agg(F.min("first").alias("component_id"))
    told = told.join(smallest, "component").select("label", "vector", "links", "component_id")
    usual = good.join(told, ["label", "vector"]).select("id", "links", "component_id")
    odd = table.where(~comparable).select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component_id"))
    return usual.unionByName(odd).select(
        F.col("id").alias(id_col), F.col("links").alias("n_links"), "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
