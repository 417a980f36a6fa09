"""Mixing overlapping sources to target sizes with as little repetition as possible.

Documents that belong to the same sources are alike to the mix, so they are
summed by membership pattern, and a small flow problem is solved over patterns
and sources: a pattern can give its size once for free, a second time at a
higher cost, and so on; a source takes up to its target. Seeded documents then
fill what the flow gives each pattern.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sifter.llm.stored import stored, with_columns_of

Source = str | None
_CELL_BITS = 12
_LEVELS = 2


def capped_targets(sizes: dict[Source, int], weights: dict[Source, float], total: float,
                   most_repeats: float = 2.0) -> dict[Source, float]:
    """Share ``total`` by weight; no source gets over ``most_repeats`` times its size.

    What a full source can't take is shared among the others by weight, until
    none is above its limit.
    """
    out: dict[Source, float] = {}
    open_ = dict(weights)
    while open_:
        left = total - sum(out.values())
        unit = left / sum(open_.values())
        full = [s for s, w in open_.items() if w * unit > most_repeats * sizes[s]]
        if not full:
            return out | {s: w * unit for s, w in open_.items()}
        for s in full:
            out[s] = most_repeats * sizes[s]
            del open_[s]
    return out


def route(patterns: dict[tuple[Source, ...], int], targets: dict[Source, float],
          most_repeats: int = 2) -> dict[tuple[Source, ...], float]:
    """Words that each membership pattern gives in the cheapest flow that fills the targets best.

    Costs lie on the patterns alone and rise with each repeat. So the cheapest
    flow comes from opening the patterns' first copies, sending all that
    passes, then opening the second copies, and so on; each time along
    shortest augmenting paths.
    """
    flow = {(p, s): 0.0 for p in patterns for s in p}
    members: dict[Source, list[tuple]] = {s: [] for s in targets}
    for p, s in flow:
        members[s].append(p)
    room, given = dict(targets), dict.fromkeys(patterns, 0.0)
    for copy in range(1, most_repeats + 1):
        for start, size in patterns.items():
            while copy * size - given[start] > 1e-6:
                came: dict = {("p", start): None}  # breadth first, over what can still move
                queue, end = deque(came), None
                while queue and end is None:
                    kind, x = queue.popleft()
                    if kind == "s" and room[x] > 1e-6:
                        end = (kind, x)
                    nexts = [("s", s) for s in x] if kind == "p" else [("p", p) for p in members[x] if flow[p, x] > 1e-6]
                    for n in nexts:
                        if n not in came:
                            came[n] = (kind, x)
                            queue.append(n)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()
                back = [flow[b[1], a[1]] for a, b in zip(path, path[1:]) if a[0] == "s"]
                amount = min(copy * size - given[start], room[end[1]], *back)
                for a, b in zip(path, path[1:]):
                    if a[0] == "p":
                        flow[a[1], b[1]] += amount
                    else:
                        flow[b[1], a[1]] -= amount
                given[start] += amount
                room[end[1]] -= amount
    return given


def _cell(level: int) -> Column:
    """Number of a row's cell when draws are cut ``level`` times, each cell into as many finer ones."""
    return F.shiftrightunsigned("__draw", 64 - _CELL_BITS * level) if level else F.lit(0).cast("long")


def _small(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A local table of one row per pattern, whose size Spark knows when it picks a join."""
    kinds = pa.schema([("__pattern", pa.string()), ("__cell", pa.int64()), ("__rest", pa.float64()),
                       ("__full", pa.int32())])
    return spark.createDataFrame(pa.Table.from_pylist(rows, kinds))


def _boundaries(rows: DataFrame, cuts: list[dict]) -> DataFrame:
    """The finest cell in which each pattern reaches its ``__rest``, and what is left to take there.

    Found from sums over ever finer cells. Running sums are only taken over a
    pattern's cells, of which each level has a fixed number.
    """
    for level in range(_LEVELS):
        sums = rows.join(_small(rows.sparkSession, cuts), "__pattern").where(_cell(level) == F.col("__cell")) \
            .groupBy("__pattern", "__rest", "__full", _cell(level + 1).alias("__next")).agg(F.sum("__size").alias("n"))
        order = Window.partitionBy("__pattern").orderBy("__next")
        last = sums.withColumn("before", F.sum("n").over(order) - F.col("n")).where("before <= __rest") \
            .groupBy("__pattern").agg(F.max(F.struct("__next", "before", "__rest", "__full")).alias("c"))
        cuts = [{"__pattern": r["__pattern"], "__cell": r.c["__next"], "__rest": r.c["__rest"] - r.c["before"],
                 "__full": r.c["__full"]} for r in last.collect()]
    return _small(rows.sparkSession, cuts)


@dataclass
class Mix:
    """``docs``: all input columns, ``size`` and ``copies``. ``sizes`` and ``targets``: words of each source."""

    docs: DataFrame
    sizes: dict[Source, int]
    targets: dict[Source, float]


def by_turns(sources: list[Source], weights: tuple[float, ...] = (5, 2, 1)) -> dict[Source, float]:
    """Weights that repeat over the sources in code point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: weights[i % len(weights)] for i, s in enumerate(ordered)}


def mix(docs: DataFrame, members: Column, id_col: str = "doc_id", text_col: str = "text",
        weigh: Callable[[list[Source]], dict[Source, float]] = by_turns, share: float = 1.5,
        most_repeats: int = 2, seed: int = 0) -> Mix:
    """Decide how often the mix takes each document.

    ``members`` is the array of sources that hold a document; a null in it is a
    source of its own, repeated names count once, and a document without any
    source is not taken. A document's size is its number of words (parted by
    ASCII white space; null: 0). The sources together get ``share`` times all
    sizes, by weight, none above ``most_repeats`` times its own size.

    Documents are whole, so a source may miss its target by about half a
    document. Which ones are taken follows from a hash of the seed and the id
    alone, so reruns agree. Repeated rows are taken independently of each other
    where they meet the boundary, else together. Columns named ``size`` and
    ``copies`` are replaced. Only one row per membership pattern reaches the
    driver.
    """
    rows = with_columns_of(docs, ["size", "copies"]).withColumns({
        "__pattern": F.to_json(F.array_sort(F.array_distinct(members)), {"ignoreNullFields": "false"}),
        "__size": F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"),
        "__draw": F.xxhash64(F.lit(seed), F.col(id_col))})
    slim = stored(rows.select("__pattern", "__size", "__draw"), "mix-sizes")
    found = slim.groupBy("__pattern").agg(F.sum("__size").alias("n")).where("__pattern IS NOT NULL").collect()
    patterns = {tuple(json.loads(r["__pattern"])): r.n for r in found}
    names = {tuple(json.loads(r["__pattern"])): r["__pattern"] for r in found}
    sizes: dict[Source, int] = {}
    for p, n in patterns.items():
        for s in p:
            sizes[s] = sizes.get(s, 0) + n
    targets = capped_targets(sizes, weigh(list(sizes)), share * sum(patterns.values()), most_repeats)
    cuts = []
    for p, words in route(patterns, targets, most_repeats).items():
        full = min(int((words + 1e-3) // patterns[p]), most_repeats) if patterns[p] else 0
        rest = max(0.0, words - full * patterns[p]) if full < most_repeats else 0.0
        cuts.append({"__pattern": names[p], "__cell": 0, "__rest": rest, "__full": full})
    joined = rows.join(_boundaries(slim, cuts), "__pattern", "left")
    cell, full = _cell(_LEVELS), F.coalesce("__full", F.lit(0))
    inside = F.coalesce(cell == F.col("__cell"), F.lit(False))
    order = Window.partitionBy("__pattern").orderBy("__draw", id_col, "__size").rowsBetween(Window.unboundedPreceding, 0)
    edge = joined.where(inside).withColumn(  # a 16-millionth of a pattern's documents
        "copies", full + (F.sum("__size").over(order) - F.col("__size") / 2 < F.col("__rest")).cast("int"))
    sure = joined.where(~inside).withColumn("copies", full + F.coalesce(cell < F.col("__cell"), F.lit(False)).cast("int"))
    out = sure.unionByName(edge).withColumnRenamed("__size", "size") \
        .withColumn("copies", F.least("copies", F.lit(most_repeats))) \
        .drop("__pattern", "__draw", "__cell", "__rest", "__full")
    return Mix(out, sizes, targets)
