"""Hard negatives for contrastive training, searched with an inverted multi-index.

Vectors are cut into two halves, each half with a codebook of its own. A pair
of codes names a cell of the index, so few centroids make many small cells. A
row's score against an anchor is at most the sum of two half scores: for each
half, that of the centroid plus the anchor's length times the largest distance
of any row from it.

A heap visits the cells of an anchor by falling bound. What an anchor looks for
is a window: the best rows of the same or of other labels whose score lies
between two limits. Two rounds settle it. The first visits the best cells until
they hold some thousand rows; what it finds says how good a row must at least
be to matter. The second visits all further cells whose bound reaches that, so
the result is certain, whatever the codebooks are.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sifter.llm.stored import stored

_BLOCK_ROWS = 1024
_GROUP_ANCHORS = 128


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def fit_codebook(points: np.ndarray, codes: int, passes: int = 8) -> np.ndarray:
    """Centroids of ``points`` by k-means, started from evenly spread rows."""
    centres = points[np.linspace(0, len(points) - 1, min(codes, len(points))).astype(int)].copy()
    for _ in range(passes):
        code = _nearest(points, centres)
        for c in range(len(centres)):
            if (code == c).any():
                centres[c] = points[code == c].mean(axis=0)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """Pairs of codes by falling sum of their half bounds, from a heap that holds only neighbours of visited pairs."""
    a, b = np.argsort(-first), np.argsort(-second)
    heap = [(-first[a[0]] - second[b[0]], 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, int(a[i]), int(b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (-first[a[i]] - second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-first[a[i + 1]] - second[b[0]], i + 1, 0))


class MultiIndex:
    """Rows ``id``, ``label``, ``vector`` (whole numbers, all of one width) in cells of two half codebooks.

    ``sample_rows`` bounds the rows that the codebooks are fitted on; every row is indexed.
    """

    def __init__(self, rows: DataFrame, codes: int | None = None, sample_rows: int = 20_000):
        sample = rows.orderBy(F.xxhash64("id")).limit(sample_rows).select("vector").toArrow()["vector"].combine_chunks()
        points = _matrix(sample) if len(sample) else np.zeros((1, 2))
        total = rows.count()
        codes = codes or int(np.clip(np.sqrt(total / 256), 1, 256))
        self.half = points.shape[1] // 2
        books = self.books = [fit_codebook(points[:, :self.half], codes), fit_codebook(points[:, self.half:], codes)]
        half = self.half

        def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x = _matrix(batch.column(2))
                    halves = x[:, :half], x[:, half:]
                    code = [_nearest(h, b) for h, b in zip(halves, books)]
                    far = [np.linalg.norm(h - b[c], axis=1) for h, b, c in zip(halves, books, code)]
                    yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c.astype(np.int32)) for c in code), *map(pa.array, far)],
                                                     ["id", "label", "vector", "c1", "c2", "far1", "far2"])

        marked = stored(rows.select("id", "label", "vector").mapInArrow(
            coded, "id long, label string, vector array<double>, c1 int, c2 int, far1 double, far2 double"), "coded-vectors")
        cells = marked.groupBy("c1", "c2").agg(F.count("*").alias("n"), F.max("far1").alias("far1"), F.max("far2").alias("far2"))
        known = cells.collect()  # at most 256 x 256 cells
        self.radii = [np.zeros(len(b)) for b in books]
        self.size = {(c.c1, c.c2): c.n for c in known}
        for c in known:
            self.radii[0][c.c1] = max(self.radii[0][c.c1], c.far1)
            self.radii[1][c.c2] = max(self.radii[1][c.c2], c.far2)
        blocks = F.ceil(F.col("n") / _BLOCK_ROWS)
        self.blocks = stored(marked.join(F.broadcast(cells.select("c1", "c2", "n")), ["c1", "c2"])
                             .withColumn("block", F.pmod(F.xxhash64("id"), blocks)).groupBy("c1", "c2", "block")
                             .agg(F.collect_list(F.struct("id", "label", "vector")).alias("rows")), "index-cells")

    def search(self, anchors: DataFrame, same_label: bool, k: int, first_rows: int = 2048) -> DataFrame:
        """The best ``k`` rows in each window of each anchor: ``anchor``, ``window``, ``id``, ``score``.

        ``anchors``: ``id``, ``label``, ``vector`` and ``windows``, an array of
        (``number``, ``low``, ``high``), the limits of the score. Rows of the
        anchor's id never count. Equal scores go by ascending id.
        """
        no_floor = anchors.withColumns({"floor": F.lit(None).cast("double"), "skip": F.lit(0)})
        early = stored(self._scored(self._visits(no_floor, first_rows), same_label, k), "first-cells")
        found = early.groupBy("anchor", "window").agg(F.count("*").alias("n"), F.min("score").alias("worst"))
        wanted = anchors.select(F.col("id").alias("anchor"), F.explode("windows").alias("w")) \
            .select("anchor", F.col("w.number").alias("window"), F.col("w.low").alias("low"))
        floors = wanted.join(found, ["anchor", "window"], "left") \
            .withColumn("floor", F.when(F.col("n") >= k, F.col("worst")).otherwise(F.col("low")).cast("double")) \
            .groupBy("anchor").agg(F.min("floor").alias("floor"))
        rest = anchors.join(floors.withColumnRenamed("anchor", "id"), "id").withColumn("skip", F.lit(first_rows))
        late = self._scored(self._visits(rest, None), same_label, k)
        return _best(early.unionByName(late), k)

    def _visits(self, anchors: DataFrame, first_rows: int | None) -> DataFrame:
        """A row for each cell that an anchor visits: the first ones that hold ``first_rows`` rows, or all further ones."""
        books, radii, size, half = self.books, self.radii, self.size, self.half

        def visited(vector: np.ndarray, floor: float, skip: int) -> Iterator[tuple[int, int]]:
            halves = vector[:half], vector[half:]
            bounds = [b @ h + np.linalg.norm(h) * r for b, h, r in zip(books, halves, radii)]
            slack = 1 + 1e-9 * sum(np.abs(b).max() for b in bounds)  # scores are whole, bounds are rounded
            held = 0
            for bound, a, b in cells_by_bound(*bounds):
                n = size.get((a, b), 0)
                if first_rows is not None and held >= first_rows or first_rows is None and bound + slack < floor:
                    return
                if n and held >= skip:
                    yield a, b
                held += n

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, (floor, skip) in enumerate(zip(batch.column(4).to_pylist(), batch.column(5).to_pylist())):
                    cells = np.array(list(visited(np.array(batch.column(2)[i].as_py()), -np.inf if floor is None else floor, skip)),
                                     dtype=np.int32).reshape(-1, 2)
                    rows = pa.array(np.full(len(cells), i))
                    yield pa.RecordBatch.from_arrays([*(batch.column(k).take(rows) for k in range(4)), pa.array(cells[:, 0]), pa.array(cells[:, 1])],
                                                     ["id", "label", "vector", "windows", "c1", "c2"])

        windows = "array<struct<number:int,low:long,high:long>>"
        return anchors.select("id", "label", "vector", "windows", "floor", "skip") \
            .mapInArrow(run, f"id long, label string, vector array<double>, windows {windows}, c1 int, c2 int")

    def _scored(self, visits: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Best ``k`` rows in each window of each anchor among the visited cells."""
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    own, rows = (batch.column(c).slice(i, 1).flatten() for c in (0, 1))
                    ids, labels = rows.field("id").to_numpy(), np.array(rows.field("label").to_pylist(), dtype=object)
                    scores = _products(_matrix(own.field("vector")), _matrix(rows.field("vector")))
                    out: list[tuple] = []
                    for anchor, label, windows, score in zip(own.field("id").to_pylist(), own.field("label").to_pylist(),
                                                             own.field("windows").to_pylist(), scores):
                        fits = np.flatnonzero(((labels == label) == same_label) & (ids != anchor))
                        fits = fits[np.lexsort((ids[fits], -score[fits]))]
                        falling = -score[fits]
                        for w in windows:
                            a, b = np.searchsorted(falling, -w["high"]), np.searchsorted(falling, -w["low"], side="right")
                            out += [(anchor, w["number"], ids[r], score[r]) for r in fits[a:min(b, a + k)]]
                    if out:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                                                         ["anchor", "window", "id", "score"])

        group = F.pmod(F.xxhash64("id"), F.ceil(F.col("visitors") / _GROUP_ANCHORS))
        visits = stored(visits, "visits")
        visitors = visits.groupBy("c1", "c2").agg(F.count("*").alias("visitors"))
        groups = visits.join(F.broadcast(visitors), ["c1", "c2"]).withColumn("group", group).groupBy("c1", "c2", "group") \
            .agg(F.collect_list(F.struct("id", "label", "vector", "windows")).alias("anchors"))
        return _best(groups.hint("merge").join(self.blocks, ["c1", "c2"]).select("anchors", "rows")
                     .mapInArrow(run, "anchor long, window int, id long, score long"), k)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers: in doubles where all sums fit, else in Python's own."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return (whole(a) @ whole(b).T).astype(np.int64)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("__n", F.row_number().over(order)).where(F.col("__n") <= k).drop("__n")


def mine(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
         k: int = 5, least_percent: int = 80, scale: int = 256, codes: int | None = None) -> DataFrame:
    """For each anchor and each of its ``k`` best positives, the ``k`` hardest negatives.

    Components count as ``floor(scale x)``, so scores (inner products) are whole
    numbers. Positives are the other rows of the anchor's label with the highest
    scores. A negative has another label and between ``least_percent`` percent
    and all of the positive's score; a negative that scores more may be a
    positive with a wrong label. Higher scores come first, equal ones by id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows without an id or label, or
    with a null, empty or non-finite vector or component take no part, nor do
    vectors of another width than most. Scores must fit 64 bits. Of rows with one id, the one with the smallest
    label and vector counts.
    """
    finite = F.forall(vector_col, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = lambda x: F.when(F.abs(x * scale) < 2.0 ** 53, F.floor(x * scale).cast("double")).otherwise(x * scale)
    table = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                        F.transform(F.col(vector_col).cast("array<double>"), whole).alias("vector"),
                        F.coalesce(is_anchor, F.lit(False)).alias("anchor")) \
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size(vector_col) > 0))
    table = stored(table.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("r")).select("id", "r.*"), "vectors")
    usual = table.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    table = table.where(F.size("vector") == (usual.width if usual else 0))
    index = MultiIndex(table, codes)
    anchors = table.where("anchor").select("id", "label", "vector")
    window = lambda number, low, high: F.struct(number.cast("int").alias("number"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    any_score = F.array(window(F.lit(0), F.lit(-2 ** 62), F.lit(2 ** 62)))
    positives = stored(index.search(anchors.withColumn("windows", any_score), True, k), "positives")
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    positives = positives.select("anchor", place.alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    low = F.expr(f"(positive_score * {least_percent} + 99) div 100")
    windows = positives.where("positive_score >= 0").groupBy(F.col("anchor").alias("id")) \
        .agg(F.collect_list(window(F.col("window"), low, F.col("positive_score"))).alias("windows"))
    negatives = index.search(anchors.join(windows, "id"), False, k)
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return negatives.withColumn("rank", rank).join(positives, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
