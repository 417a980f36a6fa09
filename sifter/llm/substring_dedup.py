"""Removal of long passages that an earlier document already has.

All runs of ``window`` consecutive words are the edges of a De Bruijn graph:
documents that share a passage walk the same edges. Most of the graph is long
paths without branches, so edges are handled as paths. A document's walk is
cut where the smallest hash among the short word runs inside the edge (its
anchor) changes. Equal edges have equal anchors, so shared passages are cut at
the same places in all documents:

1. anchors that one document alone has drop out, with most of the corpus;
2. equal paths are compacted by a join into one path with its first document,
   and all edges of a path that an earlier document walks are repeats;
3. only where different paths share an anchor (a branch: the passage begins,
   ends or is edited there) are paths unrolled into single edges, once for
   each distinct path, and these are compared;
4. the repeated edges return to their document by their word positions, where
   overlapping ones merge into spans and each span is cut from the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sifter.llm.rolling import BASES, BYTE_VALUES, Rolling, smallest_of, text_slices
from sifter.llm.stored import stored, with_columns_of

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class _Edges:
    """Word runs of a slice of texts: where they start, their anchors and hashes."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, window: int):
        word = np.concatenate(([False], ~_SPACE[data], [False]))
        begins = word[1:] & ~word[:-1]
        ends = word[:-1] & ~word[1:]
        inner = bounds[1:-1][bounds[1:-1] < len(data)]
        touching = inner[word[inner + 1] & word[inner]]  # texts that meet without white space
        begins[touching] = True
        ends[touching] = True
        start, end = np.flatnonzero(begins[:len(data)]), np.flatnonzero(ends)
        self.row = np.searchsorted(bounds, start, side="right") - 1
        self.first_word = np.searchsorted(start, bounds[:-1])
        values = Rolling(BYTE_VALUES[data], BASES[0]).of(start, end)
        n = len(start) - window + 1
        if n <= 0:
            self.at = self.anchor = np.empty(0, dtype=np.int64)
            return
        self.window, self.hashes = window, Rolling(values, BASES[1])
        short = max(1, window // 3)
        places = np.arange(len(start) - short + 1)
        runs = Rolling(values, BASES[2]).of(places, places + short)
        whole = self.row[:n] == self.row[window - 1:]
        self.at = np.flatnonzero(whole)
        self.anchor = smallest_of(runs, window - short + 1)[self.at]

    def paths(self) -> tuple[np.ndarray, ...]:
        """Row, first word, number of edges, anchor and hash of each path."""
        if not len(self.at):
            return tuple(np.empty(0, dtype=np.int64) for _ in range(5))
        new = np.ones(len(self.at), dtype=bool)
        new[1:] = (self.anchor[1:] != self.anchor[:-1]) | (np.diff(self.at) != 1) \
            | (self.row[self.at[1:]] != self.row[self.at[:-1]])
        head = np.flatnonzero(new)
        count = np.diff(np.append(head, len(self.at)))
        at = self.at[head]
        path = self.hashes.of(at, at + count - 1 + self.window)
        return self.row[at], at - self.first_word[self.row[at]], count, self.anchor[head], path


def _paths(docs: DataFrame, window: int) -> DataFrame:
    """Paths of every text: ``id``, ``copy``, ``at``, ``n``, ``anchor``, ``path``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_slices(batch.column(2)):
                row, at, count, anchor, path = _Edges(data, bounds, window).paths()
                rows = pa.array(first + row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(at.astype(np.int32)),
                     pa.array(count.astype(np.int32)), pa.array(anchor.view(np.int64)),
                     pa.array(path.view(np.int64))], ["id", "copy", "at", "n", "anchor", "path"])

    return docs.mapInArrow(run, "id long, copy long, at int, n int, anchor long, path long")


def _single_edges(texts: DataFrame, window: int) -> DataFrame:
    """Edges at the listed ``runs`` (first word, number) of each text: ``id``, ``copy``, ``at``, ``anchor``, ``edge``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column(3)
            for first, data, bounds in text_slices(batch.column(2)):
                edges = _Edges(data, bounds, window)
                if not len(edges.at):
                    continue
                part = runs.slice(first, len(bounds) - 1)
                flat = part.flatten()
                owner = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy(zero_copy_only=False))
                at = flat.field("at").to_numpy() + edges.first_word[owner]
                count = flat.field("n").to_numpy()
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                place = np.repeat(at, count) + step
                row = np.repeat(owner, count)
                rows = pa.array(first + row)
                edge = edges.hashes.of(place, place + window)
                anchor = edges.anchor[np.searchsorted(edges.at, place)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows),
                     pa.array((place - edges.first_word[row]).astype(np.int32)),
                     pa.array(anchor.view(np.int64)), pa.array(edge.view(np.int64))],
                    ["id", "copy", "at", "anchor", "edge"])

    return texts.mapInArrow(run, "id long, copy long, at int, anchor long, edge long")


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Edges that an earlier document also walks: ``id``, ``copy``, ``at`` (first word), ``n`` (edges).

    ``copy`` is a hash of the text, so that different texts under one id keep
    their own positions.
    """
    texts = _keyed(docs, id_col, text_col)
    paths = stored(_paths(texts, window), "paths")
    shared = paths.groupBy("anchor").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi")
    paths = stored(paths.join(shared.select("anchor"), "anchor", "left_semi"), "shared-paths")
    # Stored, so that the join below shuffles plain rows and Spark can split a path that very many documents share.
    compact = stored(paths.groupBy("anchor", "path").agg(F.min("id").alias("source")), "compact-paths")
    branches = compact.groupBy("anchor").agg(F.count("*").alias("ways")).where("ways > 1")
    walked = paths.join(compact, ["anchor", "path"])
    again = walked.where("source < id").select("id", "copy", "at", "n")
    unroll = walked.where("source = id").join(branches.select("anchor"), "anchor", "left_semi") \
        .groupBy("id", "copy").agg(F.collect_list(F.struct("at", "n")).alias("runs"))
    edges = stored(_single_edges(texts.join(unroll, ["id", "copy"]).select("id", "copy", "text", "runs"), window),
                   "edges")
    first = edges.groupBy("anchor", "edge").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi")
    single = edges.join(first, ["anchor", "edge"]).where("lo < id").select("id", "copy", "at", F.lit(1).alias("n"))
    return again.unionByName(single)


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.col(text_col).cast("string")
    return docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("copy"), text.alias("text"))


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Cut from each text the words in repeated passages of ``window`` words or more.

    A word goes if some run of ``window`` consecutive words over it also starts
    in a document with a smaller id. Runs are judged on the input texts, not on
    what is left of them. Words are parted by ASCII white space.

    Returns all columns of ``docs`` and ``n_words``, ``n_removed`` and
    ``removed`` (an array of ``at``, ``n``: first word and length of each span);
    columns of these names are replaced. A text that loses words becomes its
    other words joined by one space; any other text stays as it is. A null text
    stays null with 0 words. A row with a null id loses nothing and is no
    source. Repeated rows under one id are no repeats of each other.
    """
    runs = repeated_runs(docs, id_col, text_col, window).groupBy("id", "copy") \
        .agg(F.collect_list(F.struct("at", "n")).alias("__runs")) \
        .withColumnsRenamed({"id": "__id", "copy": "__copy"})
    rows = with_columns_of(docs, ["n_words", "n_removed", "removed"]).withColumn(text_col, F.col(text_col).cast("string"))
    joined = rows.join(runs, (F.col(id_col).cast("long") == F.col("__id"))
                       & (F.xxhash64(F.col(text_col)) == F.col("__copy")), "left").drop("__id", "__copy")
    place = rows.columns.index(text_col)
    kind = pa.list_(pa.struct([("at", pa.int32()), ("n", pa.int32())]))

    def cut(text: str | None, runs: list[dict] | None) -> tuple[str | None, int, list[dict]]:
        if not runs:
            return text, len(text.encode().split()) if text else 0, []
        words = text.encode().split()
        gone = np.zeros(len(words) + 1, dtype=np.int32)
        np.add.at(gone, [r["at"] for r in runs], 1)
        np.add.at(gone, [r["at"] + r["n"] + window - 1 for r in runs], -1)
        gone = np.concatenate(([0], np.cumsum(gone[:-1]) > 0, [0])).astype(np.int8)
        spans = np.flatnonzero(np.diff(gone)).reshape(-1, 2)
        kept = [w for w, g in zip(words, gone[1:]) if not g]
        return b" ".join(kept).decode(), len(words), [{"at": int(a), "n": int(b - a)} for a, b in spans]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [cut(t.as_py(), r.as_py()) for t, r in zip(batch.column(place), batch.column(batch.num_columns - 1))]
            columns = batch.columns[:-1]
            columns[place] = pa.array([d[0] for d in done], batch.column(place).type)
            removed = [d[2] for d in done]
            columns += [pa.array([d[1] for d in done], pa.int64()),
                        pa.array([sum(s["n"] for s in spans) for spans in removed], pa.int64()),
                        pa.array(removed, kind)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "n_words", "n_removed", "removed"])

    added = T.StructType.fromDDL("n_words long, n_removed long, removed array<struct<at:int,n:int>>")
    return joined.mapInArrow(run, T.StructType(rows.schema.fields + added.fields))
