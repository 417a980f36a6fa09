"""Ranked full-text search with an inverted index: Block-Max MaxScore.

The index is dealt by documents. Each shard lists, for every term asked for,
the documents that hold it, in compressed blocks of 128. A block carries the
largest term frequency and the shortest length of its documents, which together
bound any score in it.

A search walks one shard with the terms of one item. The terms are ordered by
the highest score they can add in the shard. Once ten documents are found, the
weakest terms can't lift a document into the ten by themselves: their lists are
not essential. Candidates come from the essential lists alone, and the bounds
of the blocks they fall into in the other lists reject most of them before
those blocks are decompressed. The best of all shards are merged at the end.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sifter.llm.stored import stored

BLOCK = 128
_SHARD_DOCS = 1 << 15
_SHARD_POSTINGS = 4 << 20
#: Terms sent to all tasks at once; with more, postings of all terms are written and joined with those asked for.
MOST_SENT_TERMS = 500_000
_ITEMS = 256

#: ASCII letters and digits stay, A-Z in lower case; other ASCII characters part the terms. Bytes over 127 belong to terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """Terms of a text in order: runs of letters, digits and any characters beyond ASCII."""
    return text.encode().translate(_TERM_BYTES).split() if text else []


def _packed(values: np.ndarray) -> bytes:
    return zlib.compress(values.astype("<i4").tobytes(), 1)


def build_index(docs: DataFrame, asked: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Inverted index of ``docs`` for the terms in ``asked`` (column ``term``, binary).

    Rows are ``shard``, ``term``, ``docs`` and ``words`` (how many documents hold
    it, how often) and its postings: for each block, the ``last`` document of it
    (numbered within the shard by ascending id), the ``most`` occurrences and
    the ``shortest`` length in it, and its contents. One row of each shard has
    no term; it counts all documents with at least one term, and its two blocks
    are their ids and lengths. Rows of ``docs`` without an id are left out.

    Up to ``MOST_SENT_TERMS`` terms are sent to all tasks; with more, all terms
    of the documents are indexed.
    """
    few = asked.select("term").distinct().limit(MOST_SENT_TERMS + 1).collect()
    sent = docs.sparkSession.sparkContext.broadcast(None if len(few) > MOST_SENT_TERMS else {bytes(r.term) for r in few})

    def shard(number: int, ids: list[int], lengths: list[int], found: dict[bytes, list[int]]) -> pa.RecordBatch:
        order = np.argsort(np.array(ids), kind="stable")
        place = np.argsort(order)
        length = np.array(lengths)
        rows = [(None, len(ids), sum(lengths), [], [], [], [np.array(ids)[order].tobytes(), length[order].tobytes()])]
        for term, flat in found.items():
            doc, tf = np.array(flat).reshape(-1, 2).T
            sort = np.argsort(place[doc])
            at, tf, long = place[doc[sort]], tf[sort], length[doc[sort]]
            heads = np.arange(0, len(at), BLOCK)
            blocks = [_packed(np.concatenate([at[a:a + BLOCK], tf[a:a + BLOCK]])) for a in heads]
            rows.append((term, len(at), int(tf.sum()), at[np.append(heads[1:], len(at)) - 1],
                         np.maximum.reduceat(tf, heads), np.minimum.reduceat(long, heads), blocks))
        kinds = [pa.binary(), pa.int64(), pa.int64(), *[pa.list_(pa.int32())] * 3, pa.list_(pa.binary())]
        return pa.RecordBatch.from_arrays(
            [pa.array([number] * len(rows), pa.int64()), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
            ["shard", "term", "docs", "words", "last", "most", "shortest", "blocks"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, number = sent.value, TaskContext.get().partitionId() << 32
        ids, lengths, found, size = [], [], defaultdict(list), 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = terms(text.as_py())
                if not words:
                    continue
                counts = Counter(words if wanted is None else filter(wanted.__contains__, words))
                for w, n in counts.items():
                    found[w] += (len(ids), n)
                ids.append(doc_id)
                lengths.append(len(words))
                size += len(counts)
                if len(ids) >= _SHARD_DOCS or size >= _SHARD_POSTINGS:
                    yield shard(number, ids, lengths, found)
                    ids, lengths, found, size, number = [], [], defaultdict(list), 0, number + 1
        if ids:
            yield shard(number, ids, lengths, found)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")) \
        .where("id IS NOT NULL").mapInArrow(run, "shard long, term binary, docs long, words long, last array<int>, "
                                                 "most array<int>, shortest array<int>, blocks array<binary>")


class _Postings:
    """The list of one term in one shard, with the scores that it adds."""

    def __init__(self, row: dict, lengths: np.ndarray, impact: Callable[[np.ndarray, np.ndarray], np.ndarray]):
        self.weight, self.last, self.blocks = row["weight"], np.array(row["last"]), row["blocks"]
        self.bound = self.weight * impact(np.array(row["most"]), np.array(row["shortest"]))
        self.most = int(self.bound.max())
        self._lengths, self._impact, self._read = lengths, impact, {}

    def block(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and what the term adds to their scores; decompressed on first use."""
        if k not in self._read:
            doc, tf = np.frombuffer(zlib.decompress(self.blocks[k]), dtype="<i4").astype(np.int64).reshape(2, -1)
            self._read[k] = doc, self.weight * self._impact(tf, self._lengths[doc])
        return self._read[k]

    def within(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """All postings of documents from ``low`` to before ``high``."""
        a, b = np.searchsorted(self.last, [low, high - 1])
        parts = [self.block(k) for k in range(a, min(b + 1, len(self.blocks)))]
        if not parts:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        doc, adds = (np.concatenate(x) for x in zip(*parts))
        a, b = np.searchsorted(doc, [low, high])
        return doc[a:b], adds[a:b]

    def bounds(self, docs: np.ndarray) -> np.ndarray:
        """The most that each of ``docs`` can get, as told by the block that it would be in."""
        return np.append(self.bound, 0)[np.searchsorted(self.last, docs)]

    def adds(self, docs: np.ndarray) -> np.ndarray:
        """What each of the ascending ``docs`` gets."""
        out, place = np.zeros(len(docs), dtype=np.int64), np.searchsorted(self.last, docs)
        for k in np.unique(place[place < len(self.blocks)]).tolist():
            mine = np.flatnonzero(place == k)
            doc, adds = self.block(k)
            at = np.minimum(np.searchsorted(doc, docs[mine]), len(doc) - 1)
            out[mine] = np.where(doc[at] == docs[mine], adds[at], 0)
        return out


def best_documents(lists: list[_Postings], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of ``size`` documents and their scores, best first, equal ones in order.

    Documents are taken in stretches of ascending numbers. A later document must
    beat the score of the ``k``-th best so far, as ties go to the earlier one.
    """
    lists = sorted(lists, key=lambda x: x.most)
    together = np.cumsum([x.most for x in lists])
    docs = scores = np.empty(0, dtype=np.int64)
    low, step = 0, 512
    while low < size:
        least = int(scores[k - 1]) if len(scores) >= k else 0
        essential = int(np.searchsorted(together, least, side="right"))
        if essential == len(lists):
            break
        high = min(size, low + step)
        total, met = np.zeros(high - low, dtype=np.int64), np.zeros(high - low, dtype=bool)
        for x in lists[essential:]:
            doc, adds = x.within(low, high)
            total[doc - low] += adds
            met[doc - low] = True
        found = np.flatnonzero(met)
        total, found = total[found], found + low
        bounds = [x.bounds(found) for x in lists[:essential]]
        hope = total + sum(bounds)
        for x, bound in zip(reversed(lists[:essential]), reversed(bounds)):
            left = hope > least
            if not left.all():
                found, total, hope = found[left], total[left], hope[left]
                bounds = [b[left] for b in bounds]
            bound = x.bounds(found)
            adds = x.adds(found)
            total, hope = total + adds, hope + adds - bound
        left = total > least
        docs, scores = np.append(docs, found[left]), np.append(scores, total[left])
        order = np.lexsort((docs, -scores))[:k]
        docs, scores = docs[order], scores[order]
        low, step = high, step * 2
    return docs, scores


def search(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text", k: int = 10) -> DataFrame:
    """The ``k`` documents that match the text of each item best.

    A term weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))``, N being the number
    of documents with a term and df that of documents with this term. It adds
    weight x ``10**9 tf div (1000 tf + 8 m)`` to a document's score, where m is
    10 plus 90 times the document's length by the average one. All divisions
    round down, so scores are exact.

    Returns the item's id, ``rank`` (from 1), the document's id and ``score``,
    for documents with a score above 0. Equal scores rank by ascending id.
    Items or documents without a term return nothing. Repeated items count
    once; different texts under one item id are ranked one by one. Repeated
    documents are documents of their own.
    """
    def asked_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(terms(t.as_py()))) for t in batch.column(1)]
            rows = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), pa.array([t for f in found for t in f], pa.binary())], ["item", "term"])

    texts = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).cast("string").alias("text")).distinct() \
        .withColumn("item", F.xxhash64("item_id", "text"))
    asked = stored(texts.select("item", "text").mapInArrow(asked_terms, "item long, term binary"), "asked-terms")
    index = stored(build_index(docs, asked, id_col, text_col), "inverted-index")
    count, words = index.where("term IS NULL").agg(F.sum("docs"), F.sum("words")).first()
    count, words = count or 0, words or 1
    parts = max(1, -(-texts.count() // _ITEMS))
    weight = F.floor(1000 * F.log(F.lit(2.0 * count + 2) / (2.0 * F.col("df") + 1)))
    weights = index.groupBy("term").agg(F.sum("docs").alias("df")).select("term", weight.alias("weight"))
    wanted = asked.withColumn("part", F.pmod("item", F.lit(parts)).cast("int")).groupBy("part", "term") \
        .agg(F.collect_list("item").alias("items")).join(weights, "term")
    shards = index.where("term IS NULL").select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
                                                F.lit(None).cast("array<long>").alias("items"), F.lit(None).cast("long").alias("weight"))

    def impact(tf: np.ndarray, length: np.ndarray) -> np.ndarray:
        m = 10 + 90 * length.astype(np.int64) * count // words
        return 1_000_000_000 * tf.astype(np.int64) // (1000 * tf.astype(np.int64) + 8 * m)

    def searched(table: pa.Table) -> pa.Table:
        ids = lengths = None
        lists: dict[int, list[_Postings]] = defaultdict(list)
        rows = sorted(table.to_pylist(), key=lambda r: r["term"] is not None)
        for row in rows:
            if row["term"] is None:
                ids, lengths = (np.frombuffer(b, dtype=np.int64) for b in row["blocks"])
                continue
            postings = _Postings(row, lengths, impact)
            for item in row["items"] if postings.most else ():
                lists[item].append(postings)
        out = [(item, *best_documents(own, len(ids), k)) for item, own in lists.items()]
        join = lambda parts: np.concatenate([np.empty(0, dtype=np.int64), *parts])
        return pa.table({"item": join(np.full(len(d), i) for i, d, _ in out), "doc": join(ids[d] for _, d, _ in out),
                         "score": join(s for _, _, s in out)})

    best = index.join(wanted, "term").unionByName(shards) \
        .groupBy("shard", "part").applyInArrow(searched, "item long, doc long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).join(texts.select("item", "item_id"), "item") \
        .select(F.col("item_id").alias(item_col), "rank", F.col("doc").alias(id_col), "score")
