"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle balls.

Two fingerprints at most ``2r`` bits apart have a common variant that is at
most ``r`` bits from each. So every fingerprint emits all its variants within
``r`` bits, and fingerprints that meet on a variant are linked. All that meet
on one variant are within ``2r`` bits of each other, so a star per variant
keeps every connection without writing out pairs, and a variant can be met by
no more fingerprints than a ball holds.

A ball of radius 2 over 64 bits holds 2,081 variants, too many to shuffle for
documents that resemble nothing. A first, cheaper meeting removes those: cut
the fingerprint in three blocks; of two fingerprints 4 bits apart, some two
blocks together differ in at most 2 bits, so balls of radius 1 over two blocks
(132 variants in all) meet. Fingerprints that meet no other there cannot have a
partner. This drops no link.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sifter.llm.components import connected_components
from sifter.llm.stored import stored

BITS = 64
_BIT_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(float)
_BYTE_SLOT = np.arange(8) * 256


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of a UTF-8 text over its word shingles, repeats included.

    Words are parted by ASCII white space; A-Z count as a-z. A text with fewer
    words than a shingle is one shingle; a null text or one without words has
    fingerprint 0. A bit is set when more than half of the shingle hashes
    (XXH64, seed 42) have it set.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    digest = xxhash.xxh64_intdigest
    ends = starts[min(shingle_words, len(words)):]
    hashes = np.array([digest(joined[a:b - 1], 42) for a, b in zip(starts, ends)], dtype="<u8")
    counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_SLOT).ravel(), minlength=2048)
    ones = counts.reshape(8, 256) @ _BIT_OF_BYTE
    return int(np.packbits((2 * ones > len(hashes)).ravel(), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """``id``, ``fp`` (the 64 bits as a signed long) for every row of ``docs``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], ["id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, fp long")


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _flips(positions: Iterable[int], radius: int) -> list[int]:
    """Bit masks that flip up to ``radius`` of the given positions."""
    places = list(positions)
    return [sum(1 << p for p in chosen) for r in range(radius + 1) for chosen in combinations(places, r)]


def _longs(values: list[int]):
    return F.array(*[F.lit(_signed(v)).cast("long") for v in values])


def _spread(fps: DataFrame) -> DataFrame:
    """Even out rows that are about to become many, over as many tasks as shuffles use."""
    return fps.repartition(int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fp")


def _partnered(fps: DataFrame, radius: int) -> DataFrame:
    """The fingerprints that may have a partner within ``2 * radius`` bits.

    With three blocks, each pair of blocks is a key of 42 or 43 bits. The three
    pairs see each differing bit twice, so one sees at most two thirds of them.
    A key's group holds distinct fingerprints that agree in 41 bits or more; it
    is sorted, never gathered, so all keys go through a single shuffle.
    """
    inner = (4 * radius // 3 + 1) // 2
    cuts = [round(BITS * i / 3) for i in range(4)]
    masks = []
    for i in range(3):
        left_out = range(cuts[i], cuts[i + 1])
        drop = sum(1 << p for p in left_out)
        masks += [(drop, flip) for flip in _flips((p for p in range(BITS) if p not in left_out), inner)]
    keys = _spread(fps).select("fp", F.explode(F.arrays_zip(_longs([m for m, _ in masks]).alias("drop"),
                                                   _longs([f for _, f in masks]).alias("flip"))).alias("m")) \
        .select("fp", F.col("fp").bitwiseOR(F.col("m.drop")).bitwiseXOR(F.col("m.flip")).alias("key"))
    same = Window.partitionBy("key")
    return keys.select("fp", (F.min("fp").over(same) != F.max("fp").over(same)).alias("met")) \
        .where("met").select("fp").distinct()


def links(fps: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``fp``, ``hub`` that connect all distinct fingerprints up to ``max_bits`` apart.

    Every link joins two fingerprints within the distance. Not every such pair
    has a link of its own, but both ends are always connected through links.
    ``max_bits`` must be even, as both sides take half of it.
    """
    if max_bits % 2 or max_bits < 2:
        raise ValueError("max_bits must be even and at least 2")
    radius = max_bits // 2
    near = stored(_partnered(fps, radius), "partnered")
    balls = _spread(near).select("fp", F.explode(_longs(_flips(range(BITS), radius))).alias("flip")) \
        .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("variant"))
    hub = F.min("fp").over(Window.partitionBy("variant"))  # a ball holds a fixed number of rows
    return balls.select("fp", hub.alias("hub")).where("fp != hub").distinct() \
        .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("hub"))) <= max_bits)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked directly or through others.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that links reach. Null texts, empty texts
    and texts of white space have fingerprint zero and are linked like others.
    A row whose id is null is returned, but can name no component; it gets the
    smallest other id of its group, or null. Repeated rows stay repeated. Other
    columns of ``docs`` are not read.
    """
    marks = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = marks.groupBy("fp").agg(F.min("id").alias("first"))
    groups = connected_components(links(distinct.select("fp"), max_bits), "fp", "hub")
    rooted = distinct.join(groups, distinct.fp == groups.node, "left") \
        .select("fp", "first", F.coalesce("component", "fp").alias("root"))
    rooted = stored(rooted, "rooted")
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    of_fp = rooted.join(smallest, "root").select("fp", "component_id")
    return marks.join(of_fp, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
