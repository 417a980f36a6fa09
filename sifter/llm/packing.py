"""Packing of token sequences into windows of a fixed length.

Each task keeps a bounded number of open windows. A document's tokens go to
the open window that they fill best; when they fit none, the fullest window is
closed and a new one opened. Documents longer than a window give whole windows
first. What each task leaves open at its end is merged in rounds over ever
fewer tasks, until one task's worth of windows is left.
"""

from __future__ import annotations

import functools
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sifter.llm.stored import stored

_MARKS = b"!\"#$%&()*+,-./:;<=>?@[]^_`{|}~"
_PLACED = {"id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
           "doc_tokens": pa.int64(), "window": pa.int64(), "offset": pa.int64(), "used": pa.int32(),
           "closed": pa.bool_()}
_SCHEMA = from_arrow_schema(pa.schema(_PLACED))


class KnownWords(dict):
    """Token ids of words, as little-endian 32-bit numbers, encoded when first asked for.

    For a tokenizer whose tokens never span white space, nor letters together
    with other characters, and that ignores case. So ``Word,`` is made of
    ``word`` and ``,``. When full, it forgets the half that came last: frequent
    words come early.
    """

    def __init__(self, tokenizer_file: str, most: int = 1_000_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.most, self.tokenizer = most, Tokenizer.from_file(tokenizer_file)

    def __missing__(self, word: bytes) -> bytes:
        body = word.rstrip(_MARKS)
        low = body.decode().replace("Σ", "σ").lower()  # no special form at a word's end
        key = low.encode()
        if key != word and low.isalpha():
            ids = self[key] + (self[word[len(body):]] if len(body) < len(word) else b"")
        else:
            ids = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, dtype="<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if len(self) > self.most:
            for word in list(self)[self.most // 2:]:
                del self[word]
        return b"".join(map(self.__getitem__, text.encode().split())) if text else b""


@functools.cache
def known_words(tokenizer_file: str) -> KnownWords:
    """The words of this Python process, which serves many tasks one after another."""
    return KnownWords(tokenizer_file)


class OpenWindows:
    """A bounded set of windows being filled. Pieces are tuples; a window lists them with offsets."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.by_room: list[tuple[int, int]] = []  # (room left, window), sorted
        self.pieces: dict[int, list[tuple]] = {}
        self.opened = 0

    def _open(self) -> int:
        self.opened += 1
        self.pieces[self.opened] = []
        return self.opened

    def add(self, pieces: list[tuple], size: int) -> Iterator[tuple[int, int, list[tuple]]]:
        """Place pieces of together ``size`` tokens side by side; yield windows that this closes."""
        at = bisect_left(self.by_room, (size, 0))
        if at < len(self.by_room):
            room, window = self.by_room.pop(at)
        else:
            if len(self.by_room) >= self.most:
                yield self._close(0)
            room, window = self.capacity, self._open()
        self.pieces[window] += pieces
        insort(self.by_room, (room - size, window))
        if room == size:
            yield self._close(0)

    def _close(self, at: int) -> tuple[int, int, list[tuple]]:
        room, window = self.by_room.pop(at)
        return window, self.capacity - room, self.pieces.pop(window)

    def rest(self) -> Iterator[tuple[int, int, list[tuple]]]:
        while self.by_room:
            yield self._close(0)


def _batches(windows: Iterable[tuple[int, int, list[tuple], bool]], task: int) -> Iterator[pa.RecordBatch]:
    """Rows of windows: ids unique over tasks, offsets gapless from 0."""
    rows: list[tuple] = []
    for window, used, pieces, closed in windows:
        offset = 0
        for piece in pieces:
            rows.append((*piece, task << 40 | window, offset, used, closed))
            offset += piece[2]
        if len(rows) > 10_000:
            yield _batch(rows)
            rows = []
    yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_PLACED)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, _PLACED.values())], list(_PLACED))


def _place(docs: DataFrame, tokenizer_file: str, capacity: int, open_windows: int, end_id: int) -> DataFrame:
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        known, bins = known_words(tokenizer_file), OpenWindows(capacity, open_windows)

        def windows():
            for batch in batches:
                for key, text in zip(batch.column(0), batch.column(1)):
                    ids = known.encode(text.as_py()) + end
                    for start in range(0, len(ids), 4 * capacity):
                        part = ids[start:start + 4 * capacity]
                        piece = (key.as_py(), start // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4)
                        for done in bins.add([piece], piece[2]):
                            yield (*done, True)
            for done in bins.rest():
                yield (*done, False)

        yield from _batches(windows(), TaskContext.get().partitionId())

    return docs.mapInArrow(run, _SCHEMA)


def _merge(left: DataFrame, tasks: int, level: int, capacity: int, open_windows: int) -> DataFrame:
    """Put windows that were left open together, whole, over fewer tasks."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        bins = OpenWindows(capacity, open_windows)

        def windows():
            for batch in batches:
                for r in batch.to_pylist():
                    pieces = [tuple(p.values()) for p in r["pieces"]]
                    for done in bins.add([p[1:] for p in pieces], r["used"]):
                        yield (*done, True)
            for done in bins.rest():
                yield (*done, False)

        yield from _batches(windows(), level << 20 | TaskContext.get().partitionId())

    whole = left.groupBy("window", "used").agg(F.sort_array(F.collect_list(
        F.struct("offset", "id", "start", "length", "ids_crc32", "doc_tokens"))).alias("pieces"))
    return whole.repartition(tasks, "window").sortWithinPartitions(F.desc("used"), "window").mapInArrow(run, _SCHEMA)


def pack(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = 4096, open_windows: int = 64, end_id: int = 2, merge_factor: int = 16) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    A document is the ids of its text and ``end_id``; a null or empty text is
    ``end_id`` alone. Returns one row per piece: the id, ``start`` (tokens of
    the document before it), ``length``, ``ids_crc32`` of its ids as
    little-endian 32-bit numbers, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Each token of each row is in exactly one piece;
    repeated rows are packed once each, null ids are kept, and other columns
    are not read. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    placed = stored(_place(rows, tokenizer_file, capacity, open_windows, end_id), "packed")
    done, left = [placed.where("closed")], placed.where("NOT closed")
    tasks, level = 1 + (left.agg(F.max(F.shiftright("window", 40))).first()[0] or 0), 0
    while True:
        tasks, level = -(-tasks // merge_factor), level + 1
        merged = stored(_merge(left, tasks, level, capacity, open_windows), "merged")
        done.append(merged.where("closed") if tasks > 1 else merged)
        left = merged.where("NOT closed")
        if tasks == 1:
            break
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
                      F.col("window").alias("sequence_id"), "offset")
