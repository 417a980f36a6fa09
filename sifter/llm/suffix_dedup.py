"""Removal of byte strings that an earlier document already has, found by sorting suffixes.

A suffix array puts equal strings side by side. One array over a whole corpus
can't be sorted in one place, so the corpus is dealt into many small ones:

1. Each text is cut into pieces. All strings of ``window`` bytes that share
   their smallest hashed 16-byte run (the anchor) and follow each other are one
   piece, so equal strings of any two documents lie in pieces of one anchor.
2. Anchors that one document alone has drop out, with most of the corpus. An
   anchor with one distinct piece leaves nothing to sort: all its strings start
   in the piece's first document.
3. Otherwise the distinct pieces of an anchor meet in one task, which sorts their
   suffixes in two stages: suffixes smaller than their successor directly, all
   others by scanning the buckets of the first ones. Neighbours with a common
   prefix of ``window`` bytes are equal strings; the smallest id among them is
   their first document.
4. These go back to every place where the piece occurs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sifter.llm.rolling import BASES, BYTE_VALUES, Rolling, smallest_of, text_slices
from sifter.llm.stored import stored, with_columns_of

#: Longest piece, in strings; a text of one repeated letter would else be a single piece.
_PIECE = 1024
#: An anchor with more distinct pieces than this is not sorted in one task.
_SORTED_PIECES = 4096
_CHUNK_BYTES = 1 << 20
#: Symbols of 9 bits (a byte + 1, or 0 for the end of a piece) that fit in one word.
_PACKED = 7


def _same_runs(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of the run of equal symbols around each place."""
    edge = np.flatnonzero(s[1:] != s[:-1])
    first, last = np.append(0, edge + 1), np.append(edge, len(s) - 1)
    length = last - first + 1
    return np.repeat(first, length), np.repeat(last, length)


def _words(s: np.ndarray) -> np.ndarray:
    """The next ``_PACKED`` symbols from each place as one number, zeros after the end."""
    padded = np.concatenate([s, np.zeros(_PACKED, s.dtype)]).astype(np.uint64)
    out = np.zeros(len(s), dtype=np.uint64)
    for k in range(_PACKED):
        out = out << np.uint64(9) | padded[k:k + len(s)]
    return out


def _directly_sorted(places: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """``places`` in the order of their next ``depth`` symbols, word by word, going on only where words tie."""
    places = places[np.argsort(words[places])]
    group = np.cumsum(np.append(0, words[places[1:]] != words[places[:-1]])) if len(places) else places
    for at in range(_PACKED, depth, _PACKED):
        tied = np.zeros(len(places), dtype=bool)
        same = group[1:] == group[:-1]
        tied[1:] |= same
        tied[:-1] |= same
        slots = np.flatnonzero(tied)
        if not len(slots):
            break
        some, owner = places[slots], group[slots]
        word = np.where(some + at < len(words), words[np.minimum(some + at, len(words) - 1)], np.uint64(0))
        order = np.argsort(word)
        order = order[np.argsort(owner[order], kind="stable")]
        places[slots], word = some[order], word[order]
        new = np.append(True, (owner[1:] != owner[:-1]) | (word[1:] != word[:-1]))
        group[slots] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))] + len(places)
    return places


def suffix_array(s: np.ndarray, depth: int, wanted: np.ndarray) -> np.ndarray:
    """``wanted`` and some other places of ``s`` in the order of their suffixes, of which at least ``depth`` symbols count.

    ``s`` holds symbols from 0 to 256; a 0 ends each piece. ``wanted`` marks
    places at the beginning of pieces. Beside them, only those are sorted that
    the second stage needs: up to the next suffix smaller than its successor.
    """
    first, last = _same_runs(s)
    small = np.append(s, -1)[last + 1] > s
    place = np.arange(len(s))
    before = np.maximum.accumulate(np.where(wanted, place, -1))
    settled = np.maximum.accumulate(np.where(small, place, -1))
    kept = wanted | (s == 0) | (before >= 0) & (np.append(-1, settled[:-1]) < before)
    size = np.bincount(s[kept], minlength=257)
    start = np.concatenate([[0], np.cumsum(size)])
    direct = _directly_sorted(np.flatnonzero(small & kept), _words(s), depth)
    split = start[1:] - np.bincount(s[direct], minlength=257)  # a bucket's directly sorted suffixes come last
    out = np.empty(start[-1], dtype=np.int64)
    out[_slots(split, s[direct])] = direct
    free = start[:-1].copy()
    out[0], free[0] = len(s) - 1, 1
    for c in np.flatnonzero(size):
        ends = out[start[c]:free[c]]  # followed by a smaller symbol; longer runs of c come later
        runs = ends - first[ends] + 1
        if len(runs) and runs.max() > 1:
            back = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
            out[start[c]:split[c]] = (np.repeat(ends, runs) - back)[np.argsort(back, kind="stable")]
        before = out[start[c]:start[c + 1]] - 1
        before = before[(before >= 0) & kept[before] & (s[before] > c)]
        symbol = s[before]
        order = np.argsort(symbol.astype(np.uint16), kind="stable")
        out[_slots(free, symbol[order])] = before[order]
        free += np.bincount(symbol, minlength=257)
    return out


def _slots(start: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Consecutive slots from ``start`` of each symbol, for sorted ``symbols``."""
    count = np.bincount(symbols, minlength=257)
    return np.arange(len(symbols)) + (start - np.cumsum(count) + count)[symbols]


def first_owners(pieces: list[bytes], owners: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every string of ``window`` bytes in the pieces: its piece, and the smallest owner of an equal string."""
    if not pieces:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    length = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ends = np.cumsum(length + 1) - 1
    s = np.frombuffer(b"\0".join([*pieces, b""]), dtype=np.uint8).astype(np.int64) + 1
    s[ends] = 0
    piece = np.repeat(np.arange(len(pieces)), length + 1)
    whole = np.arange(len(s)) + window <= ends[piece]
    places = suffix_array(s, window, whole)
    places = places[whole[places]]
    words, a, b = _words(s), places[:-1], places[1:]
    alike = np.ones(len(a), dtype=bool)  # common prefix of neighbours: whole words, then what is left
    for at in range(0, window - _PACKED + 1, _PACKED):
        alike[alike] = words[a[alike] + at] == words[b[alike] + at]
    rest = np.uint64(9 * (_PACKED - window % _PACKED))
    if window % _PACKED:
        at = window - window % _PACKED
        alike[alike] = words[a[alike] + at] >> rest == words[b[alike] + at] >> rest
    first = np.full(len(s), -1)
    if len(places):
        head = np.flatnonzero(np.append(True, ~alike))
        first[places] = np.repeat(np.minimum.reduceat(owners[piece[places]], head), np.diff(np.append(head, len(places))))
    return piece[whole], first[whole]


def _cut(data: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Row, first byte, number of strings and anchor of each piece of a slice of texts."""
    if len(data) < window:
        return tuple(np.empty(0, dtype=np.int64) for _ in range(4))
    short = min(16, window)
    places = np.arange(len(data) - short + 1)
    anchor = smallest_of(Rolling(BYTE_VALUES[data], BASES[0]).of(places, places + short), window - short + 1)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = row[:len(anchor)] == row[window - 1:]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:len(anchor)] != row[:len(anchor) - 1]))
    head = np.flatnonzero(new)
    run = np.arange(len(anchor)) - np.repeat(head, np.diff(np.append(head, len(anchor))))
    head = np.flatnonzero(run % _PIECE == 0)
    count = np.diff(np.append(head, len(anchor)))[whole[head]]
    head = head[whole[head]]
    last = bounds[row[head] + 1] - window + 1  # a text's last piece must not reach into the next text
    return row[head], head - bounds[row[head]], np.minimum(count, last - head), anchor[head].view(np.int64)


def _pieces(texts: DataFrame, window: int) -> DataFrame:
    """Pieces of every text: ``id``, ``copy``, ``anchor``, ``mark`` (a hash of the piece), ``place``, ``known``, ``apart``.

    This is the job's largest shuffle, so ``place`` is one number: ``_PIECE`` times
    the first byte plus the number of strings less one. The columns that differ from
    row to row are side by side, which compresses better.

    An anchor that several documents of a slice have is ``known`` to be shared.
    Only one of its rows has to meet other slices; all further ones carry an
    ``apart`` of their own and so are dealt to any task.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for top, data, bounds in text_slices(batch.column(2)):
                row, at, count, anchor = _cut(data, bounds, window)
                if not len(row):
                    continue
                start, owner = bounds[row] + at, ids[top + row]
                mark = Rolling(BYTE_VALUES[data], BASES[1]).of(start, start + count + window - 1).view(np.int64)
                order = np.lexsort((owner, anchor))
                head = np.flatnonzero(np.append(True, np.diff(anchor[order]) != 0))
                size = np.diff(np.append(head, len(order)))
                known, apart = np.empty(len(order), dtype=bool), np.empty(len(order), dtype=np.int32)
                known[order] = np.repeat(owner[order][head] != owner[order][head + size - 1], size)
                apart[order] = np.arange(len(order)) - np.repeat(head, size)
                rows = pa.array(top + row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(anchor), pa.array(mark),
                     pa.array(at * _PIECE + count - 1), pa.array(known), pa.array(np.where(known, apart, 0))],
                    ["id", "copy", "anchor", "mark", "place", "known", "apart"])

    return texts.mapInArrow(run, "id long, copy int, anchor long, mark long, place long, known boolean, apart int")


def _piece_texts(texts: DataFrame, window: int) -> DataFrame:
    """The listed ``pieces`` of each text.

    For each distinct piece of a slice, the row with the smallest id has its
    bytes and the largest id (``hi``) that has it there.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for top, data, bounds in text_slices(batch.column(2)):
                part = batch.column(3).slice(top, len(bounds) - 1)
                flat = part.flatten()
                row = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy(zero_copy_only=False))
                start = bounds[row] + flat.field("at").to_numpy()
                end = start + flat.field("n").to_numpy() + window - 1
                mark = Rolling(BYTE_VALUES[data], BASES[1]).of(start, end).view(np.int64)
                anchor, owner, text = flat.field("anchor").to_numpy(), ids[top + row], data.tobytes()
                order = np.lexsort((owner, mark, anchor))
                head = np.flatnonzero(np.append(True, (np.diff(anchor[order]) != 0) | (np.diff(mark[order]) != 0)))
                first, last = order[head], order[np.append(head[1:], len(order)) - 1]
                told = np.zeros(len(order), dtype=bool)
                told[first] = True
                hi = owner.copy()
                hi[first] = owner[last]
                pieces = [text[a:b] if t else None for a, b, t in zip(start.tolist(), end.tolist(), told.tolist())]
                rows = pa.array(top + row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), flat.field("at"), flat.field("anchor"),
                     pa.array(mark), pa.array(hi), pa.array(pieces, pa.binary())], ["id", "copy", "at", "anchor", "mark", "hi", "piece"])

    return texts.mapInArrow(run, "id long, copy int, at int, anchor long, mark long, hi long, piece binary")


def _sorted_firsts(pieces: DataFrame, window: int) -> DataFrame:
    """First documents of the strings of each piece, as ``runs`` of strings with the same one.

    ``pieces`` come ordered by anchor. Suffixes are sorted for some anchors at a
    time, never for a part of one. Pieces of an anchor with too many ``ways`` to
    go on come back as they are, without runs.
    """

    def solved(table: pa.Table) -> pa.RecordBatch:
        lo, hi, anchor = (table[k].to_numpy() for k in ("lo", "hi", "anchor"))
        new = np.append(True, np.diff(anchor) != 0)
        met = np.flatnonzero(~(new & np.append(new[1:], True)))  # a lone piece has all its strings to itself
        piece, first = first_owners(table["piece"].take(pa.array(met)).to_pylist(), lo[met], window)
        n = pa.compute.binary_length(table["piece"]).to_numpy() - window + 1
        n[met] = 0
        piece, first = np.append(met[piece], np.repeat(np.arange(len(lo)), n)), np.append(first, np.repeat(lo, n))
        order = np.argsort(piece, kind="stable")
        piece, first = piece[order], first[order]
        head = np.flatnonzero(np.append(True, (np.diff(piece) != 0) | (np.diff(first) != 0)))
        start = np.searchsorted(piece, np.arange(len(lo)))
        at, n = head - start[piece[head]], np.diff(np.append(head, len(piece)))
        told = first[head] < hi[piece[head]]
        owner = piece[head][told]
        runs = pa.StructArray.from_arrays([pa.array(x[told].astype(k)) for x, k in ((at, np.int32), (n, np.int32), (first[head], np.int64))],
                                          ["at", "n", "first"])
        rows, count = np.unique(owner, return_counts=True)
        lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(count)).astype(np.int32), runs)
        keys = table.select(["anchor", "mark"]).take(pa.array(rows)).combine_chunks()
        none = pa.nulls(len(rows), pa.int64())
        return pa.RecordBatch.from_arrays([*(keys[k].combine_chunks() for k in ("anchor", "mark")), none, none, pa.nulls(len(rows), pa.binary()), lists],
                                          columns)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            crowded = pa.compute.greater(batch.column(5), _SORTED_PIECES)
            unsorted = batch.filter(crowded)
            yield pa.RecordBatch.from_arrays([*unsorted.columns[:5], pa.nulls(len(unsorted), lists_of)], columns)
            held.append(batch.filter(pa.compute.invert(crowded)))
            if sum(b.nbytes for b in held) < _CHUNK_BYTES:
                continue
            table = pa.Table.from_batches(held)
            anchors = table["anchor"].to_numpy()
            cut = int(np.flatnonzero(np.append(True, np.diff(anchors) != 0))[-1])
            if cut:
                yield solved(table.slice(0, cut))
                held = table.slice(cut).to_batches()
        if held:
            yield solved(pa.Table.from_batches(held))

    columns = ["anchor", "mark", "lo", "hi", "piece", "runs"]
    lists_of = pa.list_(pa.struct([("at", pa.int32()), ("n", pa.int32()), ("first", pa.int64())]))
    return pieces.select("anchor", "mark", "lo", "hi", "piece", "ways") \
        .mapInArrow(run, "anchor long, mark long, lo long, hi long, piece binary, runs array<struct<at:int,n:int,first:long>>")


def _counted_firsts(pieces: DataFrame, window: int) -> DataFrame:
    """What ``_sorted_firsts`` returns, for anchors with too many pieces for one task: equal strings are grouped."""
    strings = pieces.select("anchor", "mark", "lo", "hi", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.length("piece") - window + 1), lambda i: F.substring("piece", i, F.lit(window)))).alias("at", "string"))
    first = stored(strings.groupBy("string").agg(F.min("lo").alias("first")), "strings")
    return strings.join(first, "string").where("first < hi") \
        .groupBy("anchor", "mark").agg(F.collect_list(F.struct("at", F.lit(1).alias("n"), "first")).alias("runs"))


def repeated_strings(docs: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Strings of ``window`` bytes that also start in a document with a smaller id.

    Returns ``id``, ``copy`` (a hash that tells texts under one id apart),
    ``at`` (first byte) and ``n`` (number of such strings one after the other).
    """
    texts = _keyed(docs, id_col, text_col).where("id IS NOT NULL")
    met = Window.partitionBy("anchor", "apart")
    several = F.min("mark").over(met) != F.max("mark").over(met)
    shared = stored(_pieces(texts, window).withColumns({"lo": F.min("id").over(met), "hi": F.max("id").over(met),
                                                        "seen": F.max("known").over(met), "several": several})
                    .where("seen OR lo < hi AND (several OR lo < id)")
                    .select("id", "copy", F.expr(f"int(place div {_PIECE})").alias("at"), F.expr(f"int(place % {_PIECE}) + 1").alias("n"),
                            F.when(F.expr("seen OR several"), F.col("anchor")).alias("anchor")), "shared-pieces")
    same = shared.where("anchor IS NULL").select("id", "copy", "at", "n")  # the anchor's only piece, met before
    listed = shared.where("anchor IS NOT NULL").groupBy("id", "copy").agg(F.collect_list(F.struct("at", "n", "anchor")).alias("pieces"))
    found = stored(_piece_texts(texts.join(listed, ["id", "copy"]).select("id", "copy", "text", "pieces"), window), "pieces")
    distinct = found.where("piece IS NOT NULL").repartition("anchor").groupBy("anchor", "mark") \
        .agg(F.min("id").alias("lo"), F.max("hi").alias("hi"), F.first("piece").alias("piece")) \
        .withColumn("ways", F.count("*").over(Window.partitionBy("anchor"))).sortWithinPartitions("anchor")
    tried = stored(_sorted_firsts(distinct, window), "first-documents")
    firsts = tried.where("runs IS NOT NULL").select("anchor", "mark", "runs") \
        .unionByName(_counted_firsts(tried.where("runs IS NULL"), window))
    sorted_ones = found.select("id", "copy", F.col("at").alias("place"), "anchor", "mark").join(firsts, ["anchor", "mark"]) \
        .select("id", "copy", "place", F.explode("runs").alias("run")).where("run.first < id") \
        .select("id", "copy", (F.col("place") + F.col("run.at")).alias("at"), F.col("run.n").alias("n"))
    return sorted_ones.unionByName(same)


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.col(text_col).cast("string")
    return docs.select(F.col(id_col).cast("long").alias("id"), F.hash(text).alias("copy"), text.alias("text"))


def cut_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Cut from each text the bytes in strings of ``window`` bytes that an earlier document has.

    Texts are read as UTF-8. A byte goes if some string of ``window`` bytes over
    it also starts in a document with a smaller id; strings are judged on the
    input texts, not on what is left of them.

    Returns all columns of ``docs`` but the text, and ``kept`` (the remaining
    bytes, which may start or end within a character), ``n_bytes``,
    ``n_removed`` and ``removed`` (an array of ``at``, ``n``: first byte and
    length of each span); columns of these names are replaced. A null text
    counts as empty. A row with a null id loses nothing and is no source.
    Repeated rows under one id are no repeats of each other.
    """
    runs = repeated_strings(docs, id_col, text_col, window).groupBy("id", "copy") \
        .agg(F.collect_list(F.struct("at", "n")).alias("__runs")) \
        .withColumnsRenamed({"id": "__id", "copy": "__copy"})
    added = ["kept", "n_bytes", "n_removed", "removed"]
    text = F.col(f"`{text_col}`").cast("string")
    rows = with_columns_of(docs.withColumn("__text", text), [text_col])
    rows = with_columns_of(rows, added)
    joined = rows.join(runs, (F.col(f"`{id_col}`").cast("long") == F.col("__id")) & (F.hash("__text") == F.col("__copy")), "left") \
        .drop("__id", "__copy")
    others = [k for k, name in enumerate(rows.columns) if name != "__text"]
    place = rows.columns.index("__text")

    def cut(text: bytes, runs: pa.ListScalar) -> tuple[bytes, list[dict]]:
        starts, n = (runs.values.field(k).to_numpy() for k in ("at", "n"))
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], np.maximum.accumulate(starts[order] + n[order] + window - 1)
        new = np.append(True, starts[1:] > ends[:-1])
        spans = list(zip(starts[new].tolist(), ends[np.append(new[1:], True)].tolist()))
        kept = b"".join(text[a:b] for a, b in zip([0, *(b for _, b in spans)], [*(a for a, _ in spans), len(text)]))
        return kept, [{"at": a, "n": b - a} for a, b in spans]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, runs in zip(batch.column(place).cast(pa.large_binary()), batch.column(batch.num_columns - 1)):
                text = text.as_py() or b""
                left, spans = cut(text, runs) if runs.is_valid else (text, [])
                kept.append(left)
                removed.append(spans)
            gone = np.array([sum(s["n"] for s in spans) for spans in removed], dtype=np.int64)
            left = np.fromiter(map(len, kept), np.int64, len(kept))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in others), pa.array(kept, pa.binary()), pa.array(left + gone), pa.array(gone),
                 pa.array(removed, pa.list_(pa.struct([("at", pa.int32()), ("n", pa.int32())])))],
                [*(batch.schema.names[k] for k in others), *added])

    fields = T.StructType.fromDDL("kept binary, n_bytes long, n_removed long, removed array<struct<at:int,n:int>>").fields
    return joined.mapInArrow(run, T.StructType([rows.schema.fields[k] for k in others] + fields))
