"""Language identification with interpolated Kneser-Ney character models.

One character model per language, fitted on labelled texts. A text gets the
language whose model finds it most probable per character. Only letters count,
in lower case; everything between two letters is one space.

The n-grams of all languages share sorted arrays of packed keys with a column
of log-probabilities for each language, so one binary search per character
scores all languages.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sifter.llm.stored import stored, with_columns_of

UNKNOWN = "und"
_SHIFT = 21  # bits of a code point; three fit in a signed long
_SPACE = 32
_DISCOUNT = 0.75
_SLICE_CHARS = 1 << 19


@functools.cache
def _letters() -> np.ndarray:
    """Lower-case code point of each letter, a space for anything else."""
    table = np.full(0x110000, _SPACE, dtype=np.int64)
    for c in range(0x110000):
        x = chr(c)
        if x.isalpha():
            low = x.lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed trigrams of all texts, the first trigram of each text and its letters.

    Each text is read as two spaces, its letters and single spaces, and a space.
    """
    codes = np.frombuffer("".join(f"\n\n{t}\n" for t in texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    sizes = np.fromiter((len(t) + 3 for t in texts), dtype=np.int64, count=len(texts))
    ends = np.cumsum(sizes)
    chars = _letters()[codes]
    keep = np.ones(len(chars), dtype=bool)
    keep[1:] = (chars[1:] != _SPACE) | (chars[:-1] != _SPACE)
    keep[ends - sizes] = keep[ends - sizes + 1] = True
    at = np.concatenate(([0], np.cumsum(keep)))
    starts, stops = at[ends - sizes], at[ends]
    letters = np.diff(np.concatenate(([0], np.cumsum(chars != _SPACE)))[np.append(ends - sizes, ends[-1])])
    chars = chars[keep]
    grams = np.zeros(len(chars), dtype=np.int64)
    grams[2:] = (chars[:-2] << 2 * _SHIFT) | (chars[1:-1] << _SHIFT) | chars[2:]
    inside = np.ones(len(chars), dtype=bool)
    inside[starts] = inside[starts + 1] = False
    firsts = np.concatenate(([0], np.cumsum(inside)))[starts]
    return grams[inside], firsts, letters


@dataclass
class LanguageModel:
    """Sorted key arrays with natural log-probabilities, one column for each language.

    The backoffs hold the weight that a context gives to the shorter model. The
    last row of each table answers for keys that training never saw.
    """

    languages: list[str]
    tri: np.ndarray
    tri_logp: np.ndarray
    bi: np.ndarray
    bi_logp: np.ndarray
    backoff: np.ndarray
    uni: np.ndarray
    uni_logp: np.ndarray
    uni_backoff: np.ndarray
    limits: np.ndarray

    @staticmethod
    def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Row of each wanted key, or the number of keys where it is missing."""
        if not len(keys):
            return np.zeros(len(wanted), dtype=np.int64)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, at, len(keys))

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        at = self._find(self.tri, grams)
        out = self.tri_logp[at]
        new = np.flatnonzero(at == len(self.tri))
        if len(new):
            out[new] = self.shorter(grams[new]) + self.backoff[self._find(self.bi, grams[new] >> _SHIFT)]
        return out

    def shorter(self, grams: np.ndarray) -> np.ndarray:
        """Log-probability of the last character after the one before it."""
        at = self._find(self.bi, grams & ((1 << 2 * _SHIFT) - 1))
        out = self.bi_logp[at]
        new = np.flatnonzero(at == len(self.bi))
        last, first = grams[new] & ((1 << _SHIFT) - 1), (grams[new] >> _SHIFT) & ((1 << _SHIFT) - 1)
        out[new] = self.uni_logp[self._find(self.uni, last)] + self.uni_backoff[self._find(self.uni, first)]
        return out

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text and language, its trigrams and letters.

        A text without a letter has no trigram, and NaN for every language.
        """
        grams, firsts, letters = _grams(texts)
        sizes = np.diff(np.append(firsts, len(grams)))
        entropy = np.full((len(texts), len(self.languages)), np.nan)
        some = np.flatnonzero(sizes)
        if len(some):
            entropy[some] = -np.add.reduceat(self.log_probabilities(grams), firsts[some], axis=0) / sizes[some, None]
        return entropy, sizes, letters

    def within_limit(self, entropy: np.ndarray, sizes: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Whether the text is as likely as texts of its language are; short texts may stray further."""
        return entropy <= self.limits[best] + 8 / np.sqrt(np.maximum(sizes, 1))


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    part, size = [], 0
    for t in texts:
        part.append(t.as_py() or "")
        size += len(part[-1])
        if size >= _SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def _counts(rows: DataFrame) -> pd.DataFrame:
    """Trigram counts by language: ``lang``, ``gram``, ``n``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_numpy(zero_copy_only=False)
            for lang in set(langs):
                for part in _slices(batch.column(1).filter(pa.array(langs == lang))):
                    gram, n = np.unique(_grams(part)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(n)], ["lang", "gram", "n"])

    return rows.mapInArrow(run, "lang string, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()


def _kneser_ney(counts: pd.DataFrame, languages: list[str]) -> LanguageModel:
    """Interpolated Kneser-Ney probabilities from trigram counts.

    Trigrams count occurrences; the shorter models count in how many different
    contexts a character continues, each count less a fixed discount.
    """
    tri = np.unique(counts.gram.to_numpy(np.int64))
    low = (1 << 2 * _SHIFT) - 1
    bi = np.unique(np.concatenate((tri & low, tri >> _SHIFT)))
    uni = np.unique(np.concatenate((bi & ((1 << _SHIFT) - 1), bi >> _SHIFT)))
    width = len(languages)
    model = LanguageModel(languages, tri, np.zeros((len(tri) + 1, width)), bi, np.zeros((len(bi) + 1, width)),
                          np.zeros((len(bi) + 1, width)), uni, np.zeros((len(uni) + 1, width)),
                          np.zeros((len(uni) + 1, width)), np.full(width, np.inf))
    for k, lang in enumerate(languages):
        own = counts[counts.lang == lang]
        n = np.zeros(len(tri))
        n[np.searchsorted(tri, own.gram)] = own.n
        seen = n > 0
        shorter = np.searchsorted(bi, tri & low)
        context = np.searchsorted(bi, tri >> _SHIFT)
        before = np.bincount(shorter[seen], minlength=len(bi)).astype(float)
        last = np.searchsorted(uni, bi & ((1 << _SHIFT) - 1))
        first = np.searchsorted(uni, bi >> _SHIFT)
        kinds = np.bincount(last[before > 0], minlength=len(uni)).astype(float)
        # characters: in how many contexts each continues, over a uniform share for new ones
        share = _DISCOUNT * (kinds > 0).sum() / max(kinds.sum(), 1) if kinds.sum() else 1.0
        p1 = np.append(np.maximum(kinds - _DISCOUNT, 0) / max(kinds.sum(), 1), 0) + share / (len(uni) + 1)
        # pairs
        total = np.bincount(first, before, len(uni))
        spread = np.bincount(first, before > 0, len(uni))
        rest = np.where(total > 0, _DISCOUNT * spread / np.maximum(total, 1), 1.0)
        p2 = np.maximum(before - _DISCOUNT, 0) / np.maximum(total, 1)[first] + rest[first] * p1[last]
        model.uni_backoff[:-1, k] = np.log(rest)
        # trigrams
        total = np.bincount(context, n, len(bi))
        spread = np.bincount(context, seen, len(bi))
        rest = np.where(total > 0, _DISCOUNT * spread / np.maximum(total, 1), 1.0)
        p3 = np.maximum(n - _DISCOUNT, 0) / np.maximum(total, 1)[context] + rest[context] * p2[shorter]
        model.uni_logp[:, k], model.bi_logp[:-1, k] = np.log(p1), np.log(p2)
        model.backoff[:-1, k], model.tri_logp[:-1, k] = np.log(rest), np.log(p3)
    return model


def _calibrate(model: LanguageModel, texts: DataFrame) -> None:
    """Set each language's limit halfway between its own texts and those of other languages.

    Of its own it takes the cross-entropy that 99 % of the texts stay below, of
    the others the median. With one language alone the limit is half above it.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for part in _slices(batch.column(1)):
                entropy = shared.value.entropies(part)[0]
                own, langs = langs[:len(part)], langs[len(part):]
                for k, lang in enumerate(shared.value.languages):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([k] * len(part), pa.int32()), pa.array([o == lang for o in own]),
                         pa.array(entropy[:, k])], ["k", "own", "entropy"])

    seen = texts.mapInArrow(run, "k int, own boolean, entropy double")
    own, other = (F.percentile(F.when(F.col("own") == o, F.col("entropy")), F.lit(q)) for o, q in ((True, 0.99), (False, 0.5)))
    for r in seen.groupBy("k").agg(own.alias("own"), other.alias("other")).collect():
        if r.own is not None:
            model.limits[r.k] = max(r.own, (r.own + r.other) / 2) if r.other is not None else 1.5 * r.own


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
        docs_per_language: int = 5000) -> LanguageModel:
    """Fit on labelled texts; rows with a null language, a null text or one without a letter teach nothing.

    About ``docs_per_language`` texts of each language are used, whole, chosen
    by a hash of the id. That bounds the model and what reaches the driver; a
    language with fewer texts gives all. A tenth of them is kept from the counts
    and calibrates rejection (see ``accepted`` in ``predict``).
    """
    labelled = docs.where(F.col(text_col).cast("string").rlike(r"\p{L}") & F.col(lang_col).isNotNull()) \
        .select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"),
                F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1_000_000)).alias("draw"))
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return _kneser_ney(pd.DataFrame({"lang": [], "gram": [], "n": []}), [])
    chosen = F.lit(False)
    for lang, n in sizes.items():
        chosen = chosen | ((F.col("lang") == lang) & (F.col("draw") < max(1, 1_000_000 * docs_per_language // n)))
    sample = stored(labelled.where(chosen), "language-sample")
    held = F.col("draw") % 10 == 9
    model = _kneser_ney(_counts(sample.where(~held).select("lang", "text")), languages)
    _calibrate(model, sample.where(held).select("lang", "text"))
    return model


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``lang_pred``, ``score``, ``entropy`` and ``accepted``.

    ``score`` compares the best language with the others over an average stretch
    of ten characters (1: no other comes near). ``accepted`` is false where the
    text is far less likely than texts of its language are, so probably none of
    the learned languages. A text that is null or has no letter gets ``und``,
    score 0, no entropy, and is not accepted; so does every text if the model
    knows no language. Columns of these names are replaced.
    """
    added = T.StructType.fromDDL("lang_pred string, score double, entropy double, accepted boolean")
    rows = with_columns_of(docs, added.names)
    place = rows.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts: list[str]) -> tuple[list, list, list, list]:
        model = shared.value
        if not model.languages:
            n = len(texts)
            return [UNKNOWN] * n, [0.0] * n, [None] * n, [False] * n
        entropy, sizes, letters = model.entropies(texts)
        best = entropy.argmin(axis=1)
        lowest = entropy.min(axis=1)
        score = 1 / np.exp(10 * (lowest[:, None] - entropy)).sum(axis=1)
        known = letters > 0
        accepted = known & model.within_limit(lowest, sizes, best)
        return ([model.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, score, 0.0).tolist(),
                [float(e) if k else None for e, k in zip(lowest, known)], accepted.tolist())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [judge(part) for part in _slices(batch.column(place))]
            columns = [pa.array([x for p in parts for x in p[i]], kind)
                       for i, kind in enumerate((pa.string(), pa.float64(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays(batch.columns + columns, [*batch.schema.names, *added.names])

    return rows.mapInArrow(run, T.StructType(rows.schema.fields + added.fields))


def in_fold(id_col: str, fold: int, folds: int = 3) -> Column:
    """Whether a row belongs to a fold, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))
