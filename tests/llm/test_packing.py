"""Packed pieces put together again give each document's tokens."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sifter.llm.packing import KnownWords, pack

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["It's ISN'T don't. can't,", "İstanbul ΟΔΟΣ, ß é é.", "漢字 한국어, a\u200bb x\x1cy", "<|endoftext|> a<|endoftext|>.",
       "12 3.4 a1. 's 's. we'LL!", "ǅ ﬁne ﬁne. Ⅷ x². a\u00a0b ͅa. ŉ. ẞ!", "", " \r\n"]


@pytest.mark.parametrize("most", [4, 1000])
def test_words_give_the_tokens_of_the_text(most):
    plain, known = Tokenizer.from_file(FILE), KnownWords(FILE, most)
    for text in ODD * 2:
        assert np.frombuffer(known.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_every_token_is_in_one_piece(spark):
    rng = random.Random(4)
    texts = [None, *ODD, *(" ".join(rng.choice(["north", "wind", "7", "Überweg."]) for _ in range(rng.randrange(150)))
                           for _ in range(60))]
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, offset int").repartition(7)
    got = pack(docs, FILE, capacity=64, open_windows=3).collect()
    plain = Tokenizer.from_file(FILE)
    want = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows}
    pieces, windows = Counter(), defaultdict(list)
    for r in got:
        ids = np.array(want[r.doc_id][r.start:r.start + r.length], "<u4")
        assert (len(ids), zlib.crc32(ids.tobytes()), len(want[r.doc_id])) == (r.length, r.ids_crc32, r.doc_tokens)
        pieces.update((r.doc_id, r.start + k) for k in range(r.length))
        windows[r.sequence_id].append((r.offset, r.length))
    times = Counter(i for i, _ in rows)
    assert pieces == Counter({(i, k): times[i] for i, ids in want.items() for k in range(len(ids))})
    for parts in windows.values():
        assert [o for o, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    assert sum(pieces.values()) > 0.8 * 64 * len(windows)
    assert pack(docs.limit(0), FILE).count() == 0
