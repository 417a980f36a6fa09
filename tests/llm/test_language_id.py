"""Language models: probabilities add up, held-out texts are told apart."""

from __future__ import annotations

import random

import numpy as np

from sifter.llm import language_id

WORDS = {"xa": ["tanako", "miro", "kelu", "sano", "pi"], "xb": ["schrunt", "gnarf", "plötz", "wk", "drum"]}


def made_up(lang, rng, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def test_fit_and_predict(spark):
    rng = random.Random(0)
    rows = [(i, made_up(lang, rng, 30), lang) for i, lang in enumerate(["xa", "xb"] * 100)]
    docs = spark.createDataFrame([*rows, (900, None, "xa"), (901, "tanako", None)], "doc_id long, text string, lang string")
    model = language_id.fit(docs)
    letters = [*model.uni, ord("q")]
    for first in [(ord("t") << 21 | ord("a")), (ord("q") << 21 | ord("q"))]:  # a known and a new context
        p = np.exp(model.log_probabilities(np.array([first << 21 | c for c in letters], dtype=np.int64)))
        assert np.allclose(p.sum(axis=0), 1)
    new = [(i, made_up(lang, rng, 12), lang) for i, lang in enumerate(["xa", "xb"] * 20)]
    odd = [(100, None, "und"), (101, "", "und"), (102, " 12 --- \n", "und"), (103, "TANAKO!", "xa"), (103, "TANAKO!", "xa"),
           (104, "miro " * 50_000, "xa")]
    table = spark.createDataFrame([(*r, 7) for r in new + odd], "doc_id long, text string, want string, SCORE int")
    got = language_id.predict(table, model).collect()
    assert all(r.lang_pred == r.want and 0 <= r.score <= 1 and r.accepted == (r.want != "und") for r in got)
    assert len(got) == len(new + odd)
    other = spark.createDataFrame([("яблоко груша слива " * 9,)], "text string")
    assert not language_id.predict(other, model).first().accepted


def test_texts_without_letters(spark):
    rng = random.Random(1)
    rows = [(i, made_up(lang, rng, 30), lang) for i, lang in enumerate(["xa", "xb"] * 100)]
    rows += [(1000 + i, ["", "12 - 3"][i % 2], ["xa", "xb", "digits"][i % 3]) for i in range(90)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["xa", "xb"] and np.isfinite(model.limits).all()
    for texts in (["tanako miro", None], ["", "tanako miro", " 7 ", ""], ["", None, "--"]):
        table = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
        got = [(r.lang_pred, r.entropy is None, r.accepted) for r in language_id.predict(table, model).collect()]
        assert got == [("xa", False, True) if t == "tanako miro" else ("und", True, False) for t in texts]


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language_id.fit(empty)
    assert language_id.predict(empty, model).count() == 0
    one = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert language_id.predict(one, model).first().lang_pred == "und"
