"""Features of many settings that are fitted together equal those fitted one by one."""

from __future__ import annotations

import numpy as np

from sifter.operators import tfidf as TF


def made_up_docs(spark):
    rng = np.random.default_rng(3)
    words = np.array([f"w{i}" for i in range(400)])
    texts = [" ".join(words[np.minimum(rng.geometric(0.02, 12), 400) - 1]) for _ in range(300)]
    return spark.createDataFrame([(("train", "dev", "test")[i % 3], i, t) for i, t in enumerate(texts)],
                                 "split string, post_id long, text string")


def test_settings_fitted_together_equal_single_fits(spark):
    docs = made_up_docs(spark)
    settings = [(TF.TfidfParams(*p), fit) for p, fit in (
        ((1, 2, 1, 50), ("train",)), ((2, 3, 2, 20), ("train", "dev")), ((1, 1, 3, 5000), ("train",)),
        ((1, 1, 1, None), ("train", "dev")))]
    for (params, fit), model in zip(settings, TF.fit_settings(docs, settings)):
        single = TF.TfidfFeaturizer(params).fit(docs.where(docs.split.isin(*fit)))
        assert sorted(model.vocabulary.collect()) == sorted(single.vocabulary.collect())
        assert (model.size, model.n_docs) == (single.size, single.n_docs)


def test_only_terms_near_a_vocabulary_are_ranked(spark):
    docs = made_up_docs(spark)
    train = docs.where("split = 'train'")
    few = TF.settings_stats(docs, [(TF.TfidfParams(1, 2, 1, 20), ("train",))])[0].count()
    assert 20 <= few < 60 < TF.corpus_stats(train, 1, 2).count()
