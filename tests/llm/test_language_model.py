"""The language model against plain counting, and against word counts on texts it has not seen."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from souk.llm import language_model
from souk.llm.language_model import CLASSES, fit_language_model, score_texts


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def by_counts(training, texts):
    counts = Counter(w for text in training for w in words(text))
    total = sum(counts.values())
    return [(len(words(text)), sum(w in counts for w in words(text)),
             sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words(text))) for text in texts]


@pytest.mark.parametrize("head", [65_536, 20])
def test_counts_equal_plain_counting(spark, documents, monkeypatch, head):
    monkeypatch.setattr(language_model, "HEAD_WORDS", head)
    model = fit_language_model(documents.where("doc_id % 3 != 0"))
    got = sorted(score_texts(documents, model).collect())
    rows = sorted(documents.select("doc_id", "text").collect())
    want = by_counts([row.text for row in rows if row.doc_id % 3], [row.text for row in rows])
    assert [(row.n_tokens, row.n_known) for row in got] == [x[:2] for x in want]
    assert np.allclose([row.base_score for row in got], [x[2] for x in want])
    assert all(row.score < 0 for row in got)
    # Where a count comes from changes nothing but the share of a repeated rare word's own class.
    assert model.tokens == sum(n for row in rows if row.doc_id % 3 for n in [len(words(row.text))])


def test_unseen_texts_are_likelier_than_by_counts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    model = fit_language_model(docs.where("doc_id % 7 != 2"))
    unseen = score_texts(docs.where("doc_id % 7 = 2"), model)
    row = unseen.agg(F.sum("base_score").alias("base"), F.sum("score").alias("score"), F.sum("n_tokens").alias("n"),
                     F.avg((F.col("score") > F.col("base_score")).cast("int")).alias("better")).first()
    assert (row.score - row.base) / row.n > 0.15 and row.better > 0.9


def test_probabilities_add_up_to_one(spark, documents):
    model = fit_language_model(documents)
    head, weights, room = model.sent.value
    rows = np.random.default_rng(0).integers(0, language_model.BUCKETS, (4, 500))
    assert np.allclose(weights.chances(rows).sum(axis=1), 1, atol=1e-4)
    counted = documents.select(F.col("text")).transform(lambda d: language_model._known_words(d, "text")).toPandas()
    found = head.find(counted["word"].to_numpy().view(np.uint64))
    own = head.own_class[found]
    for kind in range(language_model.ENDINGS):
        mine = counted[(own == 0) & (counted["ending"] == kind)]
        within = (mine["n"] + 1).sum() + 1
        assert math.isclose(within, 10 ** room[CLASSES - language_model.ENDINGS + kind], rel_tol=1e-9)


def test_odd_rows(odd):
    model = fit_language_model(odd)
    got = score_texts(odd, model)
    assert got.columns == ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    rows = got.collect()
    assert len(rows) == 12 and all(row.n_known == row.n_tokens and row.score < 0 for row in rows)
    assert {row.n_tokens for row in rows if row.doc_id in (4, 5, 6)} == {1}
    nothing = fit_language_model(odd.limit(0))
    assert {row.base_score for row in score_texts(odd, nothing).collect()} == {0.0}
    assert score_texts(odd.limit(0), model).count() == 0


def test_every_token_is_learned_from(spark, documents):
    model = fit_language_model(documents)
    head, weights, _ = model.sent.value
    for tokens in language_model.read_tokens(documents.select("text").toPandas()["text"]):
        rows = language_model.features(tokens, head.classes(tokens, head.find(tokens.words)))
        assert (weights.squares[rows] > 2e-6).all()
