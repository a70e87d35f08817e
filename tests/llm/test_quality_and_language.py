import random

import pytest
from pyspark.sql import functions as F

from souk.llm.frames import read_table
from souk.llm.language import fit_languages, predict_languages
from souk.llm.quality import MEASURES, QualityModel, fit_quality, score_quality, site_rates


@pytest.fixture(scope="module")
def larger(spark, data_dir):
    return f"{data_dir}/sf0.1"


def test_quality_of_held_out_documents(spark, larger):
    docs, labels = read_table(spark, larger, "documents"), read_table(spark, larger, "labels")
    model = fit_quality(docs, labels.where("doc_id % 5 != 0"))
    scored = score_quality(docs, model, F.col("source"), F.concat_ws("/", "source", "lang"))
    right = scored.select("doc_id", "accepted").join(labels, "doc_id").where("doc_id % 5 = 0").groupBy("quality").agg(
        F.avg(F.col("accepted").cast("int")))
    share = {row[0]: row[1] for row in right.collect()}
    assert share[1] > 0.99 and share[0] < 0.2


def test_sparse_sites_are_drawn_to_their_parents(spark):
    draw = random.Random(2)
    rows = [(f"h{h}", f"h{h}/{p}", float(draw.random() < (0.9 if h % 2 else 0.3)))
            for h in range(20) for p in range(4) for _ in range(60)]
    rows += [("h1", "h1/new", 0.0), ("unseen", "unseen/new", 0.0)]
    rates = {row.path: row for row in site_rates(
        spark.createDataFrame(rows, "host string, path string, good double"), ["host", "path"]).collect()}
    assert abs(rates["h1/0"].path_rate - 0.9) < 0.15 and abs(rates["h2/0"].path_rate - 0.3) < 0.15
    assert rates["h1/new"].path_rate > 0.6  # one bad document hardly moves a path from its host's rate
    assert 0.2 < rates["unseen/new"].path_rate < 0.6  # nor a new host far from all documents' rate


def test_quality_of_odd_rows(odd):
    model = QualityModel((0.0,) * len(MEASURES), 2.0, 2.0)
    scored = score_quality(odd, model, F.col("source"), F.col("lang"))
    assert scored.columns == [*odd.columns, "evidence", "site_rate", "quality", "accepted"]
    rows = scored.collect()
    assert len(rows) == 12
    assert all(row.accepted == bool((row.text or "").strip()) for row in rows)
    assert score_quality(odd.limit(0), model, F.col("source"), F.col("lang")).count() == 0
    assert fit_quality(odd, odd.limit(0).withColumn("quality", F.lit(1))).weights == (0.0,) * len(MEASURES)


def test_language_of_held_out_documents(spark, larger):
    docs = read_table(spark, larger, "documents")
    model = fit_languages(docs.where("doc_id % 5 != 0"))
    found = predict_languages(docs.where("doc_id % 5 = 0"), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_shares_of_a_mixed_text(spark, larger):
    docs = read_table(spark, larger, "documents")
    model = fit_languages(docs)
    one, two = (docs.where((F.col("lang") == lang) & (F.length("text") > 3000)).first().text for lang in ("en", "de"))
    mixed = model.mixture(one[:2000] + " " + two[:1000], penalty=3.0)
    assert [lang for lang, _ in mixed] == ["en", "de"]
    assert abs(mixed[0][1] - 2 / 3) < 0.1
    assert [lang for lang, _ in model.mixture(one[:2000], penalty=3.0)] == ["en"]


def test_language_of_odd_rows(odd):
    found = predict_languages(odd, fit_languages(odd))
    assert found.columns == [*odd.columns, "lang_pred", "score", "lang_shares"]
    rows = found.collect()
    assert len(rows) == 12
    assert all((row.lang_pred == "und") == (not (row.text or "").strip()) for row in rows)
    assert all(0 <= row.score <= 1 for row in rows)
    assert {row.lang_pred for row in predict_languages(odd, fit_languages(odd.limit(0))).collect()} == {"und"}
    assert predict_languages(odd.limit(0), fit_languages(odd)).count() == 0
