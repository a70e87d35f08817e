import corpus_pipeline
from souk.llm.frames import read_table
from souk.session import stored


def test_every_stage_acts_and_keeps_the_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = read_table(spark, folder, "documents")
    labels = {row.doc_id: row.quality for row in read_table(spark, folder, "labels").collect()}
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = stored(stage(spark, docs, folder), "stage")
        assert docs.dtypes == before.dtypes
        sizes.append(docs.count())
        if name == "quality":
            kept = {row.doc_id for row in docs.select("doc_id").collect()}
            good = [doc for doc, quality in labels.items() if quality]
            assert sum(doc in kept for doc in good) >= 0.98 * len(good)
        if name == "lines":
            assert sizes[-1] == sizes[-2]
            assert docs.selectExpr("sum(length(text))").first()[0] < before.selectExpr("sum(length(text))").first()[0]
        else:
            assert sizes[-1] < sizes[-2]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == sizes[-1]


def test_odd_documents_pass_every_stage(spark, data_dir, odd):
    """Made-up rows with nulls and clashing columns go through all stages, and so does an empty table."""
    folder = f"{data_dir}/sf0.001"
    docs = odd.selectExpr("*", "CAST(length(text) AS long) AS n_chars", "1 AS quality")
    for some in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            some = stored(stage(spark, some, folder), "stage")
            assert some.columns == docs.columns
        corpus_pipeline.STAGES[-1][1](spark, some, folder).count()
