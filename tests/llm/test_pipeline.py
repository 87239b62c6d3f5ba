import corpus_pipeline
from patrolstat.llm import near_duplicates
from patrolstat.sources.tables import read_table


def test_stages_and_run(spark, small):
    docs = read_table(spark, small, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small).checkpoint()
        assert kept.dtypes == docs.dtypes, name
        assert 0.5 * docs.count() < kept.count() <= docs.count(), name
        if name == "near duplicates":
            assert near_duplicates.near_duplicates(kept).where("component_id < doc_id").isEmpty()
        docs = kept
    packed = corpus_pipeline.run(spark, small)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_empty_documents(spark, small):
    docs = read_table(spark, small, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small).collect() == []


def test_odd_documents_and_no_languages(spark, small):
    """Documents made up for the test: null texts, repeated rows, no labels, and columns named as the stages' own."""
    long = " ".join(f"word{k}" for k in range(60))
    rows = [(1, long, "a"), (1, long, "a"), (2, long, None), (3, None, "b"), (4, "", "c"), (5, "other text", "d"), (None, "no id", "e")]
    docs = spark.createDataFrame([(*r, None) for r in rows], "doc_id long, text string, bucket string, lang string")
    for _, stage in corpus_pipeline.STAGES:
        kept, docs = docs, stage(spark, docs, small).checkpoint()
    assert {r.doc_id for r in docs.select("doc_id").collect()} == {1, 5, None}
    assert kept.columns == ["doc_id", "text", "bucket", "lang"]
