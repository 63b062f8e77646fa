"""The corpus jobs and the pipeline over small delivered tables, odd rows included."""

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from encore.llm import jobs

PER_DOCUMENT = [
    jobs.source_mix, jobs.document_token_counts, jobs.token_round_trip, jobs.pseudonymous_documents, jobs.document_languages,
    jobs.exact_copies, jobs.token_id_files, jobs.near_duplicate_groups, jobs.document_quality,
]


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda f: f.__name__)
def test_each_job_returns_every_document(spark, odd, job):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert sorted(r[0] for r in job(spark, odd).select("doc_id").collect()) == sorted(r[0] for r in docs.select("doc_id").collect())


def test_search_answers_every_query(spark, odd):
    rows = jobs.nearest_embeddings(spark, odd).groupBy("query_id").agg(F.max("rank"), F.count("*")).collect()
    assert rows and all(r[1] == r[2] <= 20 and r[0] % 20 == 0 for r in rows)


def test_round_trip_restores_the_text(spark, sf001):
    got = {r["doc_id"]: r["decoded_sha256"] for r in jobs.token_round_trip(spark, sf001).collect()}
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert got == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in texts}


def test_pipeline_stages_take_effect_and_keep_the_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd).checkpoint()
        assert docs.columns == columns
        if name != "source mix":
            assert 0 < docs.count() <= before
            before = docs.count()
        if name == "exact copies":
            assert docs.select("text").distinct().count() == before
    assert corpus_pipeline.STAGES[-1][1](spark, docs, odd).where("restored").count() == docs.count() > before


def test_unlabelled_documents_pass_the_language_stage(spark, odd):
    texts = ["some words", "日本語", None, "", " 12 !", "x"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, odd).collect()) == [0, 1, 5]


def test_texts_of_no_one_language_are_dropped(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    part = {r[0]: r[1] for r in docs.where("length(text) > 3000").groupBy("lang").agg(F.min("text")).collect()}
    mixed = "".join(part[lang][:2560] for lang in sorted(part))  # made up from equal parts of all languages
    with_mixed = docs.unionByName(docs.limit(1).withColumn("doc_id", F.lit(-1).cast("long")).withColumn("text", F.lit(mixed)).withColumn("lang", F.lit(None).cast("string")))
    kept = {r[0] for r in corpus_pipeline.known_language(spark, with_mixed, sf01).select("doc_id").collect()}
    assert -1 not in kept and len(kept) >= 0.99 * docs.count()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, sf001, name, stage):
    assert stage(spark, spark.read.parquet(f"{sf001}/documents.parquet").where("false"), sf001).count() == 0
