"""The corpus pipeline and the named jobs, on small tables with copies and odd rows (texts and URLs are made up)."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from epimart.llm import queries


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good texts, an exact copy and a near copy of some, word salad, and odd rows; columns that clash."""
    r = random.Random(9)
    sentence = lambda: " ".join("".join(r.choices("abdeginorstu", k=r.randrange(2, 9))) for _ in range(12)).capitalize() + "."
    good = ["\n".join(sentence() for _ in range(14)) for _ in range(90)]
    junk = [" ".join(r.choices(["$$", "##", "buy", "NOW", "%%%", "||"], k=120)) for _ in range(40)]
    near = [t.replace("\n", " x\n", 1) for t in good[10:14]]
    rows = [*good, *junk, *good[:10], *near, None, "", "  \n "]
    docs = [(i, t, "en", "s", i, "own") for i, t in enumerate(rows)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_removed long, n_words string"
                          ).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 90)) for i in range(130)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    urls = ["http://a.org/x", "https://example.org/es/1", "http://www.example.org/en/12", "http://example.org/en/2",
            "http://x.com/fr/casino", "http://x.com/de/", "http://x.com/porn", "http://x.com/", None]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{path}/pages.parquet")
    return path


def test_stages_leave_one_of_each_group_and_no_emptied_document(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.columns == docs.columns
        docs = kept
    rows = {r.doc_id: r for r in docs.collect()}
    assert set(range(90)) <= set(rows) and not set(rows) & set(range(90, 140))  # junk and exact copies are gone
    assert all(rows[i].n_removed == i and rows[i].n_words == "own" for i in rows)
    assert all((r.text or "").strip() for i, r in rows.items() if i < 144)  # none that a stage has emptied
    packed = corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()
    assert {r.doc_id for r in packed} == set(rows)


def test_stages_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_named_url_job_knows_all_domain_rules(spark, folder):
    found = {r.page_id: (r.rule, r.verdict) for r in queries.url_verdicts(spark, folder).collect()}
    assert found == {0: ("org/", "allow"), 1: ("example.org/es/", "block"), 2: ("example.org/en/1", "block"),
                     3: ("org/", "allow"), 4: ("com/fr/", "allow"), 5: ("com/de/", "block"), 6: (None, "block"),
                     7: (None, "allow"), 8: (None, "allow")}


@pytest.mark.parametrize("job", [
    queries.word_bpe_digests, queries.byte_bpe_digests, queries.line_dedup, queries.packed_documents,
    queries.ngram_near_duplicates, queries.substring_dedup, queries.quality_scores, queries.robust_quality_rules])
def test_named_jobs_return_every_document(spark, folder, job):
    found = [r.doc_id for r in job(spark, folder).select("doc_id").distinct().collect()]
    assert sorted(found) == list(range(147))
