"""Integration tests that run the jobs and the corpus pipeline against stored tables."""

import html
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fitloom.llm import jobs
from fitloom.llm.main_text import extract_main_text
from fitloom.sources.tables import load_table
from fitloom.storage import store
from tests.llm.test_jaccard import brute_force_clusters
from tests.llm.test_language_model import expected_base_scores
from tests.llm.test_packing import assert_packed_by_best_fit, expected_pieces
from tests.llm.test_quality_rules import COUNTS, expected_quality_stats
from tests.support import assert_rows, read_table, run_sql, runs_job

JOBS_WITH_SQL = (jobs.exact_duplicates, jobs.near_duplicates, jobs.filter_interactions)


def remainder(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def read_document_texts(data_dir):
    return [(row.doc_id, row.text) for row in read_table(data_dir, "documents")]


def held_out_accuracy(job_run, label_col, fold, n_folds):
    labels = {
        row.doc_id: getattr(row, label_col)
        for row in read_table(job_run.folder, "labels")
    }
    assert job_run.columns == ["doc_id", "held_out", "score", "predicted"]
    expected = [
        (doc_id, remainder(doc_id, n_folds) == fold)
        for doc_id, _ in read_document_texts(job_run.folder)
    ]
    assert_rows([row[:2] for row in job_run.rows], expected)
    assert all(row.predicted == (row.score >= 0.3) for row in job_run.rows)
    return np.mean(
        [
            row.predicted == labels[row.doc_id]
            for row in job_run.rows
            if row.held_out and row.doc_id in labels
        ]
    )


@pytest.mark.parametrize(
    "job", [pytest.param(job, marks=runs_job(job)) for job in JOBS_WITH_SQL]
)
def test_job_matches_reference_sql(ran, job):
    columns, expected = run_sql(job, ran.folder)
    assert ran.columns == columns
    assert_rows(ran.rows, expected)


@runs_job(jobs.packed_pieces)
def test_packed_pieces_include_token_id_checksums(ran):
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(read_document_texts(ran.folder), 1024)
    ]
    assert_rows([row[:5] for row in ran.rows], expected)
    assert_packed_by_best_fit(ran.rows, 1024)


@runs_job(jobs.source_mixture, on="medium_tables", weights={"src0": 19}, epochs=4)
def test_weighted_source_makes_up_half_of_mixture(ran):
    share = np.average(
        [row.source == "src0" for row in ran.rows],
        weights=[len(row.text) for row in ran.rows],
    )
    assert share == pytest.approx(0.5, abs=0.05)


@runs_job(jobs.quality_rule_verdicts, on="medium_tables")
def test_quality_rules_keep_good_documents_that_pass_base_rules(ran):
    assert_rows(
        [[row[name] for name in COUNTS] for row in ran.rows],
        [expected_quality_stats(*row) for row in read_document_texts(ran.folder)],
    )
    labels = {row.doc_id: row.quality for row in read_table(ran.folder, "labels")}
    correct = [
        row.kept == (labels[row.doc_id] and not row.base_failed)
        for row in ran.rows
        if row.doc_id in labels
    ]
    assert np.mean(correct) > 0.99


@runs_job(jobs.quality_scores, on="medium_tables")
def test_quality_classifier_held_out_accuracy(ran):
    assert held_out_accuracy(ran, "quality", 0, 5) > 0.98


@runs_job(jobs.texts_without_repeats, on="medium_tables")
def test_previously_seen_spans_are_removed(ran):
    def find_docs_with_repeats(length):
        seen, doc_ids = set(), set()
        for doc_id, text in sorted(read_document_texts(ran.folder)):
            tokens = text.split()
            for ngram_hash in (
                hash(tuple(tokens[i : i + length]))
                for i in range(len(tokens) - length + 1)
            ):
                doc_ids |= {doc_id} if ngram_hash in seen else set()
                seen.add(ngram_hash)
        return doc_ids

    assert (
        find_docs_with_repeats(50)
        <= {row.doc_id for row in ran.rows if row.removed_spans}
        <= find_docs_with_repeats(10)
    )


@runs_job(jobs.page_articles, on="medium_tables")
def test_extracts_all_articles_with_semantic_markup_and_most_without(ran, spark):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_table(ran.folder, "pages")
    assert_rows(
        ran.rows,
        [
            (page.page_id, page.url, text := extract_article(page.html), len(text))
            for page in pages
        ],
    )
    generic_html = F.regexp_replace(
        "html", "<(/?)(article|div|footer|nav)[^>]*>", "<$1div>"
    )
    extracted_df = extract_main_text(
        load_table(spark, ran.folder, "pages").withColumn("html", generic_html)
    )
    assert len(set(extracted_df.collect()) & set(ran.rows)) >= 0.98 * len(pages)


@runs_job(jobs.language_model_scores, on="medium_tables")
def test_language_model_beats_unigram_baseline_on_held_out_texts(ran):
    rows = read_document_texts(ran.folder)
    train_texts = [text for doc_id, text in rows if remainder(doc_id, 10)]
    assert_rows(
        [(row.doc_id, *row[2:6]) for row in ran.rows],
        expected_base_scores(train_texts, rows),
    )
    assert all(row.held_out == (remainder(row.doc_id, 10) == 0) for row in ran.rows)
    assert (
        np.mean([row.score > row.base_score for row in ran.rows if row.held_out]) > 0.95
    )


@runs_job(jobs.toxicity_scores, on="large_tables")
def test_toxicity_classifier_held_out_accuracy(ran):
    assert held_out_accuracy(ran, "toxic", 2, 4) > 0.985


def test_each_pipeline_stage_processes_previous_stage_output(spark, tables):
    docs = load_table(spark, tables, "documents")
    results = [docs.collect()]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = store(stage(spark, docs, tables))
        results.append(sorted(docs.collect(), key=lambda row: row.doc_id))
    raw, filtered, exact_deduped, near_deduped, mixed, packed = results

    labels = [row for row in read_table(tables, "labels") if 0 <= row.doc_id < 200]
    assert set(filtered) < set(raw)
    assert (
        np.mean(
            [
                row.quality == any(doc.doc_id == row.doc_id for doc in filtered)
                for row in labels
            ]
        )
        > 0.95
    )
    assert (
        set(exact_deduped)
        == set({row.text: row for row in filtered}.values())
        < set(filtered)
    )
    roots = {
        root
        for _, _, root, _ in brute_force_clusters(
            [row.text for row in exact_deduped], Fraction(3, 4), 5
        )
    }
    assert (
        set(near_deduped)
        == {exact_deduped[root] for root in roots}
        < set(exact_deduped)
    )
    assert set(mixed) < set(near_deduped) and len(set(mixed)) < len(mixed)
    assert_rows(
        [row[:5] for row in packed], expected_pieces([row[:2] for row in mixed], 1024)
    )
    assert_packed_by_best_fit(packed, 1024)


def test_jobs_return_no_rows_for_empty_tables(
    spark, data_root, tmp_path, tmp_path_factory
):
    for name in ("conversations", "documents", "labels", "pages"):
        pq.write_table(
            pq.read_table(data_root / f"sf0.001/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    job_inputs = dict.fromkeys(
        [corpus_pipeline.run, *(getattr(jobs, name) for name in jobs.__all__)], tmp_path
    )
    archives_dir = tmp_path_factory.mktemp("archives")
    index_dir = tmp_path_factory.mktemp("crawl") / "index"
    job_inputs[jobs.pages_from_archives] = job_inputs[jobs.crawl_index] = archives_dir
    jobs.crawl_index(spark, str(archives_dir)).write.parquet(str(index_dir))
    del job_inputs[jobs.crawl_records]
    job_inputs[lambda spark, path: jobs.crawl_records(spark, path, "true")] = index_dir
    with ThreadPoolExecutor(5) as pool:
        assert list(
            pool.map(lambda job: job(spark, str(job_inputs[job])).collect(), job_inputs)
        ) == [[]] * len(job_inputs)
