"""Test each pipeline stage in isolation, on dirty rows that upstream stages would normally clean."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import documents, make_graded_corpus, junk, prose
from tests.llm.test_packing import assert_packed_by_best_fit, expected_pieces
from tests.support import assert_rows

RNG = random.Random(5)
PLAIN = prose(RNG, 200)
OTHER = prose(RNG, 200)
LONG = prose(RNG, 50_000)
JUNK = junk(RNG, 200)
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, remark string"
ROWS = [
    (1001, PLAIN, None, "web", None, "original"),
    (1002, PLAIN, "en", "web", 0, "copy"),
    (1003, f"{PLAIN} Indeed.", "en", "web", 0, "near copy"),
    (1004, OTHER, "en", None, 0, "repeated"),
    (1004, OTHER, "en", None, 0, "repeated"),
    (None, PLAIN, "en", "web", 0, "no id"),
    (1005, LONG, "en", "books", 0, "long"),
    (1006, JUNK, "en", "web", 0, "junk"),
    (1007, None, None, "web", None, "null"),
    (1008, "", "en", "hollow", 0, "empty"),
    (1009, " \n", "en", "web", 2, "blank"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS, SCHEMA)


def get_dropped_remarks(input_df, output_df):
    """Return the remarks of the dropped rows, asserting that the schema and remaining rows are unchanged."""
    before = Counter(input_df.collect())
    after = Counter(output_df.collect())
    assert output_df.dtypes == input_df.dtypes and after <= before
    return sorted(row.remark for row in (before - after).elements())


def test_quality_stage_drops_junk_and_blank_texts(spark, docs, tmp_path):
    ids, texts, qualities = zip(*make_graded_corpus(200))
    pq.write_table(
        pa.table({"doc_id": ids, "quality": pa.array(qualities, pa.int32())}),
        tmp_path / "labels.parquet",
    )
    labelled_df = documents(
        spark, [(*row, "en", "web", 0, "labelled") for row in zip(ids, texts)], SCHEMA
    )
    filtered_df = corpus_pipeline.keep_good_documents(
        spark, docs.union(labelled_df), str(tmp_path)
    )
    assert get_dropped_remarks(docs, filtered_df.where("remark != 'labelled'")) == [
        "blank",
        "empty",
        "junk",
        "null",
    ]


def test_exact_dedup_stage_keeps_largest_id(spark, docs):
    assert get_dropped_remarks(
        docs, corpus_pipeline.remove_copies(spark, docs, "")
    ) == ["null", "original", "repeated"]


def test_near_dedup_stage_keeps_smallest_id(spark, docs):
    assert get_dropped_remarks(
        docs, corpus_pipeline.remove_near_copies(spark, docs, "")
    ) == ["copy", "near copy", "repeated"]


def test_mixing_stage_upsamples_small_sources_and_drops_empty_source(spark, docs):
    mixed_df = corpus_pipeline.balance_sources(spark, docs, "")
    rows = mixed_df.collect()
    assert mixed_df.dtypes == docs.dtypes and set(rows) <= set(docs.collect())
    counts = Counter(row.remark for row in rows)
    assert {remark for *_, remark in ROWS if counts[remark] < 5} == {"empty", "long"}
    assert counts["empty"] == 0 and counts["repeated"] % 2 == 0


def test_packing_stage_packs_every_row(spark, docs):
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert_rows(
        [row[:5] for row in packed], expected_pieces([row[:2] for row in ROWS], 1024)
    )
    assert_packed_by_best_fit(packed, 1024)


def test_packing_stage_separates_duplicates_and_interleaves_lengths(spark):
    rng = random.Random(0)
    duplicated_rows = [
        (i, prose(rng, rng.choice([100, 700, 1500]))) for i in range(150)
    ] * 2
    packed = (
        corpus_pipeline.pack_sequences(spark, documents(spark, duplicated_rows), "")
        .drop("token_ids")
        .toPandas()
    )
    assert not packed.duplicated(["row_no", "piece"]).any()
    full_pieces = packed[packed.length == 1024]
    distances = full_pieces.groupby(["doc_id", "piece"]).sequence_id.agg(
        lambda ids: ids.max() - ids.min()
    )
    assert (
        distances.nunique() > len(distances) / 2
        and distances.median() > packed.sequence_id.max() / 5
    )
    assert full_pieces.sequence_id.mean() == pytest.approx(
        packed.sequence_id.max() / 2, rel=0.05
    )
