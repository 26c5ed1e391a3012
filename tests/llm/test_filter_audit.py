import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.arrow import create_local_df
from fitloom.llm import filter_audit
from fitloom.llm.counting_bloom import CountingBloom, merge_block_counters
from fitloom.llm.filter_audit import (
    FilterAudit,
    matches,
    has_too_many_capitals,
    is_too_repetitive,
    is_too_short,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, get_executed_plan
from tests.support import assert_rows

SCHEMA = "doc_id bigint, text string, lang string"
MARKS = [(doc_id, doc_id % 2 == 0, doc_id % 3 == 0) for doc_id in range(0, 200, 5)]
MARKS += [(1, None, True), (1, True, False), (None, True, None)]


def make_corpus():
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "b", "cé", "DE", "f|", "😀"], k=rng.randint(1, 7)))
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["the same again"] * 80,
        *["x y " * 200_000 + end for end in "aab"],
    ]
    rng.shuffle(texts)
    rows = [
        (doc_id, text, rng.choice(["en", "de", "", None]))
        for doc_id, text in enumerate(texts)
    ]
    return rows + [
        (None, "the same again", "en"),
        (None, "alone", "xx"),
        *[(900, "twice", "en")] * 2,
        (900, "a", "en"),
    ]


def audit(spark, rows, **options):
    filters = {
        "A": is_too_short(3),
        "B": is_too_repetitive(60),
        "C": has_too_many_capitals(20),
        "D": matches("[|]"),
    }
    labels_df = create_local_df(
        spark, MARKS, "doc_id bigint, good boolean, toxic boolean"
    )
    docs = documents(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(["mask", "part", "block", "origin"], F.lit("x"))
    )
    return FilterAudit.of(docs, filters, "E", F.col("lang"), labels_df, **options)


def expected_filter_audit(rows):
    def get_failed_filters(doc_id, text):
        words = re.findall("[^ \t-\r]+", text)
        earlier = (
            other or ""
            for other_id, other, _ in rows
            if None not in (other_id, doc_id) and other_id < doc_id
        )
        too_many_capitals = 100 * len(re.findall("[A-Z]", text)) > 20 * len(text)
        checks = (
            len(words) < 3,
            100 * len(set(words)) < 60 * len(words),
            too_many_capitals,
            "|" in text,
            text in earlier,
        )
        return {name for name, failed in zip("ABCDE", checks) if failed}

    good_ids, toxic_ids = ({row[0] for row in MARKS if row[i]} - {None} for i in (1, 2))
    evaluated = [
        (lang or "", doc_id, get_failed_filters(doc_id, text or ""))
        for doc_id, text, lang in rows
    ]
    steps, shapley = [], Counter()
    for group in {row[0] for row in evaluated}:
        group_docs = [row[1:] for row in evaluated if row[0] == group]
        for order in permutations("ABCDE"):
            remaining = group_docs
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failures in remaining if name in failures]
                remaining = [doc for doc in remaining if name not in doc[1]]
                redundant = sum(name in failures for _, failures in group_docs) - len(
                    removed
                )
                unique = sum(failures == {name} for _, failures in group_docs)
                label_counts = (
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (good_ids, toxic_ids)
                )
                steps.append(
                    (
                        group,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        *label_counts,
                        name,
                    )
                )
                shapley[group, name] += len(removed)
    return [(*step[:-1], shapley[step[0], step[-1]], step[-1]) for step in steps]


def test_funnels_match_sequential_filtering_in_every_order(spark):
    assert_rows(
        audit(spark, make_corpus()).funnels(), expected_filter_audit(make_corpus())
    )


def test_funnels_are_unchanged_when_sketch_is_too_large_to_broadcast(
    spark, nothing_is_small
):
    assert_rows(
        audit(spark, make_corpus()).funnels(), expected_filter_audit(make_corpus())
    )


def test_fingerprint_collisions_do_not_create_false_duplicates(spark):
    assert_rows(
        audit(spark, make_corpus(), fingerprint=F.length).funnels(),
        expected_filter_audit(make_corpus()),
    )


def test_explicit_filter_order_without_groups_or_labels(spark):
    docs = documents(spark, [(1, "a b"), (2, "a b"), (3, "a"), (4, "a"), (5, "c d")])
    funnel_df = FilterAudit.of(docs, {"short": is_too_short(2)}, "copy").funnels(
        [("copy", "short")], ">"
    )
    assert_rows(
        funnel_df,
        [
            ("", "copy>short", 1, 3, 2, 0, 1, 3, "copy"),
            ("", "copy>short", 2, 2, 1, 1, 1, 3, "short"),
        ],
    )


def test_verdicts_list_failed_filters_per_document(spark):
    docs = documents(
        spark, [(1, "a b"), (2, "a b"), (3, None), (4, ""), (4, ""), (None, "a b")]
    )
    result = FilterAudit.of(docs, {"short": is_too_short(2)}, "copy")
    removed = [
        (2, "", ["copy"], "copy"),
        (3, "", ["short"], "short"),
        *[(4, "", ["copy", "short"], "copy")] * 2,
    ]
    assert_rows(
        result.verdicts(["copy", "short"]),
        [(1, "", [], None), (None, "", [], None), *removed],
    )
    assert_rows(
        result.verdicts(["short"]).dropna().select("doc_id"), [(3,), (4,), (4,)]
    )


def test_empty_input_returns_no_rows_and_duplicate_filter_names_are_rejected(spark):
    assert audit(spark, []).funnels().collect() == []
    with pytest.raises(ValueError):
        FilterAudit.of(documents(spark, []), {"A": is_too_short(1)}, "A")


def test_merged_sketch_counters_saturate_at_two():
    rng = np.random.default_rng(0)
    blocks = np.append(rng.integers(0, 50, 2000), [7] * 1000)
    offsets = np.append(rng.integers(0, 64, 2000), [63] * 1000)
    bitmasks = np.int64(1) << offsets
    partials = [
        merge_block_counters(blocks[i::3], bitmasks[i::3], np.zeros(1000, np.int64))
        for i in range(3)
    ]
    merged_blocks, seen_once, seen_twice = merge_block_counters(
        *map(np.concatenate, zip(*partials))
    )
    exact_counts = np.bincount(blocks * 64 + offsets, minlength=50 * 64).reshape(50, 64)
    actual = (seen_once[:, None] >> np.arange(64) & 1) + (
        seen_twice[:, None] >> np.arange(64) & 1
    )
    assert (
        merged_blocks.tolist() == list(range(50))
        and (actual == exact_counts.clip(max=2)).all()
    )


def test_sketch_has_few_false_positives_and_no_false_negatives(spark):
    ids = F.col("id")
    fingerprint = F.xxhash64(
        F.when(ids % 3 == 0, -1).when(ids >= 29_700, ids - 29_700).otherwise(ids)
    )
    df = spark.range(30_000, numPartitions=7).select(fingerprint.alias("fingerprint"))
    groups = (
        CountingBloom.of(df)
        .mark(df)
        .groupBy("fingerprint", "may_repeat")
        .count()
        .collect()
    )
    assert all(group.may_repeat for group in groups if group["count"] > 1)
    assert np.mean([group.may_repeat for group in groups if group["count"] == 1]) < 0.01


def test_known_unique_texts_are_dropped_without_a_shuffle(spark):
    texts_df = spark.range(100, numPartitions=4).select(
        F.col("id").alias("fingerprint")
    )
    unique_df = create_local_df(
        spark,
        [(i // 25, i) for i in range(2, 75)] + [(0, 99)],
        "origin int, fingerprint bigint",
    )
    remaining_df = filter_audit._drop_known_unique(texts_df, unique_df)
    assert "Exchange" not in get_executed_plan(remaining_df)
    assert [row.fingerprint for row in remaining_df.collect()] == [
        0,
        1,
        *range(75, 100),
    ]
