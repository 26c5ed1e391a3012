import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.llm.digest_index import DigestIndex
from fitloom.llm.exact_dedup import (
    History,
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from fitloom.llm.perfect_hash import PerfectHash
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows

LONG_TEXT = "x" * 3_000_000
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS[2:],
    "One",
    "one ",
    f"{LONG_TEXT}a",
    f"{LONG_TEXT}b",
    f"{LONG_TEXT}a",
]


def expected_duplicate_groups(texts):
    ids_by_text = {
        text
        or "": [i for i, other in enumerate(texts) if (other or "") == (text or "")]
        for text in texts
    }
    return [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in ids_by_text.values()
        for doc_id in ids
    ]


@pytest.mark.parametrize("n", [0, 1, 2, 50_000])
def test_hash_is_minimal_and_perfect(n):
    keys = np.random.default_rng(0).integers(0, 2**64, (n, 4), np.uint64)
    keys[:, :3] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n))
    assert 8 * sum(map(len, perfect_hash.levels)) <= 3.5 * n + 128


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 4), np.uint64))


def test_keeps_largest_id_per_duplicate_group(spark, nothing_is_small):
    docs = documents(
        spark, [*enumerate(TEXTS), (3, "one"), (3, "a lesser text"), (None, "one")]
    )
    digests = [hashlib.sha256((text or "").encode()).digest() for text in TEXTS]
    expected = [(*row, digests[row[0]]) for row in expected_duplicate_groups(TEXTS)]
    assert_rows(
        find_exact_duplicates(docs), [*expected, (None, None, 1, True, digests[3])]
    )


def test_colliding_digests_do_not_merge_texts(spark):
    texts = ["ab", "cd", "ab", "cd", "xyz"]
    result_df = find_exact_duplicates(
        documents(spark, enumerate(texts)),
        digest=lambda text: sha256(F.hex(F.length(text))),
    )
    assert_rows(result_df.drop("digest"), expected_duplicate_groups(texts))


def test_deduplicates_against_saved_history_and_within_new_batch(spark, out):
    history_df = documents(spark, [(1, "old"), (2, "old"), (3, "unasked")])
    History.of(history_df, out)
    batch_df = documents(
        spark, [(10, "old"), (11, "new"), (12, "new"), (12, "new"), (None, "old")]
    )
    deduped_df = drop_exact_duplicates(
        batch_df, History(history_df, DigestIndex.load(spark, out))
    )
    assert deduped_df.columns == batch_df.columns
    assert_rows(
        deduped_df,
        batch_df.filter("doc_id <=> 12 OR doc_id IS NULL").distinct().collect(),
    )


def test_hot_key_lookups_are_spread_across_tasks(spark, many_tasks):
    text = F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string"))
    digests_df = spark.range(4000).select(
        F.col("id").alias("doc_id"), sha256(text).alias("digest")
    )
    rows = (
        DigestIndex.build(digests_df)
        .look_up(digests_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert (
        all(row.winner == (row.doc_id if row.doc_id % 2 else 3998) for row in rows)
        and len(rows) == 4000
    )
    assert max(Counter(row.task for row in rows if row.winner == 3998).values()) < 1000
