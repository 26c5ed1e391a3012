import math
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fitloom.llm.mixing import mix_sources, poisson_quantile, compute_source_rates
from tests.llm.support import documents
from tests.support import assert_rows

SCHEMA = "doc_id bigint, text string, source string"


def reference_quantile(probability, mean):
    count, cdf = 0, math.exp(-mean)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


def reference_xxhash64(*values):
    """Compute Spark's ``xxhash64`` of strings and longs as an unsigned integer.

    The initial seed is 42, and each value's hash seeds the next.
    """
    state = 42
    for value in values:
        data = value.encode() if isinstance(value, str) else value.to_bytes(8, "little")
        state = xxhash.xxh64_intdigest(data, state)
    return state


def test_mixture_matches_reference_row_by_row(spark, nothing_is_small):
    rows = [
        (doc_id, "é" * (doc_id % 9), "big" if doc_id % 5 else None)
        for doc_id in range(300)
    ]
    rows += [
        rows[7],
        (None, "without an id", "big"),
        (300, "repeated in many bundles", "rare"),
    ]
    weights = {"big": 1, None: 2, "rare": 1}
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text)

    expected = []
    for doc_id, text, source in rows:
        doc_hash = reference_xxhash64(text if doc_id is None else doc_id)
        rate = weights[source] / 4 * 3 * sizes.total() / sizes[source]
        for copy_index in range(
            reference_quantile(reference_xxhash64("5/copies", doc_hash) / 2**64, rate)
        ):
            expected.append(
                (
                    reference_xxhash64("5/order", doc_hash, copy_index),
                    (doc_id, text, source),
                )
            )
    docs = documents(spark, rows, SCHEMA)
    mixed = mix_sources(
        docs, compute_source_rates(docs, weights, epochs=3), seed=5
    ).collect()
    assert [row[:3] for row in mixed] == [row for _, row in sorted(expected)]


def test_poisson_quantile_inverts_cdf(spark):
    cases = [
        (p, mean)
        for p in (1e-6, 0.3, 0.62, 0.999999)
        for mean in (0.0, 1e-3, 0.7, 12.5, 5000.0)
    ]
    quantiles_df = spark.createDataFrame(cases).withColumn(
        "count", poisson_quantile(F.col("_1"), F.col("_2"))
    )
    assert sorted(quantiles_df.collect()) == sorted(
        (*case, reference_quantile(*case)) for case in cases
    )


def test_mixture_matches_target_shares_and_shuffles_deterministically(spark):
    sources = (
        ["hot"] * 4000
        + ["plain"] * 1000
        + [None] * 980
        + ["tiny"] * 20
        + ["unwanted"] * 100
    )
    docs = documents(
        spark,
        [(i, "x" * (5 + i % 10), source) for i, source in enumerate(sources)],
        SCHEMA,
    )
    rates = compute_source_rates(
        docs, {"hot": 1, None: 3, "unwanted": 0}, default_weight=2, epochs=2
    )
    rows = mix_sources(docs, rates, with_draws=True).collect()

    shares = Counter()
    for row in rows:
        shares[row.source] += len(row.text) / (2 * 9.5 * len(sources))
    assert dict(shares) == pytest.approx(
        {"hot": 1 / 8, "plain": 2 / 8, None: 3 / 8, "tiny": 2 / 8}, rel=0.08
    )
    copies = Counter(row.doc_id for row in rows)
    assert sorted((row.doc_id, row.copy) for row in rows) == sorted(
        (i, n) for i in copies for n in range(copies[i])
    )
    plain_copies = [copies[i] for i in range(4000, 5000)]
    assert np.var(plain_copies) == pytest.approx(np.mean(plain_copies), rel=0.15)
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert abs(np.corrcoef(range(len(rows)), [row.doc_id for row in rows])[0, 1]) < 0.05
    assert [
        row.doc_id for row in mix_sources(docs.repartition(5), rates).collect()
    ] == [row.doc_id for row in rows]


def test_edge_case_rows_are_mixed_with_columns_unchanged(spark):
    rows = [
        (1, "x" * 100_000, "a"),
        (2, None, "a"),
        (2, None, "a"),
        (None, "y" * 100_000, "a"),
        (3, "", "hollow"),
    ]
    docs = documents(spark, rows, SCHEMA)
    rates = compute_source_rates(docs, epochs=20)
    assert_rows(rates, [("a", 200_000, 1.0, 20.0), ("hollow", 0, 0.0, 0.0)])
    row_counts = Counter(mix_sources(docs, rates).collect())
    assert set(row_counts) == set(docs.filter("source = 'a'").collect())
    assert all(count % 2 == 0 for row, count in row_counts.items() if row.doc_id == 2)


@pytest.mark.parametrize("weight", [-1, math.nan, math.inf])
def test_negative_or_non_finite_weights_are_rejected(spark, weight):
    with pytest.raises(ValueError, match="finite"):
        compute_source_rates(documents(spark, [], SCHEMA), {"a": weight})
