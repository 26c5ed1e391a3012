"""Measure how document filters overlap and what each one removes under every filter order.

The corpus is aggregated to one count per bit mask of failed filters. These counts are additive across rows, and the
funnel for any order can be derived from them without rescanning the texts.

The duplicate filter is the only one that depends on other documents. A counting Bloom filter first rules out texts
that are definitely unique, so only duplicate candidates are shuffled and compared in full.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitloom.functions.arrays import constant_array
from fitloom.functions.numbers import truncating_div
from fitloom.llm.corpus import select_id_and_text, text_or_empty
from fitloom.llm.counting_bloom import CountingBloom
from fitloom.llm.text_statistics import WORD_PATTERN
from fitloom.operators.joins import lookup_join
from fitloom.sources.file_tree import open_file_system
from fitloom.sources.hadoop import HadoopFolder
from fitloom.storage import new_scratch_path, store

# Seven filters already have 5,040 permutations.
MAX_FILTERS = 7
_STEP_SCHEMA = "filter_order string, step int, filter string, own int, earlier int"

FingerprintFunction = Callable[[Column], Column]


def is_too_short(min_words: int) -> Column:
    """Return whether ``text`` has fewer than ``min_words`` words."""
    return F.array_size(_extract_words()) < min_words


def is_too_repetitive(min_distinct_percent: int) -> Column:
    """Return whether the percentage of distinct words in ``text`` (case-sensitive) is below the minimum."""
    n_distinct, n_words = (
        F.array_size(words).cast("long")
        for words in (F.array_distinct(_extract_words()), _extract_words())
    )
    return 100 * n_distinct < min_distinct_percent * n_words


def has_too_many_capitals(max_percent: int) -> Column:
    """Return whether the letters A-Z make up more than ``max_percent`` of the code points in ``text``."""
    n_capitals = F.regexp_count(text_or_empty(), F.lit("[A-Z]")).cast("long")
    return 100 * n_capitals > max_percent * F.length(text_or_empty()).cast("long")


def matches(pattern: str) -> Column:
    """Return whether a regular expression matches anywhere in ``text``."""
    return text_or_empty().rlike(pattern)


@dataclass(frozen=True)
class FilterAudit:
    """Document counts for each combination of failed filters.

    ``counts`` has one row per ``part`` and ``mask``, with the number of ``documents`` and, in ``marked``, the number
    that carry each label in ``marks``. Bit ``i`` of a mask is set for documents that fail ``filters[i]``. ``masks``
    holds the mask of every ``doc_id``.
    """

    counts: DataFrame
    filters: Sequence[str]
    marks: Sequence[str]
    masks: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        fail_conditions: Mapping[str, Column],
        duplicate_filter_name: str,
        part: Column | None = None,
        marks: DataFrame | None = None,
        fingerprint: FingerprintFunction = F.xxhash64,
    ) -> "FilterAudit":
        """Evaluate the named ``fail_conditions`` and a duplicate filter named ``duplicate_filter_name`` on every row.

        A row fails the duplicate filter if a smaller ``doc_id`` has the same text, even if that document is in another
        part or is itself removed. ``marks`` has a ``doc_id`` and boolean label columns, such as ``good``, for which
        removals are counted. A document has a label if it is true in any row with that id.

        Texts are never truncated. A null text or part is treated as empty, and a null condition as passed. Repeated
        rows are all counted but are not flagged as duplicates of each other; rows with a null id are excluded from
        duplicate detection. Other columns are used only by the conditions, and empty input produces no counts.
        """
        filters = [*fail_conditions, duplicate_filter_name]
        if len(filters) > MAX_FILTERS or duplicate_filter_name in fail_conditions:
            raise ValueError(
                f"An audit takes at most {MAX_FILTERS} filters, each with a name of its own."
            )
        flags = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.coalesce(F.lit(part).cast("string"), F.lit("")).alias("part"),
            sum(
                (
                    _flag_bit(failed, i)
                    for i, failed in enumerate(fail_conditions.values())
                ),
                F.lit(0),
            ).alias("mask"),
            fingerprint(text_or_empty()).cast("long").alias("fingerprint"),
            F.spark_partition_id().alias("origin"),
        )
        rows = _with_duplicate_flags(store(flags), docs, fingerprint)
        mask = (
            F.col("mask") + _flag_bit(F.col("is_copy"), len(fail_conditions))
        ).alias("mask")
        masks = rows.select("doc_id", "part", mask)
        label_names = [] if marks is None else marks.drop("doc_id").columns
        if label_names:
            doc_labels = marks.groupBy("doc_id").agg(
                F.array(*map(F.bool_or, label_names)).alias("marks")
            )
            rows = lookup_join(rows, doc_labels, "doc_id", "left")
        label_counts = F.array(
            *(F.count_if(F.col("marks")[i]) for i in range(len(label_names)))
        )
        counts = rows.groupBy("part", mask).agg(
            F.count("*").alias("documents"), label_counts.alias("marked")
        )
        return cls(
            counts.withColumn("marked", F.col("marked").cast("array<bigint>")),
            filters,
            label_names,
            masks,
        )

    def verdicts(self, order: Sequence[str] | None = None) -> DataFrame:
        """Return the row-level results for one filter order: ``doc_id``, ``part``, ``failed`` and ``removed_by``.

        ``order`` may omit filters, and defaults to all of them in their original order. ``failed`` lists the failed
        filters, and ``removed_by`` is the first of them, or null for a kept row.
        """
        bits = {name: 1 << i for i, name in enumerate(self.filters)}
        failed_names = (
            F.when(F.col("mask").bitwiseAND(bits[name]) != 0, name)
            for name in order or self.filters
        )
        failures = self.masks.select(
            "doc_id", "part", F.array_compact(F.array(*failed_names)).alias("failed")
        )
        return failures.withColumn("removed_by", F.get("failed", 0))

    def funnels(
        self, orders: Iterable[Sequence[str]] | None = None, separator: str = ""
    ) -> DataFrame:
        """Return one row per ``part``, ``filter_order`` and 1-based ``step``, for the given orders (default: all).

        Each row counts the documents ``kept`` after the step and ``removed`` by it. ``redundant`` counts those that
        fail its ``filter`` but were removed earlier, ``unique_fails`` those that fail only this filter, and
        ``<mark>_lost`` the removed ones with that label. ``shapley`` is the filter's removals summed over all possible
        orders; divide it by the number of orders to get the Shapley value.
        """
        bits = {name: 1 << i for i, name in enumerate(self.filters)}
        schema = StructType.fromDDL(_STEP_SCHEMA)
        steps = [
            dict(
                zip(
                    schema.names,
                    (
                        separator.join(order),
                        i + 1,
                        name,
                        bits[name],
                        sum(map(bits.get, order[:i])),
                    ),
                )
            )
            for order in (permutations(self.filters) if orders is None else orders)
            for i, name in enumerate(order)
        ]
        mask = F.col("mask")
        documents = F.col("documents")
        fails, failed_earlier = (
            mask.bitwiseAND(F.col(name)) != 0 for name in ("own", "earlier")
        )
        is_removed = fails & ~failed_earlier
        # Each filter that a document fails is the first to remove it in an equal share of the orders.
        orders_per_filter = truncating_div(
            F.lit(math.factorial(len(bits))), F.bit_count(mask)
        )

        def sum_if(condition: Column, value: Column = documents) -> Column:
            return F.sum(F.when(condition, value).otherwise(0))

        step_counts = self.counts.select("*", F.inline(constant_array(steps, schema)))
        return step_counts.groupBy("part", "filter_order", "step").agg(
            sum_if(~fails & ~failed_earlier).alias("kept"),
            sum_if(is_removed).alias("removed"),
            sum_if(fails & failed_earlier).alias("redundant"),
            sum_if(mask == F.col("own")).alias("unique_fails"),
            *(
                sum_if(is_removed, F.col("marked")[i]).alias(f"{name}_lost")
                for i, name in enumerate(self.marks)
            ),
            sum_if(fails, documents * orders_per_filter).alias("shapley"),
            F.max("filter").alias("filter"),
        )


def _extract_words() -> Column:
    return F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)


def _flag_bit(condition: Column, bit_index: int) -> Column:
    return condition.eqNullSafe(True).cast("int") * (1 << bit_index)


def _with_duplicate_flags(
    flags: DataFrame, docs: DataFrame, fingerprint: FingerprintFunction
) -> DataFrame:
    """Add ``is_copy``, which is true for duplicate candidates whose full text also occurs under a smaller id."""
    sketch = CountingBloom.of(flags)
    screened = sketch.mark(flags)
    texts = select_id_and_text(docs).withColumn(
        "fingerprint", fingerprint(F.col("text")).cast("long")
    )
    if sketch.is_small:
        candidates = sketch.mark(texts).filter("may_repeat")
    else:
        candidates = _drop_known_unique(texts, screened.filter(~F.col("may_repeat")))
    first_ids = candidates.groupBy("fingerprint", "text").agg(
        F.min("doc_id").alias("doc_id")
    )
    originals = first_ids.select("doc_id", "fingerprint", F.lit(True).alias("is_first"))
    is_copy = (
        F.col("may_repeat") & F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    )
    return lookup_join(
        screened, originals, ["doc_id", "fingerprint"], "left"
    ).withColumn("is_copy", is_copy)


def _drop_known_unique(texts: DataFrame, known_unique: DataFrame) -> DataFrame:
    """Drop known-unique texts within each partition, without shuffling the texts.

    Used when the sketch is too large to broadcast, since joining with it would shuffle every text. The unique
    fingerprints are written out by source partition id, and each task of the second scan reads only its own file. A
    text that lands in a different partition on the second scan simply remains a duplicate candidate.
    """
    uri = HadoopFolder(
        texts.sparkSession, new_scratch_path(texts.sparkSession, "cleared")
    ).uri
    known_unique.select("origin", "fingerprint").repartition(
        "origin"
    ).write.partitionBy("origin").parquet(uri)

    @F.arrow_udf("boolean")
    def is_known_unique(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, base_path = open_file_system(uri)
        path = f"{base_path}/origin={TaskContext.get().partitionId()}"
        unique_fingerprints = pa.array([], pa.int64())
        if filesystem.get_file_info(path).type != fs.FileType.NotFound:
            unique_fingerprints = pq.read_table(path, filesystem=filesystem)[
                "fingerprint"
            ]
        for fingerprints in batches:
            yield pc.is_in(fingerprints, unique_fingerprints)

    return texts.filter(~is_known_unique("fingerprint"))
