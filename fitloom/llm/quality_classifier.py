"""Score document quality as the expected fraction of good text, using a conditional random field (CRF) over lines."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.corpus import binary_labels, collect_sample, sample_documents
from fitloom.llm.line_crf import LineCrf
from fitloom.llm.line_features import N_FEATURES, extract_line_features
from fitloom.llm.text_arrays import (
    sizes_to_bounds,
    to_list_array,
    group_sums,
    make_text_udf,
    iter_text_slices,
)
from fitloom.sources.state import read_state, write_state

QUALITY_THRESHOLD = 0.3
# Default size limits for the training sample.
MAX_DOCUMENTS = 8_000
MAX_BYTES = 32 * 2**20
MAX_LINES = 500_000
# Lines inherit their document's label, so documents are chained together to let the model see label transitions.
DOCUMENTS_PER_CHAIN = 2


@dataclass(frozen=True)
class QualityClassifier:
    """A line-level CRF classifier with a few dozen parameters. Scoring takes one scan and no shuffle."""

    crf: LineCrf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_documents: int = MAX_DOCUMENTS,
        max_bytes: int = MAX_BYTES,
        max_lines: int = MAX_LINES,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Fit on a random sample of the labelled documents, capped by the ``max_*`` limits. A label of 1 means good.

        Null and conflicting labels are ignored, and documents are deduplicated. Very long texts are excluded from the
        sample rather than truncated. Without usable labels, every line gets a probability of 0.5.
        """
        sample_df = sample_documents(
            docs, binary_labels(labels, label), max_documents, seed
        )
        sample = collect_sample(sample_df, max_bytes, max_lines)
        texts = sample["text"].combine_chunks()
        batches = [
            extract_line_features(texts[row_slice])
            for row_slice in iter_text_slices(texts)
        ]
        features = np.vstack(
            [np.zeros((0, N_FEATURES)), *(batch.features for batch in batches)]
        )
        line_counts = np.concatenate(
            [np.zeros(0, int), *(np.diff(batch.bounds) for batch in batches)]
        )
        chain_bounds = np.append(
            sizes_to_bounds(line_counts)[:-1:DOCUMENTS_PER_CHAIN], len(features)
        )
        return cls(
            LineCrf.fit(
                features,
                np.repeat(sample["label"].to_numpy() == 1, line_counts),
                chain_bounds,
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Load a model written by :meth:`save`."""
        state = read_state(spark, path)
        return cls(LineCrf(np.array(state["weights"]), state["coupling"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as JSON to a new directory."""
        write_state(
            spark,
            {"weights": self.crf.weights.tolist(), "coupling": self.crf.coupling},
            path,
        )

    def assess(self, text: Column) -> Column:
        """Return a struct of ``line_scores`` (marginals of non-blank lines) and ``score`` (their length-weighted mean).

        A null, empty or blank text has no lines to score and gets 0.
        """

        def score_texts(texts: pa.Array) -> pa.Array:
            features, lengths, bounds = extract_line_features(texts)
            marginals = self.crf.marginals(features, bounds)
            scores = np.minimum(
                group_sums(marginals * lengths, bounds)
                / np.maximum(group_sums(lengths, bounds), 1),
                1.0,
            )
            return pa.StructArray.from_arrays(
                [scores, to_list_array(marginals, bounds)], ["score", "line_scores"]
            )

        return make_text_udf(score_texts, "score double, line_scores array<double>")(
            text
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``line_scores`` for every row, including duplicates and null ids.

        Texts are never truncated. Empty input gives an empty result.
        """
        return docs.select(
            "doc_id", self.assess(F.col("text")).alias("assessed")
        ).select("doc_id", "assessed.*")

    def keep_good(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving all columns unchanged."""
        return docs.filter(self.assess(F.col("text"))["score"] >= threshold)
