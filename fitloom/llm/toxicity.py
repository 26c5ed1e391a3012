"""A toxicity classifier trained with weak supervision.

Lexicons and regex patterns act as labeling functions (voters) on every document. A generative label model estimates
their accuracies and correlations from their agreement, and a logistic regression on words and voter matches is then
fitted to its posterior labels. Manual labels are optional: they add mined lexicons and anchor the label model.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm import abuse_lists
from fitloom.llm.corpus import (
    binary_labels,
    collect_sample,
    select_texts_with_id,
    sample_documents,
)
from fitloom.llm.label_model import LabelModel
from fitloom.llm.text_arrays import Texts, map_texts, make_text_udf, iter_text_slices
from fitloom.llm.voters import (
    N_FOLDS,
    VoterOutputs,
    Lexicons,
    Voters,
    Words,
    assign_fold,
    mine_lexicons,
)
from fitloom.models.logistic import PRECONDITIONER_DAMPING
from fitloom.models.networks import sigmoid
from fitloom.models.quasi_newton import Evaluation, minimize_together
from fitloom.sources.state import read_state, write_state
from fitloom.storage import store

TOXICITY_THRESHOLD = 0.3
# Default size limits for the samples and for the lexicon that is shipped to every task.
MAX_DOCUMENTS = 10_000
MAX_BYTES = 24 * 2**20
MAX_TERMS = 1_000_000
DEFAULT_LEXICONS = {name: terms.split() for name, terms in abuse_lists.LEXICONS.items()}
N_HASH_FEATURES = 2**16
# Match density is capped at this fraction of a text's words.
SATURATION_DENSITY = 0.02
# Voters are highly correlated, so a corpus typically has a few hundred distinct vote patterns. Above this limit,
# fitting fails instead of collecting them all to the driver.
MAX_VOTE_PATTERNS = 2**18
PENALTY, TOLERANCE, MAX_STEPS = 0.3, 1e-3, 2000


@dataclass(frozen=True)
class ToxicityClassifier:
    """A weakly supervised toxicity classifier. Scoring takes a single scan with no shuffle."""

    voters: Voters
    label_model: LabelModel
    accuracies: Mapping[str, float]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        lexicons: Lexicons = DEFAULT_LEXICONS,
        patterns: Mapping[str, str] = abuse_lists.PATTERNS,
        max_documents: int = MAX_DOCUMENTS,
        max_bytes: int = MAX_BYTES,
        max_terms: int = MAX_TERMS,
        seed: int = 0,
    ) -> "ToxicityClassifier":
        """Fit the label model on the votes of all documents, and the lexicons and regression on bounded samples.

        Terms are mined from at most ``max_documents`` labeled documents; finding more than ``max_terms`` raises an
        error. The regression is trained on a separate sample of up to ``max_documents`` documents, labeled or not,
        which is limited to ``max_bytes`` of text and excludes very long documents. Null and conflicting labels are
        treated as unknown, duplicate documents count once, and either DataFrame may be empty.
        """
        texts = select_texts_with_id(docs)
        known_labels = binary_labels(labels, label)
        mining_sample = store(
            sample_documents(texts, known_labels, max_documents, seed).withColumn(
                "fold", assign_fold(F.col("text"))
            )
        )
        fold_voters = [
            Voters.of({**lexicons, **mined}, patterns)
            for mined in mine_lexicons(mining_sample, max_terms)
        ]
        texts_with_folds = texts.join(
            F.broadcast(mining_sample.select("doc_id", "fold")), "doc_id", "left"
        ).fillna(N_FOLDS, "fold")
        votes_df = store(
            _vote_patterns(texts_with_folds, fold_voters).join(
                known_labels, "doc_id", "left"
            )
        )

        counts_df = (
            votes_df.groupBy("pattern", "label").count().orderBy("pattern", "label")
        )
        pattern_counts = counts_df.limit(MAX_VOTE_PATTERNS + 1).toArrow()
        if len(pattern_counts) > MAX_VOTE_PATTERNS:
            raise ValueError(
                f"The voters give more than {MAX_VOTE_PATTERNS} patterns; merge some lexicons."
            )
        names = fold_voters[-1].names
        counts = pattern_counts["count"].to_numpy()
        label_model = LabelModel.fit(
            _unpack_votes(pattern_counts, len(names)),
            counts,
            _extract_labels(pattern_counts),
        )
        accuracies = dict(
            zip(
                names,
                label_model.accuracies(
                    _unpack_votes(pattern_counts, len(names)), counts
                ).tolist(),
            )
        )

        sample = collect_sample(
            sample_documents(texts, votes_df, max_documents, seed + 1), max_bytes
        )
        posterior = label_model.posterior(_unpack_votes(sample, len(names)))
        targets = np.where(
            np.isnan(_extract_labels(sample)), posterior, _extract_labels(sample)
        )
        return cls(
            fold_voters[-1],
            label_model,
            accuracies,
            _fit_logistic_regression(sample, fold_voters, targets),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityClassifier":
        """Load a classifier written by :meth:`save`."""
        state = read_state(spark, path)
        voters = Voters.of(state["lexicons"], state["patterns"])
        label_model = LabelModel(
            state["prevalence"], np.array(state["parents"]), np.array(state["rates"])
        )
        return cls(voters, label_model, state["accuracies"], np.array(state["weights"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the voters, including mined lexicons, and both models as JSON in a new directory."""
        lexicons, patterns = self.voters.definitions()
        state = {
            "lexicons": lexicons,
            "patterns": patterns,
            "accuracies": self.accuracies,
            "prevalence": self.label_model.prevalence,
            "parents": self.label_model.parents.tolist(),
            "rates": self.label_model.rates.tolist(),
            "weights": self.weights.tolist(),
        }
        write_state(spark, state, path)

    def probability(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null or empty text gets the baseline probability."""

        def score_texts(texts: pa.Array) -> pa.Array:
            words = Words.of(texts)
            return pa.array(
                sigmoid(
                    _FeatureMatrix(words, self.voters.poll(words)).times(self.weights)
                )
            )

        return make_text_udf(score_texts, "double")(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for every row, including duplicates and rows without an ID.

        Texts are never truncated. Other columns are ignored, and empty input produces empty output.
        """
        return docs.select("doc_id", self.probability(F.col("text")).alias("score"))


class _FeatureMatrix:
    """A design matrix with an intercept, three features per voter, and an L2-normalized hashed set of words."""

    def __init__(self, words: Words, outputs: VoterOutputs):
        n_texts = len(words.texts)
        scaled_densities = 100 * np.minimum(outputs.densities, SATURATION_DENSITY)
        self._dense = np.column_stack(
            [
                np.ones(n_texts),
                outputs.votes,
                scaled_densities,
                np.log1p(outputs.varieties),
            ]
        )
        vocabulary = Texts.of(words.distinct)
        buckets = (vocabulary.hashes(vocabulary.lines()) % N_HASH_FEATURES).astype(
            np.intp
        )
        self._rows = words.owners[words.is_first]
        self._columns = buckets[words.codes[words.is_first]]
        self._scales = np.maximum(np.bincount(self._rows, minlength=n_texts), 1) ** -0.5

    @staticmethod
    def width(voters: Voters) -> int:
        return 1 + len(VoterOutputs._fields) * len(voters.names) + N_HASH_FEATURES

    def times(self, weights: np.ndarray) -> np.ndarray:
        sparse_product = np.bincount(
            self._rows, weights[-N_HASH_FEATURES:][self._columns], len(self._dense)
        )
        return self._dense @ weights[:-N_HASH_FEATURES] + sparse_product * self._scales

    def transposed_times(self, values: np.ndarray, power: int = 1) -> np.ndarray:
        sparse_product = np.bincount(
            self._columns, (values * self._scales**power)[self._rows], N_HASH_FEATURES
        )
        return np.append(values @ self._dense**power, sparse_product)


def _out_of_fold_votes(
    words: Words, fold_voters: Sequence[Voters], folds: np.ndarray
) -> VoterOutputs:
    """Compute the voter outputs for each text using lexicons mined with its fold held out."""
    outputs = fold_voters[N_FOLDS].poll(words)
    for fold in np.setdiff1d(folds, N_FOLDS):
        rows = np.flatnonzero(folds == fold)
        for output, fold_output in zip(
            outputs, fold_voters[fold].poll(Words.of(words.texts.take(rows)))
        ):
            output[rows] = fold_output
    return outputs


def _vote_patterns(
    texts_with_folds: DataFrame, fold_voters: Sequence[Voters]
) -> DataFrame:
    def compute_vote_bitmasks(batch: pa.RecordBatch) -> list:
        votes = _out_of_fold_votes(
            Words.of(batch["text"]), fold_voters, batch["fold"].to_numpy()
        ).votes
        return [
            batch["doc_id"],
            batch["fold"],
            votes @ (1 << np.arange(votes.shape[1])),
        ]

    return map_texts(
        texts_with_folds,
        compute_vote_bitmasks,
        "doc_id bigint, fold int, pattern bigint",
    )


def _unpack_votes(rows: pa.Table, n_voters: int) -> np.ndarray:
    return (rows["pattern"].to_numpy()[:, None] >> np.arange(n_voters) & 1).astype(bool)


def _extract_labels(rows: pa.Table) -> np.ndarray:
    return rows["label"].cast(pa.float64()).fill_null(np.nan).to_numpy()


def _fit_logistic_regression(
    sample: pa.Table, fold_voters: Sequence[Voters], targets: np.ndarray
) -> np.ndarray:
    """Minimize the expected log loss under the soft ``targets``, with L2 regularization."""
    texts = sample["text"].combine_chunks()
    folds = sample["fold"].to_numpy()
    batches = []
    for rows in iter_text_slices(texts):
        words = Words.of(texts[rows])
        batches.append(
            (
                _FeatureMatrix(
                    words, _out_of_fold_votes(words, fold_voters, folds[rows])
                ),
                targets[rows],
            )
        )
    initial_weights = np.zeros(_FeatureMatrix.width(fold_voters[-1]))
    sum_squares = sum(
        (
            features.transposed_times(np.ones(len(batch_targets)), 2)
            for features, batch_targets in batches
        ),
        initial_weights,
    )
    preconditioner = PRECONDITIONER_DAMPING * sum_squares + PENALTY

    def evaluate(points: list[np.ndarray]) -> list[Evaluation]:
        (weights,) = points
        loss = PENALTY / 2 * weights @ weights
        gradient = PENALTY * weights
        for features, batch_targets in batches:
            logits = features.times(weights)
            loss += np.sum(np.logaddexp(0, logits) - batch_targets * logits)
            gradient += features.transposed_times(sigmoid(logits) - batch_targets)
        return [Evaluation(loss, gradient, preconditioner)]

    return minimize_together(evaluate, [initial_weights], TOLERANCE, MAX_STEPS)[0]
