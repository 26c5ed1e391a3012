"""Score texts with a class-factored log-bilinear language model trained on every token of a corpus.

Given the two preceding classes, the network predicts a token's class (Goodman, 2001) and then its hashed slot within
that class. Corpus counts determine the probabilities of words that share a slot. The vocabulary is therefore
unbounded, while the network stays small enough to broadcast to every task.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm import log_bilinear, within_class
from fitloom.llm.buckets import gather_from_buckets, map_groups
from fitloom.llm.corpus import select_id_and_text
from fitloom.llm.text_arrays import (
    to_binary_array,
    sizes_to_bounds,
    to_list_array,
    map_texts,
    group_sums,
)
from fitloom.llm.word_counts import (
    COUNTING_SLICE_BYTES,
    SMOOTHING,
    WordClasses,
    WordCounts,
    tokenize,
)
from fitloom.operators.joins import lookup_join
from fitloom.sources.state import read_state, write_state
from fitloom.storage import store

# Shards are trained in parallel and their parameters are averaged. The warm-up rounds, which end at these shard
# indices, are small because averaging only works for models initialised from the same trained model.
EARLY_ROUND_ENDS = (1, 13)
# Slots have far more parameters to average than classes, so each slot training task processes this many shards.
SHARDS_PER_SLOT_TASK = 8
PARTIAL_SCORE_SCHEMA = """doc_id bigint, n_tokens bigint, n_listed bigint, log_counts double, log_classes double,
    unlisted array<string>"""


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters. A task holds at most a few shards of ``shard_tokens`` tokens."""

    word_classes: int = 700
    ending_classes: int = 300
    slots_per_class: int = 64
    width: int = 16
    rate: float = 0.03
    epochs: int = 1
    shard_tokens: int = 500_000
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: corpus token counts, token classes, the class network and the slot output vectors."""

    counts: WordCounts
    classes: WordClasses
    network: log_bilinear.LogBilinear
    slot_outputs: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageModel":
        """Train on every row, including duplicates. The result does not depend on the partitioning."""
        counts = WordCounts.of(docs)
        classes = WordClasses.of(
            counts, config.word_classes, config.ending_classes, config.slots_per_class
        )
        n_shards = math.ceil(counts.n_tokens / config.shard_tokens)
        sharded = _shard_documents(docs, classes, n_shards)
        network = _train_network(sharded, classes, n_shards, config)
        return cls(
            counts, classes, network, _train_slots(sharded, network, classes, config)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by :meth:`save`. The counts remain a DataFrame and are not collected."""
        state = read_state(spark, f"{path}/network")
        return cls(
            WordCounts(
                spark.read.parquet(f"{path}/counts"),
                state["n_tokens"],
                state["n_distinct"],
            ),
            WordClasses(
                state["words"],
                state["endings"],
                np.array(state["masses"]),
                np.array(state["slot_masses"]),
            ),
            log_bilinear.LogBilinear(
                *(np.array(values, np.float32) for values in state["parameters"])
            ),
            np.array(state["slot_outputs"], np.float32),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write two new directories under ``path``: ``counts`` as Parquet and ``network`` as JSON."""
        self.counts.table.write.parquet(f"{path}/counts")
        state = {
            "n_tokens": self.counts.n_tokens,
            "n_distinct": self.counts.n_distinct,
            "words": self.classes.words,
            "endings": self.classes.endings,
            "masses": self.classes.masses.tolist(),
            "slot_masses": self.classes.slot_masses.tolist(),
            "parameters": [values.tolist() for values in self.network],
            "slot_outputs": self.slot_outputs.tolist(),
        }
        write_state(spark, state, f"{path}/network")

    def score(self, docs: DataFrame, max_broadcast_tokens: int = 2**18) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the text, and ``base_score`` is the same under the smoothed unigram
        counts alone. A null or empty text is scored as just the end token. Every row is scored in full, including long
        texts, duplicates and rows with a null id. Other columns are ignored, and empty input gives empty output.

        The counts of at most ``max_broadcast_tokens`` tokens are broadcast. The rest are looked up with a join, so the
        result does not depend on this limit.
        """
        partial_scores = store(
            self._score_listed(docs, max_broadcast_tokens).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        tokens = partial_scores.select("row", F.explode("unlisted").alias("token"))
        # The partial scores treat every token missing from the broadcast counts as out of vocabulary.
        correction = F.sum(F.log10(F.col("n") / SMOOTHING + 1))
        matches_by_row = lookup_join(
            tokens, self.counts.table, "token", small=False, spread_by="row"
        ).groupBy("row")
        corrections = matches_by_row.agg(
            F.count("*").alias("n_found"), correction.alias("correction")
        )
        log_counts = F.col("log_counts") + F.zeroifnull("correction")
        log_total = math.log10(
            self.counts.n_tokens + SMOOTHING * (self.counts.n_distinct + 1)
        )
        return partial_scores.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_listed") + F.zeroifnull("n_found")).alias("n_known"),
            F.lit(self.counts.n_tokens).cast("long").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_classes")).alias("score"),
        )

    def _score_listed(self, docs: DataFrame, max_broadcast_tokens: int) -> DataFrame:
        classes, network = self.classes, self.network
        tables = network.log_probability_tables(classes.masses / classes.masses.sum())
        sc = docs.sparkSession.sparkContext
        broadcast_state = sc.broadcast(
            (self.counts.commonest(max_broadcast_tokens), tables, self.slot_outputs)
        )

        def score_batch(batch: pa.RecordBatch) -> list:
            top_tokens, tables, slot_outputs = broadcast_state.value
            tokens, codes, bounds = tokenize(batch["text"])
            counts = (
                top_tokens["n"]
                .take(pc.index_in(tokens, top_tokens["token"]))
                .fill_null(0)
                .to_numpy()
            )
            symbols = classes.symbols(tokens)[codes]
            is_top_token = (counts > 0)[codes]
            log_classes = log_bilinear.log_probabilities(
                tables, classes.of_symbols(symbols)
            )
            log_classes += within_class.within_class_log_probs(
                network, slot_outputs, classes, symbols
            )
            return [
                batch["doc_id"],
                np.diff(bounds),
                group_sums(is_top_token, bounds),
                group_sums(np.log10(counts + SMOOTHING)[codes], bounds),
                group_sums(log_classes, bounds) / math.log(10),
                to_list_array(
                    tokens.take(codes[~is_top_token]),
                    sizes_to_bounds(~is_top_token)[bounds],
                ),
            ]

        return map_texts(
            select_id_and_text(docs),
            score_batch,
            PARTIAL_SCORE_SCHEMA,
            COUNTING_SLICE_BYTES,
        )


def _shard_documents(docs: DataFrame, classes: WordClasses, n_shards: int) -> DataFrame:
    """Encode each text at two bytes per token, assign it to exactly one shard, and materialise the result."""

    def encode(batch: pa.RecordBatch) -> list:
        tokens, codes, bounds = tokenize(batch["text"])
        return [
            batch["doc_id"],
            to_binary_array(classes.symbols(tokens)[codes], bounds),
        ]

    encoded = map_texts(
        select_id_and_text(docs),
        encode,
        "doc_id bigint, symbols binary",
        COUNTING_SLICE_BYTES,
    )
    shard = F.pmod(F.hash("doc_id", "symbols"), max(n_shards, 1))
    return store(encoded.select(shard.alias("shard"), "symbols"))


def _train_network(
    sharded: DataFrame, classes: WordClasses, n_shards: int, config: TrainingConfig
) -> log_bilinear.LogBilinear:
    def train(
        initial_params: np.ndarray, symbols: np.ndarray, shard: int
    ) -> np.ndarray:
        class_ids = classes.of_symbols(symbols)
        noise_probs = classes.masses / classes.masses.sum()
        seed = [config.seed, shard]
        return log_bilinear.train(
            initial_params,
            class_ids,
            noise_probs,
            config.width,
            config.rate,
            config.epochs,
            seed,
        )

    parameters = log_bilinear.initial_parameters(
        len(classes.masses), config.width, config.seed
    )
    for start, end in pairwise(
        sorted({0, *(min(end, n_shards) for end in EARLY_ROUND_ENDS), n_shards})
    ):
        parameters = _train_round(
            sharded.filter(F.col("shard").between(start, end - 1)), parameters, train
        )
    return log_bilinear.LogBilinear.of(parameters, len(classes.masses), config.width)


def _train_slots(
    sharded: DataFrame,
    network: log_bilinear.LogBilinear,
    classes: WordClasses,
    config: TrainingConfig,
) -> np.ndarray:
    """Train the slot output vectors. With fixed contexts the loss is convex, so one round of averaging is valid."""
    shape = (*classes.slot_masses.shape, config.width + 1)

    def train(initial_params: np.ndarray, symbols: np.ndarray, _: int) -> np.ndarray:
        outputs = within_class.train(
            initial_params.reshape(shape),
            network,
            classes,
            symbols,
            config.rate,
            config.epochs,
        )
        return outputs.ravel()

    merged = sharded.withColumn(
        "shard", F.floor(F.col("shard") / SHARDS_PER_SLOT_TASK).cast("int")
    )
    return _train_round(merged, np.zeros(math.prod(shape), np.float32), train).reshape(
        shape
    )


def _train_round(
    shards: DataFrame, initial_params: np.ndarray, train: Callable[..., np.ndarray]
) -> np.ndarray:
    def train_shard(rows: pa.Table) -> list:
        symbols, _ = gather_from_buckets(rows.sort_by("symbols")["symbols"], np.uint16)
        trained = train(initial_params, symbols, rows["shard"][0].as_py())
        return [
            [len(symbols)],
            to_list_array(trained.astype(np.float64), sizes_to_bounds([len(trained)])),
        ]

    trained = map_groups(
        shards, "shard", train_shard, "n_tokens bigint, parameters array<double>"
    )
    values = trained.select(
        "n_tokens", F.posexplode("parameters").alias("place", "value")
    )
    means = (
        values.groupBy("place")
        .agg(F.sum(F.col("value") * F.col("n_tokens")) / F.sum("n_tokens"))
        .toArrow()
    )
    averaged = initial_params.copy()
    averaged[means[0].to_numpy()] = means[1].to_numpy()
    return averaged
