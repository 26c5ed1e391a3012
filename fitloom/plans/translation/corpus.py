"""Parallel corpus preprocessing and output evaluation for a machine translation model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.arrow import create_local_df
from fitloom.functions.text import tokenize
from fitloom.operators.aggregates import histogram
from fitloom.operators.text import sequences, vocabulary
from fitloom.operators.text.bleu import corpus_bleu
from fitloom.operators.text.sequences import (
    SPECIAL_TOKENS,
    encode_sequences,
    strip_special_tokens,
)
from fitloom.operators.vectors.documents import embed_sequences
from fitloom.plans.lexicon import SOURCE, TARGET, VECTOR_WIDTH, word_vectors
from fitloom.session import run_concurrently
from fitloom.sources.delimited import read_delimited, write_delimited
from fitloom.sources.tables import load_table, repartition_small_scan
from fitloom.storage import new_scratch_path, store

PAIR_SCHEMA = "pair_id bigint, data_split string, src string, trg string"
SIDES = (SOURCE, TARGET)
MIN_OCCURRENCES = 3


def load_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sentence pairs of the parallel corpus."""
    return repartition_small_scan(
        load_table(spark, data_dir, "sentence_pairs"), "pair_id"
    )


def fit_vocabularies(pairs: DataFrame, sides: tuple[str, ...] = SIDES) -> DataFrame:
    """Build a vocabulary per ``side``: the four special tokens, then training tokens that meet ``MIN_OCCURRENCES``."""
    train_df = _explode_sentences(pairs, sides).filter(F.col("data_split") == "train")
    counts = vocabulary.term_counts(train_df, ["side"], tokenize("text"))
    vocab_df = vocabulary.build_vocabulary(
        counts, ["side"], min_count=MIN_OCCURRENCES, first_id=len(SPECIAL_TOKENS)
    )
    special_rows = [
        (side, token_id, token, 0)
        for side in sides
        for token_id, token in enumerate(SPECIAL_TOKENS)
    ]
    return vocab_df.union(
        create_local_df(
            pairs.sparkSession, special_rows, vocab_df.schema.toNullable().toDDL()
        )
    )


def encode_pair_files(
    spark: SparkSession, input_path: str, output_dir: str, multiline: bool = True
) -> DataFrame:
    """Encode both sides of TSV sentence pairs as token IDs, and write ``vocabulary`` and ``split_sizes``."""
    pairs = read_delimited(
        spark, input_path, PAIR_SCHEMA, sep="\t", header=False, multiline=multiline
    )
    vocabularies, _ = run_concurrently(
        spark,
        lambda: store(fit_vocabularies(pairs), f"{output_dir}/vocabulary"),
        lambda: write_delimited(
            pairs.groupBy("data_split").count(), f"{output_dir}/split_sizes"
        ),
    )
    keys = ["pair_id", "data_split"]
    encoded = encode_sequences(
        _explode_sentences(pairs),
        [*keys, "side"],
        tokenize("text"),
        vocabularies,
        by=["side"],
    )
    id_cols = (
        F.any_value(F.when(F.col("side") == side, F.col("ids")), True).alias(
            f"{side}_ids"
        )
        for side in SIDES
    )
    return encoded.groupBy(*keys).agg(*id_cols)


def parallel_corpus_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the corpus as TSV and encode each sentence with start and end tokens."""
    output_dir = output_dir or new_scratch_path(spark, "parallel-corpus")
    write_delimited(
        load_pairs(spark, data_dir).drop("model_tokens"),
        f"{output_dir}/pairs",
        sep="\t",
        header=False,
    )
    return encode_pair_files(spark, f"{output_dir}/pairs", output_dir)


def parallel_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the source and target vocabularies, assigning token IDs by training frequency."""
    return fit_vocabularies(load_pairs(spark, data_dir))


def length_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 128
) -> DataFrame:
    """Batch encoded source sentences by length within each split to reduce padding."""
    pairs = load_pairs(spark, data_dir)
    encoded = encode_sequences(
        pairs,
        ["pair_id", "data_split"],
        tokenize(SOURCE),
        fit_vocabularies(pairs, (SOURCE,)),
    )
    return sequences.length_batches(
        encoded, "ids", "pair_id", batch_size, by=["data_split"]
    ).drop("ids")


def translation_bleu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corpus BLEU per split for the raw model output against the reference translations."""
    translated = load_pairs(spark, data_dir).filter(F.col("model_tokens").isNotNull())
    return corpus_bleu(
        translated,
        strip_special_tokens("model_tokens"),
        tokenize(TARGET),
        by=["data_split"],
    )


def next_word_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent next token for each target-language token."""
    return vocabulary.next_word_table(load_pairs(spark, data_dir), tokenize(TARGET))


def embed_token_sequences(
    spark: SparkSession, data_dir: str, length: int = 20
) -> DataFrame:
    """Embed each target sentence as a fixed-length sequence of word vectors for a convolutional text classifier."""
    vectors = word_vectors(spark, data_dir)
    return embed_sequences(
        load_pairs(spark, data_dir),
        ["pair_id"],
        tokenize(TARGET),
        vectors,
        VECTOR_WIDTH,
        length,
    )


def sentence_length_histogram(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Compute a histogram of sentence lengths in tokens for each split and side."""
    lengths = _explode_sentences(load_pairs(spark, data_dir)).withColumn(
        "length", F.array_size(tokenize("text"))
    )
    return histogram(lengths, "length", bins, by=["data_split", "side"])


def _explode_sentences(pairs: DataFrame, sides: tuple[str, ...] = SIDES) -> DataFrame:
    sentences = F.array(
        *(
            F.struct(F.lit(side).alias("side"), F.col(side).alias("text"))
            for side in sides
        )
    )
    return pairs.select("pair_id", "data_split", F.inline(sentences))
