"""Token sequence operators that explode tokens, join them to a lookup table and collect them back in order.

The functions return ``keys`` and one new column. Each sequence is rebuilt only from the tokens of its own
source row.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.arrays import take_until, collect_in_order, pad_array
from fitloom.functions.numbers import ColumnOrName, as_column, floor_div
from fitloom.functions.text import remove_stop_words, strip_suffix
from fitloom.operators.joins import lookup_join
from fitloom.operators.ordering import with_row_index

# The reserved tokens of a translation vocabulary, ordered by id.
SPECIAL_TOKENS = ("<unk>", "<pad>", "<sos>", "<eos>")
UNKNOWN_ID, PAD_ID, START_ID, END_ID = range(len(SPECIAL_TOKENS))


def look_up_tokens(
    df: DataFrame,
    keys: Sequence[str],
    tokens: ColumnOrName,
    lookup_df: DataFrame,
    on: Sequence[str] = ("token",),
) -> DataFrame:
    """Explode ``tokens`` into one row per token with its ``position``, and left-join ``lookup_df``.

    The token column is named after the last join key in ``on``. Rows without tokens are kept with a null position.
    """
    exploded_df = df.select(*keys, F.posexplode_outer(tokens).alias("position", on[-1]))
    return lookup_join(exploded_df, lookup_df, on, "left")


def collect_in_token_order(value: ColumnOrName) -> Column:
    """Collect the non-null values in token order when aggregating the output of :func:`look_up_tokens`."""
    return collect_in_order(
        F.when(F.col("position").isNotNull(), as_column(value)), "position"
    )


def encode_sequences(
    df: DataFrame,
    keys: Sequence[str],
    tokens: ColumnOrName,
    vocabulary: DataFrame,
    by: Sequence[str] = (),
    framed: bool = True,
    length: int | None = None,
) -> DataFrame:
    """Encode tokens as ``ids``, with 0 for unknown tokens. ``by`` is the subset of ``keys`` that selects a vocabulary.

    ``framed`` adds the SOS and EOS tokens, and ``length`` truncates or pads the result to a fixed size.
    """
    joined_df = look_up_tokens(
        df, keys, tokens, vocabulary.select(*by, "token", "token_id"), [*by, "token"]
    )
    ids = collect_in_token_order(F.coalesce("token_id", F.lit(UNKNOWN_ID)))
    if framed:
        ids = F.concat(F.array(F.lit(START_ID)), ids, F.array(F.lit(END_ID)))
    if length is not None:
        ids = pad_array(F.slice(ids, 1, length), length, F.lit(PAD_ID))
    return joined_df.groupBy(*keys).agg(ids.alias("ids"))


def strip_special_tokens(
    sequence: ColumnOrName, special_tokens: Sequence[str | int] = SPECIAL_TOKENS
) -> Column:
    """Truncate at the first EOS token (the last of ``special_tokens``), then remove special tokens and nulls."""
    return F.filter(
        take_until(sequence, special_tokens[-1]),
        lambda token: ~token.isin(*special_tokens),
    )


def decode_sequences(
    df: DataFrame, keys: Sequence[str], ids: ColumnOrName, vocabulary: DataFrame
) -> DataFrame:
    """Convert token ids to ``decoded`` text, stopping at the EOS token and skipping special tokens."""
    word_ids = strip_special_tokens(ids, range(len(SPECIAL_TOKENS)))
    joined_df = look_up_tokens(
        df, keys, word_ids, vocabulary.select("token_id", "token"), ["token_id"]
    )
    return joined_df.groupBy(*keys).agg(
        F.array_join(collect_in_token_order("token"), " ").alias("decoded")
    )


@dataclass(frozen=True)
class TermRules:
    """Rules that supplement a lexicon: suffixes to strip (``endings``), extra ``stop_words`` and extra ``lemmas``.

    ``stop_language`` names an MLlib stop word list, such as ``english``, whose words are also removed.
    """

    endings: Sequence[str] = ()
    stop_words: Sequence[str] = ()
    lemmas: Mapping[str, str] = field(default_factory=dict)
    stop_language: str | None = None


def normalize_terms(
    df: DataFrame,
    keys: Sequence[str],
    tokens: ColumnOrName,
    lexicon: DataFrame,
    rules: TermRules,
) -> DataFrame:
    """Normalize tokens to base-form ``terms`` using a lexicon of ``word``, ``is_stop`` and ``lemma``.

    Stop words are dropped. A word with no lemma, whether or not it is in the lexicon, has one of ``rules.endings``
    stripped instead. This takes a single pass and suits a few suffixes; use :mod:`.stemming` for rule tables.
    """
    if rules.stop_words or rules.stop_language:
        tokens = remove_stop_words(tokens, rules.stop_words, rules.stop_language)
    joined_df = look_up_tokens(
        df, keys, tokens, lexicon.select("word", "is_stop", "lemma"), ["word"]
    )
    is_stop = F.col("is_stop").eqNullSafe(True)
    lemma_overrides = (
        F.when(F.col("word") == word, lemma) for word, lemma in rules.lemmas.items()
    )
    term = F.when(
        ~is_stop,
        F.coalesce(*lemma_overrides, "lemma", strip_suffix("word", rules.endings)),
    )
    return joined_df.groupBy(*keys).agg(collect_in_token_order(term).alias("terms"))


def length_batches(
    df: DataFrame, ids_col: str, key: str, batch_size: int = 128, by: Sequence[str] = ()
) -> DataFrame:
    """Bucket sequences by length into ``batch_no``, and add ``padded_ids`` padded to each batch's maximum length."""
    length = F.array_size(ids_col)
    indexed_df = with_row_index(df, [length, key], by, name="batch_no")
    batched_df = indexed_df.withColumn(
        "batch_no", floor_div(F.col("batch_no"), batch_size)
    )
    max_length = F.max(length).over(Window.partitionBy(*by, "batch_no"))
    return batched_df.withColumn(
        "padded_ids", pad_array(ids_col, max_length, F.lit(PAD_ID))
    )
