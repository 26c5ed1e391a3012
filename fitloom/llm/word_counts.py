"""Exact token counts for a corpus, and the token classes that a neural model predicts.

Texts are split on ASCII whitespace, ASCII letters are lowercased, and one end token is appended to each text.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.arrow import map_batches
from fitloom.llm.corpus import text_or_empty
from fitloom.llm.text_arrays import Texts, dictionary_encode_words, map_texts
from fitloom.storage import store

# Words are never empty, so the empty string can serve as the end-of-text token.
END_TOKEN = ""
SMOOTHING = 0.1
SUFFIX_CHARS = 2
MAX_VOCAB_WORD_BYTES = 64
# A vocabulary word needs at least this fraction of a uniform share of the tokens, which bounds the candidate count.
MIN_UNIFORM_FRACTION = 1 / 128
# Larger than the slices used elsewhere, because each slice costs one row or lookup per distinct word.
COUNTING_SLICE_BYTES = 6 * 2**20


def tokenize(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Tokenize texts, returning the distinct tokens, each occurrence's index into them, and the text offsets."""
    words, codes, offsets = dictionary_encode_words(pc.ascii_lower(texts))
    tokens = pa.concat_arrays([words, pa.array([END_TOKEN])])
    return (
        tokens,
        np.insert(codes, offsets[1:], len(words)),
        offsets + np.arange(len(offsets)),
    )


@dataclass(frozen=True)
class WordCounts:
    """A table of each ``token`` and its count ``n``. It grows with the corpus, so it is never collected."""

    table: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def of(cls, docs: DataFrame) -> "WordCounts":
        """Count the tokens across all documents."""

        def count_tokens(batch: pa.RecordBatch) -> list:
            tokens, codes, _ = tokenize(batch["text"])
            return [tokens, np.bincount(codes)]

        texts = docs.select(text_or_empty().alias("text"))
        partial_counts = map_texts(
            texts, count_tokens, "token string, n bigint", COUNTING_SLICE_BYTES
        )
        table = store(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))
        return cls(table, *table.agg(F.zeroifnull(F.sum("n")), F.count("*")).first())

    def commonest(self, limit: int) -> pa.Table:
        """Return up to ``limit`` of the most frequent tokens by descending count, excluding overlong tokens."""
        is_frequent = F.col("n") >= MIN_UNIFORM_FRACTION * self.n_tokens / max(limit, 1)
        candidates = self.table.filter(
            is_frequent & (F.octet_length("token") <= MAX_VOCAB_WORD_BYTES)
        )
        return candidates.orderBy(F.desc("n"), "token").limit(limit).toArrow()


@dataclass(frozen=True)
class WordClasses:
    """Token classes: singletons for the end token and the most frequent words, suffix classes, and a fallback class.

    Words in a shared (suffix or fallback) class are hashed into slots. A ``mass`` is the sum of the smoothed counts in
    a class or slot, plus one pseudocount for unseen words. A symbol identifies either a singleton class or a slot.
    """

    words: list[str]
    endings: list[str]
    masses: np.ndarray
    slot_masses: np.ndarray

    @classmethod
    def of(
        cls, counts: WordCounts, max_words: int, max_suffixes: int, n_slots: int
    ) -> "WordClasses":
        """Build the classes from token counts."""
        if max_words + (max_suffixes + 1) * n_slots >= 2**16:
            raise ValueError(
                "The words and the slots of all endings must be fewer than 65,536 together."
            )
        words = [
            END_TOKEN,
            *(
                word
                for word in counts.commonest(max_words)["token"].to_pylist()
                if word != END_TOKEN
            ),
        ]
        is_singleton = F.col("token").isin(words)
        class_name = F.when(is_singleton, F.col("token")).otherwise(
            F.right("token", F.lit(SUFFIX_CHARS))
        )
        mass = F.sum("n") + SMOOTHING * F.count("*")
        class_masses_df = counts.table.groupBy(
            is_singleton.alias("alone"), class_name.alias("name")
        ).agg(mass.alias("mass"))
        top_classes = class_masses_df.orderBy(
            F.desc("alone"), F.desc("mass"), "name"
        ).take(len(words) + max_suffixes)
        word_masses, suffix_masses = (
            {row.name: row.mass for row in top_classes if row.alone == singleton}
            for singleton in (True, False)
        )
        fallback_mass = max(
            counts.n_tokens
            + SMOOTHING * counts.n_distinct
            - sum(row.mass for row in top_classes),
            0.0,
        )
        masses = [word_masses.get(word, SMOOTHING) for word in words] + [
            m + SMOOTHING for m in (*suffix_masses.values(), fallback_mass)
        ]
        unseen_masses = np.full((len(suffix_masses) + 1, n_slots), SMOOTHING)
        return cls(
            words, list(suffix_masses), np.array(masses), unseen_masses
        )._with_slots_filled(counts)

    def numbers(self, tokens: pa.StringArray) -> np.ndarray:
        """Return the class ID of each token. The end token is class 0."""
        word_indices = pc.index_in(tokens, pa.array(self.words))
        suffix_indices = pc.index_in(
            pc.utf8_slice_codeunits(tokens, -SUFFIX_CHARS),
            pa.array(self.endings, pa.string()),
        )
        shared_class_ids = pc.add(
            suffix_indices.fill_null(len(self.endings)), len(self.words)
        )
        return pc.coalesce(word_indices, shared_class_ids).cast(pa.uint16()).to_numpy()

    def symbols(self, tokens: pa.StringArray) -> np.ndarray:
        """Return the symbol of each token."""
        class_ids = self.numbers(tokens).astype(np.int64)
        n_slots = self.slot_masses.shape[1]
        token_texts = Texts.of(tokens)
        slots = (token_texts.hashes(token_texts.lines()) % n_slots).astype(np.int64)
        shared_indices = class_ids - len(self.words)
        return np.where(
            shared_indices < 0,
            class_ids,
            len(self.words) + shared_indices * n_slots + slots,
        ).astype(np.uint16)

    def of_symbols(self, symbols: np.ndarray) -> np.ndarray:
        """Return the class ID of each symbol."""
        class_ids = np.arange(len(self.masses), dtype=np.uint16)
        return np.repeat(
            class_ids,
            np.where(class_ids < len(self.words), 1, self.slot_masses.shape[1]),
        ).take(symbols)

    def _with_slots_filled(self, counts: WordCounts) -> "WordClasses":
        def assign_slots(batch: pa.RecordBatch) -> list:
            return [
                self.symbols(batch["token"]).astype(np.int32) - len(self.words),
                batch["n"],
            ]

        by_slot = (
            map_batches(counts.table, assign_slots, "slot int, n bigint")
            .filter(F.col("slot") >= 0)
            .groupBy("slot")
        )
        slot_totals = by_slot.agg(F.sum("n") + SMOOTHING * F.count("*")).toArrow()
        masses = self.slot_masses.copy()
        masses.flat[slot_totals[0].to_numpy()] += slot_totals[1].to_numpy()
        return replace(self, slot_masses=masses)
