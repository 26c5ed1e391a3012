"""Translation jobs for a parallel corpus and the word embeddings of its two languages."""

from fitloom.plans.translation.alignment import (
    embedding_linear_map,
    embedding_orthogonal_map,
    search_vector_files,
    translate_with_dictionary,
    translation_precision_at_k,
    word_by_word_translation,
    word_neighbours,
)
from fitloom.plans.translation.corpus import (
    embed_token_sequences,
    encode_pair_files,
    length_batches,
    next_word_table,
    parallel_corpus_encode,
    parallel_vocabulary,
    sentence_length_histogram,
    translation_bleu,
)
from fitloom.plans.translation.scripts import decipher_message_files

__all__ = [
    "decipher_message_files",
    "embed_token_sequences",
    "embedding_linear_map",
    "embedding_orthogonal_map",
    "encode_pair_files",
    "length_batches",
    "next_word_table",
    "parallel_corpus_encode",
    "parallel_vocabulary",
    "search_vector_files",
    "sentence_length_histogram",
    "translate_with_dictionary",
    "translation_bleu",
    "translation_precision_at_k",
    "word_by_word_translation",
    "word_neighbours",
]
