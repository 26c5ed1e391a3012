"""Document corpus pipelines: term statistics, toxicity classification and character-level models."""

from fitloom.plans.documents.characters import (
    char_ngram_counts,
    character_windows,
    ngram_text_score,
)
from fitloom.plans.documents.ciphers import break_cipher_files, enciphered_documents
from fitloom.plans.documents.toxicity import (
    classify_toxic_files,
    toxic_naive_bayes,
    toxic_sparse_logistic,
    toxic_text_classifier,
    toxic_vocabulary_sweep,
)

__all__ = [
    "break_cipher_files",
    "char_ngram_counts",
    "character_windows",
    "classify_toxic_files",
    "enciphered_documents",
    "ngram_text_score",
    "toxic_naive_bayes",
    "toxic_sparse_logistic",
    "toxic_text_classifier",
    "toxic_vocabulary_sweep",
]
