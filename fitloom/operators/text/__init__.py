"""Corpus operators. Vocabularies and term weights are long-format DataFrames, so they need not fit in memory."""
