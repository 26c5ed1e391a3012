"""Turn raw pages and documents into training sequences for language models.

Documents are rows with ``doc_id`` and ``text`` columns. All operators treat null text as empty, process texts without
truncation, and either ignore other columns or pass them through unchanged, regardless of their names.

Operators that evaluate each text independently treat all rows alike, including duplicates and rows with a null id.
Operators that compare documents identify them by id; see :func:`fitloom.llm.corpus.deduplicate_by_id` for how they
handle such rows.
"""
