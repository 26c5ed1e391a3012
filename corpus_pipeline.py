"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Stage results are checkpointed to the cluster's shared storage,
so losing an executor only reruns a task of the current stage, never the upstream stages.

All stages process full texts of any length and return empty output for empty input. All but the last pass every
column through unchanged, regardless of its name and including nulls.
"""

from pyspark.sql import DataFrame, SparkSession

from fitloom.llm.exact_dedup import drop_exact_duplicates
from fitloom.llm.jaccard import drop_near_duplicates
from fitloom.llm.jobs import EOS_TOKEN_ID, SEQUENCE_TOKENS, fit_quality_classifier
from fitloom.llm.mixing import mix_sources, compute_source_rates
from fitloom.llm.packing import pack_best_fit, tokenize_pieces
from fitloom.sources.tables import load_table
from fitloom.storage import new_scratch_path, store


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the line-level quality classifier, trained on the labels in ``sf_dir``.

    Null, empty and blank texts are dropped. The score threshold is inclusive. Rows with a duplicate or null id are
    scored like any other.
    """
    return fit_quality_classifier(docs, sf_dir).keep_good(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id.

    Null text is treated as empty. Rows sharing an id are represented by the one with the greatest text. Rows with a
    null id are kept.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (Jaccard similarity >= 0.75 on five-word shingles) and keep each cluster's smallest id.

    Null, empty and blank texts never match and are kept, as are rows with a null id. Rows sharing an id are
    represented by the one with the greatest text.
    """
    return drop_near_duplicates(docs, threshold=0.75, shingle_words=5)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so every source has an equal share of the characters, then shuffle them.

    A null source counts as its own source. Null and empty texts are sampled at their source's rate, but a source with
    no characters is dropped. Duplicate rows each get the same number of copies, and a row with a null id uses its
    text as the sampling key.
    """
    return mix_sources(docs, compute_source_rates(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each document copy, with its token ids and its position in a packed sequence.

    ``row_no`` distinguishes copies so that each is packed independently, and sequences are interleaved so that their
    ids keep the mixture shuffled. A null or empty text yields only the EOS token. Every row is packed, including
    duplicates and rows with a null id, and ties on length are broken by hash. Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    chunks_df = tokenize_pieces(docs, SEQUENCE_TOKENS, EOS_TOKEN_ID, number_rows=True)
    return pack_best_fit(
        chunks_df, SEQUENCE_TOKENS, key=("row_no", "piece"), interleave=True
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", balance_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in ``sf_dir``."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = store(stage(spark, docs, sf_dir), new_scratch_path(spark, name))
    return docs
