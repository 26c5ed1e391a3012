"""Jobs that run the operators with production settings on the tables in a data directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm import quality_classifier, toxicity
from fitloom.llm.conversations import repair_conversations
from fitloom.llm.corpus import in_fold
from fitloom.llm.exact_dedup import find_exact_duplicates
from fitloom.llm.filter_audit import (
    FilterAudit,
    matches,
    has_too_many_capitals,
    is_too_repetitive,
    is_too_short,
)
from fitloom.llm.jaccard import find_near_duplicates
from fitloom.llm.language_model import LanguageModel
from fitloom.llm.main_text import extract_main_text
from fitloom.llm.mixing import mix_sources, compute_source_rates
from fitloom.llm.packing import pack_best_fit, tokenize_pieces
from fitloom.llm.quality_classifier import QUALITY_THRESHOLD, QualityClassifier
from fitloom.llm.quality_rules import apply_quality_rules, learn_quality_rules
from fitloom.llm.substring_dedup import remove_repeated_passages
from fitloom.llm.toxicity import TOXICITY_THRESHOLD, ToxicityClassifier
from fitloom.llm.warc import (
    MIN_REVISIT_BYTES,
    archived_pages,
    body_text,
    fetch_records,
    index_records,
    is_html_page,
    read_warc,
    resolve_revisits,
    write_warc,
)
from fitloom.operators.joins import semi_join
from fitloom.sources.tables import load_table, repartition_small_scan
from fitloom.storage import new_scratch_path

__all__ = [
    "crawl_index",
    "crawl_records",
    "exact_duplicates",
    "filter_interactions",
    "language_model_scores",
    "near_duplicates",
    "packed_pieces",
    "page_archive_index",
    "page_articles",
    "pages_from_archives",
    "quality_rule_verdicts",
    "quality_scores",
    "repaired_conversations",
    "source_mixture",
    "texts_without_repeats",
    "toxicity_scores",
]

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
# Holdout folds whose labels or texts are excluded from training, as (fold index, number of folds).
QUALITY_HOLDOUT = (0, 5)
LANGUAGE_HOLDOUT = (0, 10)
TOXICITY_HOLDOUT = (2, 4)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical texts, and keep the largest id of each group."""
    duplicates = find_exact_duplicates(load_table(spark, data_dir, "documents"))
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = EOS_TOKEN_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences, and list each piece with its position and the CRC-32 of its token ids."""
    pieces = tokenize_pieces(
        _load_documents(spark, data_dir), capacity, end_id, tokenizer_path
    )
    return pack_best_fit(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"), capacity
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] | None = None,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle documents so each source's share of characters matches its weight (equal by default)."""
    docs = load_table(spark, data_dir, "documents")
    return mix_sources(
        docs, compute_source_rates(docs, weights, epochs=epochs), seed, with_draws=True
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn interpretable quality rules from the labelled documents, and apply them to every document."""
    docs = load_table(spark, data_dir, "documents")
    return apply_quality_rules(
        docs, learn_quality_rules(docs, load_table(spark, data_dir, "labels"))
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Link near duplicates by word-shingle Jaccard similarity, and label each with its connected component."""
    return find_near_duplicates(
        _load_documents(spark, data_dir), threshold, shingle_words
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = QUALITY_THRESHOLD,
    max_documents: int = quality_classifier.MAX_DOCUMENTS,
    max_bytes: int = quality_classifier.MAX_BYTES,
    max_lines: int = quality_classifier.MAX_LINES,
) -> DataFrame:
    """Score each document by the fraction of its text that a line-level model classifies as good.

    The three ``max_*`` arguments limit the size of the labelled training sample.
    """
    limits = {
        "max_documents": max_documents,
        "max_bytes": max_bytes,
        "max_lines": max_lines,
    }
    classifier = fit_quality_classifier(
        load_table(spark, data_dir, "documents"), data_dir, **limits
    )
    return _select_predictions(
        classifier.score(_load_documents(spark, data_dir)), QUALITY_HOLDOUT, threshold
    )


def fit_quality_classifier(
    docs: DataFrame, data_dir: str, **limits: int
) -> QualityClassifier:
    """Fit on the rows of ``docs`` that have a label in ``data_dir`` and are not held out."""
    labels = load_table(docs.sparkSession, data_dir, "labels")
    return QualityClassifier.fit(
        docs, labels.filter(~in_fold(*QUALITY_HOLDOUT)), **limits
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings by removing long passages that occur earlier in the corpus."""
    return remove_repeated_passages(_load_documents(spark, data_dir))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, dropping boilerplate such as menus, adverts and comments."""
    return extract_main_text(
        repartition_small_scan(load_table(spark, data_dir, "pages"), "page_id")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a neural language model on 90% of the documents, and compute the log probability of every text."""
    docs = _load_documents(spark, data_dir)
    held_out = in_fold(*LANGUAGE_HOLDOUT)
    scored = LanguageModel.fit(docs.filter(~held_out)).score(docs)
    return scored.select(
        "doc_id", held_out.alias("held_out"), *scored.drop("doc_id").columns
    )


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = TOXICITY_THRESHOLD,
    max_documents: int = toxicity.MAX_DOCUMENTS,
    max_bytes: int = toxicity.MAX_BYTES,
    max_terms: int = toxicity.MAX_TERMS,
) -> DataFrame:
    """Score each document for toxicity, using a classifier trained from lexicons, patterns and partial labels.

    The three ``max_*`` limits are passed to :meth:`ToxicityClassifier.fit`.
    """
    limits = {
        "max_documents": max_documents,
        "max_bytes": max_bytes,
        "max_terms": max_terms,
    }
    docs = _load_documents(spark, data_dir)
    labels = load_table(spark, data_dir, "labels")
    classifier = ToxicityClassifier.fit(
        docs, labels.filter(~in_fold(*TOXICITY_HOLDOUT)), **limits
    )
    return _select_predictions(classifier.score(docs), TOXICITY_HOLDOUT, threshold)


def filter_interactions(
    spark: SparkSession,
    data_dir: str,
    min_words: int = 200,
    min_distinct_percent: int = 50,
    max_capital_percent: int = 3,
    forbidden: str = "[#$%&*|]",
) -> DataFrame:
    """Report per language what five filters remove in each of their 120 orderings, including good and toxic counts.

    The filters reject short texts (A), repetitive texts (B), texts with too many capitals (C), texts with a forbidden
    symbol (D) and duplicates (E).
    """
    filters = {
        "A": is_too_short(min_words),
        "B": is_too_repetitive(min_distinct_percent),
        "C": has_too_many_capitals(max_capital_percent),
        "D": matches(forbidden),
    }
    docs = repartition_small_scan(
        load_table(spark, data_dir, "documents").select("doc_id", "text", "lang"),
        "doc_id",
    )
    labels = load_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS good", "toxic = 1 AS toxic"
    )
    return FilterAudit.of(docs, filters, "E", F.col("lang"), labels).funnels()


def page_archive_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write the pages as WARC files, read them back, and list each page's record with its location.

    The size and SHA-1 are computed from the payload as read back. A revisit uses those of its original response.
    """
    output_dir = output_dir or new_scratch_path(spark, "archives")
    write_warc(
        repartition_small_scan(load_table(spark, data_dir, "pages"), "page_id"),
        output_dir,
        min_revisit_bytes,
    )
    entries = archived_pages(read_warc(spark, output_dir)).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        F.col("page_id").alias("refers_to"),
        *("path", "offset", "length", "record_id", "original_id"),
    )
    resolved = resolve_revisits(
        entries, ["payload_bytes", "payload_digest", "refers_to"]
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("refers_to"))
    index = resolved.withColumns(
        {"refers_to": refers_to, "path": F.substring_index("path", "/", -1)}
    )
    return index.drop("record_id", "original_id")


def crawl_index(spark: SparkSession, input_path: str, strict: bool = True) -> DataFrame:
    """Index the records in WARC files from any crawler, with their host, timestamp, status and location."""
    return index_records(read_warc(spark, input_path, strict=strict))


def crawl_records(spark: SparkSession, index_path: str, condition: str) -> DataFrame:
    """Read only the records whose row in a saved :func:`crawl_index` meets a SQL condition."""
    matching_entries = spark.read.parquet(index_path).filter(condition)
    return semi_join(
        fetch_records(matching_entries),
        matching_entries,
        ["path", "offset", "record_id"],
    )


def pages_from_archives(
    spark: SparkSession, input_path: str, strict: bool = True
) -> DataFrame:
    """Convert WARC files from any crawler to a table of pages, excluding images, redirects and error pages.

    A revisit gets the HTML of its original response. The HTML is null if the response is missing or cannot be decoded.
    """
    columns = ["page_id", "url", "record_type", "record_id", "original_id"]
    digest = F.col("fields")["warc-payload-digest"]
    http_head = F.col("http_head")
    payload = F.col("payload")
    records = archived_pages(read_warc(spark, input_path, strict=strict)).withColumn(
        "digest", digest
    )
    resolved = resolve_revisits(
        records.select(*columns, "digest", http_head, payload),
        ["http_head", "payload"],
        "digest",
    )
    pages = resolved.filter(is_html_page(http_head) | payload.isNull())
    return pages.select("page_id", "url", body_text(http_head, payload).alias("html"))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop blank and duplicate turns from every conversation, and restore its speaker order at minimum cost."""
    return repair_conversations(load_table(spark, data_dir, "conversations"))


def _select_predictions(
    scored: DataFrame, holdout: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        in_fold(*holdout).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        load_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )
