"""Extract the main text of web pages by two-pass, rule-based boilerplate removal (after Pomikálek, 2011).

The first pass classifies each block by link density, length and stop word density. The second resolves ambiguous
blocks from their nearest good or bad neighbours. The title marks the start of an article, so it counts as a good
neighbour. Semantic markup is optional but used as a hint when present: blocks marked as navigation, adverts or
comments are dropped first. Inside a marked article, low stop word density makes a block doubtful rather than bad, and
the article's boundaries count as good neighbours.

Python is only used to split a page into blocks. Both passes are per-row array expressions, so there is no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fitloom.functions.arrays import let_many, let
from fitloom.llm.html_blocks import BLOCK_TYPE, split_blocks
from fitloom.llm.stop_words import STOP_WORDS
from fitloom.llm.text_arrays import make_text_udf

GOOD, BAD, DOUBTFUL, SHORT, HEADING = "GBDSH"
WORD_PATTERN = r"\p{L}+"


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for first-pass block classification. Lengths are in characters."""

    max_link_density: float = 0.25
    max_link_density_in_article: float = 0.5
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.12
    high_stop_density: float = 0.2
    stop_words: Sequence[str] = STOP_WORDS

    def classify(self, block: Column) -> Column:
        """Label a block from its own content, ignoring its neighbours."""
        length = F.length(block.text)

        def classify_by_stop_words(words: Column) -> Column:
            matched_stop_words = F.filter(
                words, lambda word: word.isin(list(self.stop_words))
            )
            return let(
                F.try_divide(F.array_size(matched_stop_words), F.array_size(words)),
                lambda density: F.when(
                    (density >= self.high_stop_density) & (length >= self.long_length),
                    GOOD,
                )
                .when(density >= self.low_stop_density, DOUBTFUL)
                .otherwise(BAD),
            )

        return (
            F.when(block.link_chars > self.max_link_density * length, BAD)
            .when(block.text.contains("©"), BAD)
            .when(block.tag.rlike("^h[1-6]$"), HEADING)
            .when(length < self.short_length, SHORT)
            .otherwise(
                let(
                    F.regexp_extract_all(F.lower(block.text), F.lit(WORD_PATTERN), 0),
                    classify_by_stop_words,
                )
            )
        )


def extract_main_blocks(
    html: Column, thresholds: BlockThresholds = BlockThresholds()
) -> Column:
    """Return an array with the text of each block in the page's article, in page order."""
    blocks = F.filter(_blocks(html), lambda block: ~block.furniture)
    classified = F.transform(
        blocks, lambda block: block.withField("label", thresholds.classify(block))
    )
    return let(
        classified, lambda page_blocks: _select_article_blocks(page_blocks, thresholds)
    )


def extract_main_text(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` (:func:`extract_main_blocks` joined by newlines) and ``n_chars``.

    The text is empty if ``html`` is null or empty, or if the page has no article. Every input row produces one output
    row, including duplicates and rows with a null id or url. Pages are never truncated and other columns are ignored.
    Empty input gives an empty result.
    """
    # Wrap the expression in a generator so that it is evaluated once for both columns.
    text = F.explode(
        F.array(F.concat_ws("\n", extract_main_blocks(F.col("html"), thresholds)))
    )
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def _blocks(html: Column) -> Column:
    return_type = f"array<{BLOCK_TYPE}>"
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return make_text_udf(
        lambda pages: pa.array(map(split_blocks, pages.to_pylist()), arrow_type),
        return_type,
    )(html)


def _select_article_blocks(blocks: Column, thresholds: BlockThresholds) -> Column:
    """Restrict a page to the highest-ranked markup containing its prose or title, then run the second pass on it."""
    good_blocks = F.filter(blocks, lambda block: block.label == GOOD)
    has_good = F.array_size(good_blocks) > 0

    def select_blocks(page: Column) -> Column:
        has_markup = page.rank > 0
        has_title = page.title > 0
        title_block = F.get(blocks, page.title - 1)

        def relabel_in_context(block: Column) -> Column:
            is_sibling = F.array_contains(
                page.parents, block.parent
            ) | block.parent.eqNullSafe(title_block.parent)
            in_article_body = has_markup | ((block.tag == "p") & is_sibling)
            has_low_link_density = (
                block.link_chars
                <= thresholds.max_link_density_in_article * F.length(block.text)
            )
            is_promotable = (block.label == BAD) | (
                (block.label == SHORT) & (block.tag == "p")
            )
            label = (
                F.when(in_article_body & has_low_link_density & is_promotable, DOUBTFUL)
                .when((block.label == DOUBTFUL) & ~page.has_good, GOOD)
                .otherwise(block.label)
            )
            return block.withField("label", label)

        def is_in_article(block: Column, index: Column) -> Column:
            is_article_title = (index == page.title - 1) & (
                F.get(blocks, page.title)["rank"] >= page.rank
            )
            return F.when(
                has_markup, (block.rank >= page.rank) | is_article_title
            ).otherwise(index >= page.title - 1)

        boundary_labels = F.when(has_markup | has_title, GOOD).otherwise(BAD), F.when(
            has_markup, GOOD
        ).otherwise(BAD)
        return let(
            F.transform(F.filter(blocks, is_in_article), relabel_in_context),
            lambda labelled: _propagate_block_labels(labelled, *boundary_labels),
        )

    def is_title(block: Column, index: Column) -> Column:
        """Check for an ``h1`` directly followed by body text, which distinguishes a title from a site name."""
        next_block = F.get(blocks, index + 1)
        next_is_text = next_block.label.isin(GOOD, DOUBTFUL) | (
            (next_block.tag == "p") & (next_block.parent == block.parent)
        )
        return (block.tag == "h1") & (block.label == HEADING) & next_is_text

    h1_blocks = F.filter(blocks, lambda block: block.tag == "h1")
    max_rank = F.array_max(
        F.when(has_good, F.concat(good_blocks, h1_blocks)).otherwise(blocks)["rank"]
    )
    title_position = F.array_position(F.transform(blocks, is_title), True).cast("int")
    return let_many(
        select_blocks,
        rank=max_rank,
        title=title_position,
        parents=F.array_distinct(good_blocks["parent"]),
        has_good=has_good,
    )


def _propagate_block_labels(
    blocks: Column, start_label: Column, end_label: Column
) -> Column:
    """Return the text of the good blocks and of the ambiguous blocks that inherit the good label.

    Bad blocks split the page into segments. A segment without a good block is dropped. Any other segment is kept,
    except for its leading short blocks and its trailing short blocks and headings.
    """

    def build_keep_mask(segment: Column) -> Column:
        start = F.length(segment) - F.length(F.ltrim(segment, F.lit(SHORT)))
        end = F.when(
            segment.contains(GOOD), F.length(F.rtrim(segment, F.lit(SHORT + HEADING)))
        ).otherwise(start)
        # The extra final element covers the bad block that ends the segment.
        runs = (
            (False, start),
            (True, end - start),
            (False, F.length(segment) - end + 1),
        )
        return F.concat(*(F.array_repeat(F.lit(keep), size) for keep, size in runs))

    labels = F.concat(start_label, F.concat_ws("", blocks["label"]), end_label)
    keep_mask = F.slice(
        F.flatten(F.transform(F.split(labels, BAD), build_keep_mask)),
        2,
        F.array_size(blocks),
    )
    return F.array_compact(
        F.zip_with(
            blocks, keep_mask, lambda block, is_kept: F.when(is_kept, block.text)
        )
    )
