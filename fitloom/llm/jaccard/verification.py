"""Exact Jaccard verification between groups of candidate documents.

Documents assigned to the same band and leader form a group (the ``family`` column). The index is probed once per group
and key, and groups that match in both directions are compared by matrix multiplication. Each text is therefore
shuffled once per tile rather than once per candidate pair.

A large group is split into cells (blocks) of bounded size, and each pair of cells is a tile. Two subsets need no tiles
among their own members:

- The core: members so close to the group's consensus that they must all be linked to each other. A tight cluster of
  near duplicates therefore takes linear time at any size, and its links are still counted exactly.
- Isolated members (``is_loner``), such as pages that share only a template. Each has so many unique shingles that no
  two of them can be linked.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.arrow import add_batch_columns, map_batches
from fitloom.functions.arrays import indices
from fitloom.llm.jaccard.segments import JaccardSimilarity
from fitloom.llm.jaccard.shingles import hashed_shingles
from fitloom.llm.jaccard.tiles import link_cells, is_near_consensus
from fitloom.llm.text_arrays import to_list_array, map_texts
from fitloom.operators.joins import HotKeys, lookup_join, checkpoint_and_check_size
from fitloom.session import repartition_without_coalescing
from fitloom.storage import store

DOCUMENTS_PER_CELL = 512
SHINGLES_PER_CELL = 150_000
LINK_SCHEMA = "doc_id bigint, root bigint, n_links bigint"
_MEMBER_COLUMNS = ("doc_id", "text", "copies", "at_home")
_SIDE_COLUMNS = ("family", "in_core", "is_loner")


def verify_links(
    assignments: DataFrame,
    similarity: JaccardSimilarity,
    cell_documents: int = DOCUMENTS_PER_CELL,
) -> DataFrame:
    """Return each linked document's component root (minimum id) and link count per tile or core.

    Every linked pair is counted in exactly one tile or core, weighted by the other set's ``copies``.
    """
    assignments = store(assignments).withColumn("family", F.struct("band", "leader"))
    members = _with_core_flags(
        assignments.select("family", *_MEMBER_COLUMNS, "n_shingles"),
        similarity,
        cell_documents,
    )
    sides = store(
        members.groupBy(*_SIDE_COLUMNS).agg(_required_cell_count(cell_documents))
    )
    with_cell_counts = lookup_join(
        members, sides.filter("n_cells > 1"), _SIDE_COLUMNS, "left", spread_by="doc_id"
    )
    cells = _group_into_cells(with_cell_counts, _SIDE_COLUMNS, _MEMBER_COLUMNS).select(
        F.struct(*_SIDE_COLUMNS, "part"), "members"
    )
    tile_keys = store(_tile_keys(_find_mutual_group_pairs(assignments), sides))

    def join_cells(tiles: DataFrame, side: str, other_side: str) -> DataFrame:
        join_key = f"{side}_cell"
        hot_keys = HotKeys.of(tile_keys, [f"{side}_cell"])
        return lookup_join(
            tiles,
            cells.toDF(join_key, side),
            join_key,
            small=False,
            hot=hot_keys,
            spread_by=f"{other_side}_cell",
        )

    def link_batch(batch: pa.RecordBatch) -> list:
        return list(
            np.hstack(
                [
                    link_cells(similarity, left.values, right.values)
                    for left, right in zip(*batch)
                ]
            )
        )

    with_left = join_cells(tile_keys, "left", "right")
    is_diagonal = F.col("left_cell") == F.col("right_cell")
    tiles = join_cells(with_left.filter(~is_diagonal), "right", "left").unionByName(
        with_left.filter(is_diagonal), True
    )
    repartitioned = repartition_without_coalescing(
        tiles, "left_cell", "right_cell"
    ).select("left", "right")
    return map_batches(repartitioned, link_batch, LINK_SCHEMA).union(
        _core_links(members.filter("in_core"))
    )


def _required_cell_count(cell_documents: int) -> Column:
    return F.ceil(
        F.greatest(
            F.count("*") / cell_documents, F.sum("n_shingles") / SHINGLES_PER_CELL
        )
    ).alias("n_cells")


def _group_into_cells(
    members: DataFrame, by: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    cell_index = F.pmod(F.xxhash64("doc_id"), F.coalesce("n_cells", F.lit(1)))
    return members.groupBy(*by, cell_index.alias("part")).agg(
        F.collect_list(F.struct(*fields)).alias("members")
    )


def _with_core_flags(
    assignments: DataFrame, similarity: JaccardSimilarity, cell_documents: int
) -> DataFrame:
    """Add ``in_core`` and ``is_loner``. Only multi-cell groups are flagged, using their first cell as the sample."""
    default_flags = dict.fromkeys(["in_core", "is_loner"], F.lit(False))
    large_groups, can_broadcast = checkpoint_and_check_size(
        assignments.groupBy("family")
        .agg(_required_cell_count(cell_documents))
        .filter("n_cells > 1")
    )
    if large_groups.isEmpty():
        return assignments.withColumns(default_flags)
    with_cell_counts = lookup_join(
        assignments,
        large_groups,
        "family",
        "left",
        small=can_broadcast,
        spread_by="doc_id",
    )
    cells = store(
        _group_into_cells(
            with_cell_counts.dropna(subset="n_cells"),
            ["family"],
            [*_MEMBER_COLUMNS, "n_shingles"],
        )
    )
    samples = cells.groupBy("family").agg(F.min_by("members", "part").alias("sample"))

    def flag_core_members(batch: pa.RecordBatch) -> list:
        pairs = zip(batch["members"], batch["sample"])
        return [
            [
                is_near_consensus(similarity, cell.values, sample.values)
                for cell, sample in pairs
            ]
        ]

    with_samples = lookup_join(cells, samples, "family", small=False, spread_by="part")
    flagged = add_batch_columns(
        with_samples, flag_core_members, "in_core array<boolean>", drop=["sample"]
    )
    large_group_rows = flagged.select(
        "family", F.inline(F.arrays_zip("members", "in_core"))
    )
    small_group_rows = (
        with_cell_counts.filter(F.col("n_cells").isNull())
        .drop("n_cells")
        .withColumns(default_flags)
    )
    return small_group_rows.unionByName(
        _with_isolated_flags(
            store(large_group_rows.select("family", "members.*", "in_core")), similarity
        )
    )


def _with_isolated_flags(
    members: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Add ``is_loner`` by counting each member's unique shingles among the non-core members of its band.

    If A has ``a`` unique shingles and B has ``b >= a``, their intersection is at most ``|A| - a`` and their union at
    least ``|A| + a``. A set is isolated if this ratio is below the threshold, so for any two isolated sets, the one
    with fewer unique shingles rules out a link.
    """

    def shingle_batch(batch: pa.RecordBatch) -> list:
        sets = hashed_shingles(batch["text"], similarity.width)
        return [
            batch["band"],
            batch["doc_id"],
            to_list_array(sets.members.view(np.int64), sets.bounds),
        ]

    with_band = members.withColumn("band", F.col("family.band").cast("long"))
    non_core = with_band.filter(~F.col("in_core")).select("band", "doc_id", "text")
    sets = map_texts(
        non_core, shingle_batch, "band bigint, doc_id bigint, shingles array<bigint>"
    )
    by_shingle = sets.withColumn("shingle", F.explode("shingles")).groupBy(
        "band", "shingle"
    )
    unique_shingles = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n")
    ).filter("n = 1")
    unique_counts = unique_shingles.groupBy("band", "doc_id").agg(
        F.count("*").alias("n_own")
    )
    may_link = similarity.links(
        F.col("n_shingles") - F.zeroifnull("n_own"), 2 * F.col("n_shingles")
    )
    with_counts = lookup_join(with_band, unique_counts, ["band", "doc_id"], "left")
    return with_counts.select(*members.columns, (~may_link).alias("is_loner"))


def _core_links(core: DataFrame) -> DataFrame:
    home_copies = F.sum(F.when(F.col("at_home"), F.col("copies")).otherwise(0))
    totals = core.groupBy("family").agg(F.min("doc_id"), F.sum("copies"), home_copies)
    joined = lookup_join(
        core,
        totals.toDF("family", "root", "everyone", "residents"),
        "family",
        spread_by="doc_id",
    )
    n_links = F.when(F.col("at_home"), F.col("everyone") - F.col("copies")).otherwise(
        F.col("residents")
    )
    return joined.select("doc_id", "root", n_links)


def _find_mutual_group_pairs(assignments: DataFrame) -> DataFrame:
    def explode_keys(group_alias: str, column: str) -> DataFrame:
        return assignments.select(
            F.col("family").alias(group_alias), F.explode(column).alias("key")
        ).distinct()

    matches = explode_keys("seeker", "probes").join(
        explode_keys("holder", "postings"), "key"
    )
    pair = F.least("seeker", "holder").alias("left_family"), F.greatest(
        "seeker", "holder"
    ).alias("right_family")
    is_mutual = F.max(F.col("seeker") <= F.col("holder")) & F.max(
        F.col("seeker") >= F.col("holder")
    )
    return (
        matches.groupBy(*pair)
        .agg(is_mutual.alias("is_mutual"))
        .filter("is_mutual")
        .drop("is_mutual")
    )


def _tile_keys(pairs: DataFrame, sides: DataFrame) -> DataFrame:
    """List each cell pair of the paired groups once, skipping pairs within a core or between isolated members."""

    def cell_key(side: str) -> Column:
        return F.struct(
            *(F.col(f"{side}_{name}").alias(name) for name in (*_SIDE_COLUMNS, "part"))
        ).alias(f"{side}_cell")

    for side in ("left", "right"):
        pairs = pairs.join(
            sides.toDF(*(f"{side}_{name}" for name in sides.columns)), f"{side}_family"
        )
    candidates = pairs.filter(
        "NOT (left_family = right_family AND left_in_core) AND NOT (left_is_loner AND right_is_loner)"
    )
    left_cells = candidates.withColumn(
        "left_part", F.explode(indices(F.col("left_n_cells")))
    )
    repartitioned = left_cells.repartition("left_family", "left_part", "right_family")
    cell_pairs = repartitioned.withColumn(
        "right_part", F.explode(indices(F.col("right_n_cells")))
    )
    return cell_pairs.select(cell_key("left"), cell_key("right")).filter(
        "left_cell <= right_cell"
    )
