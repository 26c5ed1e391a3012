"""Per-tile computation: compare the exact shingle sets of two cells (blocks) of documents."""

import numpy as np
import pyarrow as pa

from fitloom.llm.jaccard.segments import JaccardSimilarity
from fitloom.llm.jaccard.shingles import ShingleSets, numbered_shingles
from fitloom.llm.text_arrays import group_ids, group_sums

MAX_MATRIX_ELEMENTS = 2**22


def link_cells(
    similarity: JaccardSimilarity, left: pa.StructArray, right: pa.StructArray | None
) -> np.ndarray:
    """Return three rows: linked document ids, their component roots (minimum ids) and link counts within the tile.

    If ``right`` is None, the left cell is compared with itself.
    """
    doc_ids, texts, copies, in_home_band = (
        left if right is None else pa.concat_arrays([left, right])
    ).flatten()
    doc_ids, copies, in_home_band = (
        column.to_numpy(zero_copy_only=False)
        for column in (doc_ids, copies, in_home_band)
    )
    rows = slice(0, len(left))
    columns = slice(0 if right is None else len(left), len(doc_ids))
    sets = numbered_shingles(texts, similarity.width)
    sizes = np.diff(sets.bounds)

    adjacency = np.zeros((len(doc_ids), len(doc_ids)), bool)
    adjacency[rows, columns] = similarity.links(
        _intersection_sizes(sets, rows, columns), sizes[rows, None] + sizes[columns]
    )
    # Skip pairs where both documents are outside their home band, since they are already compared there.
    adjacency = (adjacency | adjacency.T) & (in_home_band[:, None] | in_home_band)
    np.fill_diagonal(adjacency, False)
    n_links = adjacency @ copies
    return np.array([doc_ids, _component_roots(doc_ids, adjacency), n_links])[
        :, n_links > 0
    ]


def is_near_consensus(
    similarity: JaccardSimilarity, cell: pa.StructArray, sample: pa.StructArray
) -> np.ndarray:
    """Flag the documents in a cell that are guaranteed to link to every other document flagged by the same sample.

    Let the consensus P be the shingles found in a majority of the sample. Any sets A and B share at least
    ``|A & P| + |B & P| - |P|`` shingles. Both this lower bound and the overlap required for a link are sums of one term
    in A and one in B, so if the bound is sufficient for (A, A) and for (B, B), it is also sufficient for (A, B).
    """
    sets = numbered_shingles(
        pa.concat_arrays([cell, sample]).field("text"), similarity.width
    )
    bounds = sets.bounds[: len(cell) + 1]
    in_consensus = 2 * np.bincount(
        sets.members[bounds[-1] :], minlength=len(sets.members)
    ) > len(sample)
    consensus_overlaps = group_sums(in_consensus[sets.members[: bounds[-1]]], bounds)
    return similarity.links(
        2 * consensus_overlaps - in_consensus.sum(), 2 * np.diff(bounds)
    )


def _intersection_sizes(sets: ShingleSets, rows: slice, columns: slice) -> np.ndarray:
    """Compute intersection sizes between different sets, using only the shingles that occur in more than one set."""
    is_shared = np.bincount(sets.members) > 1
    shared_mask = is_shared[sets.members]
    set_ids = group_ids(sets.bounds)[shared_mask]
    shingle_ids = (np.cumsum(is_shared) - 1)[sets.members[shared_mask]]
    n_sets = len(sets.bounds) - 1
    n_shared = int(is_shared.sum())
    overlaps = np.zeros(
        (rows.stop - rows.start, columns.stop - columns.start), np.int64
    )
    for start in range(0, n_shared, chunk_size := MAX_MATRIX_ELEMENTS // n_sets):
        in_chunk = (shingle_ids >= start) & (shingle_ids < start + chunk_size)
        incidence = np.zeros((n_sets, min(chunk_size, n_shared - start)), np.float32)
        incidence[set_ids[in_chunk], shingle_ids[in_chunk] - start] = 1
        overlaps += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return overlaps


def _component_roots(doc_ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    roots = doc_ids.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(doc_ids):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = doc_ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
