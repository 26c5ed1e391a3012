"""Exact Jaccard similarity join on word shingles, by partitioning the shingle universe (Deng, Li, Wen and Feng, 2015).

Two similar sets differ in at most ``H`` shingles. Shingles are hashed into segments, and each set assigns every segment
a probe level: skip it (0), look for an exact match (1), or look for a match that differs by at most one shingle (2).
If the levels sum to more than ``H``, the pigeonhole principle guarantees that every similar set is found.

1. :mod:`.screening` merges identical sets and prunes those that could probe enough using only unshared segments.
2. :mod:`.probing` indexes the remaining segments and their one-deletion neighbourhoods, picks the cheapest probe
   allocation for each set, and determines which groups of documents contain candidate pairs.
3. :mod:`.verification` compares the actual shingles of each such pair of groups.

No step materializes a row per document pair.
"""

from fitloom.llm.jaccard.join import drop_near_duplicates, find_near_duplicates

__all__ = ["drop_near_duplicates", "find_near_duplicates"]
