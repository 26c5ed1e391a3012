"""Distributed training and inference for decision trees stored as a table of nodes.

See :mod:`fitloom.models.forests` for the public API.

Each node has a ``tree_no``, a ``node_no`` (0 for the root), the number of sampled rows that reach it (``n_rows``) and
their ``value``. An internal node routes a row to ``left_no`` if its ``feature`` is at most ``threshold``, and to
``left_no + 1`` otherwise. Nodes too large for a single task form the top of the tree (the crown). Each subtree below
the crown is a ``part`` identified by its root node. Part 0 holds the crown, or the whole tree if it has no crown.
"""
