"""Low-rank factorization of a sparse matrix with far more columns than rows, such as a term-document matrix.

With grid partitioning, as in :mod:`.factorization`, a column with few entries would shuffle its vector to about one
tile per entry. Here each block holds whole columns. A task multiplies by the transposed block and then by the block,
so column vectors never leave that task. Each task takes as many blocks as it can while the vectors of their distinct
rows fit in memory, and each iteration shuffles only those row vectors.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.models.factorization import (
    along_principal_axes,
    principal_axes,
    random_vector,
)
from fitloom.models.tiles import Tiles, store_pieces
from fitloom.storage import truncate_lineage, materialize, store

# A block may need one vector per entry. It exceeds this limit only if a single column has a very large number of entries.
VALUES_PER_BLOCK = 2**24


@dataclass(frozen=True)
class ColumnBlocks:
    """A matrix partitioned by column into materialized ``blocks``, sized for vectors of dimension ``size``."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(cls, entries: DataFrame, size: int) -> "ColumnBlocks":
        """Build from ``row``, ``column`` and ``value`` entries. Keys must not be null; missing entries are zero."""
        if size < 1:
            raise ValueError("The size must be positive.")
        entries = store(entries.select("row", "column", F.col("value").cast("double")))
        n_blocks = max(math.ceil(entries.count() * size / VALUES_PER_BLOCK), 1)
        return cls(
            store_pieces(
                entries.withColumn("tile", F.pmod(F.xxhash64("column"), n_blocks)),
                whole=True,
            ),
            size,
        )

    def row_vectors(
        self,
        n_iterations: int,
        power: float = 1.0,
        seed: int = 0,
        n_oversamples: int = 10,
    ) -> DataFrame:
        """Compute a ``vector`` for each distinct row ``key`` by subspace iteration from a random initialization.

        The vectors converge to the leading left singular vectors, scaled by the singular values raised to ``power``.
        Dimensions beyond the rank of the matrix are zero. The trailing dimensions converge slowly, so ``n_oversamples``
        extra dimensions are computed and then dropped (Halko et al., 2011).
        """
        if n_iterations < 1:
            raise ValueError("The number of rounds must be positive.")
        width = self.size + n_oversamples
        with self._tiles() as tiles:
            keys = tiles.keys("row").select("key").distinct()
            vectors = materialize(keys.withColumn("vector", random_vector(width, seed)))
            for iteration in range(n_iterations):
                vectors = truncate_lineage(
                    tiles.times(
                        vectors, principal_axes(vectors, width, 0.0), "row", "row"
                    ),
                    iteration,
                )
        # Each iteration multiplies by the matrix twice, which squares the singular values.
        return along_principal_axes(vectors, width, power / 2).withColumn(
            "vector", F.slice("vector", 1, self.size)
        )

    def column_vectors(self, row_vectors: DataFrame) -> DataFrame:
        """Return each distinct column ``key`` with the value-weighted sum of its rows' vectors, where available."""
        return self._tiles().to_whole_columns(row_vectors, self.size)

    def _tiles(self) -> Tiles:
        """Assign the blocks round-robin to one task per core, using more tasks if any would need too many vectors."""
        n_blocks = max(self.blocks.count(), 1)
        n_tiles = min(
            self.blocks.sparkSession.sparkContext.defaultParallelism, n_blocks
        )
        while n_tiles < n_blocks:
            keys = self.blocks.select(
                (F.col("tile") % n_tiles).alias("task"),
                F.explode("row_keys").alias("key"),
            )
            (max_keys_per_task,) = (
                keys.groupBy("task")
                .agg(F.approx_count_distinct("key").alias("n"))
                .agg(F.max("n"))
                .first()
            )
            if max_keys_per_task * self.size <= VALUES_PER_BLOCK:
                break
            n_tiles = min(
                n_tiles * math.ceil(max_keys_per_task * self.size / VALUES_PER_BLOCK),
                n_blocks,
            )
        return Tiles(self.blocks.withColumn("tile", F.col("tile") % n_tiles), n_tiles)
