"""Find neighbours in space and time by joining on grid cells."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from eventimpact.operators.joins import join_in_buckets
from eventimpact.scratch import materialize


@dataclass(frozen=True)
class Grid:
    """A regular grid with per-axis cell sizes in ``sides``. Cell indices are stored in ``<name>_<axis>`` columns."""

    name: str
    sides: Mapping[str, float]

    @property
    def columns(self) -> list[str]:
        """The columns that identify a cell."""
        return [f"{self.name}_{axis}" for axis in self.sides]

    def cell_of(self, template: str = "{}") -> list[Column]:
        """Return the cell index expressions. Formatting ``template`` with an axis gives its coordinate column."""
        return [
            F.expr(self._index(axis, template.format(axis))).alias(
                f"{self.name}_{axis}"
            )
            for axis in self.sides
        ]

    def place(self, df: DataFrame, template: str = "{}") -> DataFrame:
        """Add the cell index columns for each row's coordinates."""
        return df.select("*", *self.cell_of(template))

    def spread(self, df: DataFrame, bounds: Mapping[str, tuple[str, str]]) -> DataFrame:
        """Explode each row into one row per cell overlapping ``bounds``, a (min, max) SQL expression pair per axis."""
        for axis, (low, high) in bounds.items():
            cells_sql = f"explode(sequence({self._index(axis, low)}, {self._index(axis, high)}))"
            df = df.withColumn(f"{self.name}_{axis}", F.expr(cells_sql))
        return df

    def _index(self, axis: str, coord_sql: str) -> str:
        return f"floor(({coord_sql}) / {float(self.sides[axis])!r}D)"


@dataclass(frozen=True)
class CellLimits:
    """Skew thresholds: cells with over ``crowded_above`` members are split into blocks of about ``block_rows`` rows."""

    crowded_above: int = 1024
    block_rows: int = 200_000


@dataclass(frozen=True)
class CellSearch:
    """A neighbour search within each probe's ``cell`` that returns partial results for the caller to aggregate.

    Sparse cells have a bounded number of members and are joined pairwise: each pair matching ``is_near``
    yields a row with the ``answer`` columns. In dense cells both sides are salted into blocks, and
    ``in_block`` computes equivalent results for each pair of probe and member blocks using a tree search.
    For existence checks, set ``stop_at_first`` to use a left semi join in sparse cells.
    """

    cell: Sequence[str]
    is_near: str
    answer: Sequence[str]
    in_block: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]
    limits: CellLimits
    stop_at_first: bool = False

    def run(
        self, probes: DataFrame, members: DataFrame, *, broadcast: bool = False
    ) -> DataFrame:
        """Run the search. Rows on each side must be distinct. Set ``broadcast`` only if ``members`` is known to fit."""
        cell_cols = list(self.cell)
        cell_counts = members.groupBy(*cell_cols).count()
        dense_cells = materialize(
            cell_counts.where(F.col("count") > self.limits.crowded_above),
            "crowded-cells",
        )

        def join_pairwise(candidates: DataFrame) -> DataFrame:
            how = "left_semi" if self.stop_at_first else "inner"
            pairs = join_in_buckets(
                probes,
                candidates,
                cell_cols,
                self.is_near,
                how=how,
                broadcast=broadcast,
            )
            return pairs.select(*self.answer)

        if dense_cells.isEmpty():
            return join_pairwise(members)
        sparse_results = join_pairwise(
            members.join(dense_cells, cell_cols, "left_anti")
        )

        num_blocks = F.ceil(F.col("count") / self.limits.block_rows)
        probe_blocks = (
            probes.groupBy(*cell_cols)
            .count()
            .select(*cell_cols, num_blocks.alias("_probe_blocks"))
        )
        block_counts = materialize(
            dense_cells.select(*cell_cols, num_blocks.alias("_member_blocks")).join(
                probe_blocks, cell_cols
            ),
            "blocks",
        )
        block_pairs = self._salted(
            probes, block_counts, "_probe_block", "_member_block"
        ).cogroup(self._salted(members, block_counts, "_member_block", "_probe_block"))
        in_block = self.in_block

        def search_block_pair(
            probe_block: pd.DataFrame, member_block: pd.DataFrame
        ) -> pd.DataFrame:
            return (
                pd.DataFrame()
                if probe_block.empty or member_block.empty
                else in_block(probe_block, member_block)
            )

        return sparse_results.unionByName(
            block_pairs.applyInPandas(search_block_pair, sparse_results.schema)
        )

    def _salted(
        self,
        df: DataFrame,
        block_counts: DataFrame,
        block_col: str,
        other_block_col: str,
    ) -> GroupedData:
        """Hash each dense cell's rows into blocks and replicate them for every block on the other side."""
        salted = (
            df.withColumn("_salt", F.xxhash64(*df.columns))
            .join(block_counts, list(self.cell))
            .withColumn(block_col, F.expr(f"pmod(_salt, {block_col}s)"))
            .withColumn(
                other_block_col,
                F.expr(f"explode(sequence(0L, {other_block_col}s - 1))"),
            )
        )
        # toDF assigns new attribute ids, avoiding ambiguous columns when both sides share the same lineage.
        return salted.toDF(*salted.columns).groupBy(
            *self.cell, "_probe_block", "_member_block"
        )
