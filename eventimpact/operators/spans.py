"""Interval helpers, and time bins that distribute one key's intervals across many tasks.

A *span* is a row holding the closed interval [``span_start``, ``span_end``] in epoch microseconds.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventimpact.functions.clock import DAY, time_bin_sql, to_epoch_micros


@dataclass(frozen=True)
class CyclicTimeBins:
    """Time bins of ``width`` microseconds whose slot (bin number modulo ``slots``) is stored in ``column``.

    The modulo limits a span of any length, even one that ends in the year 9999, to at most ``slots``
    rows. Bins a full cycle apart share a slot, which adds comparisons but does not affect correctness.
    ``width`` and ``slots`` are integers, or SQL expressions if they vary by row.
    """

    column: str
    width: int | str
    slots: int | str

    def place(self, points: DataFrame, time_col: str) -> DataFrame:
        """Add the slot that contains each row's ``time_col``."""
        return points.withColumn(
            self.column, self._slot_of(time_bin_sql(time_col, self.width))
        )

    def spread(self, spans: DataFrame) -> DataFrame:
        """Explode each span into one row per slot that it overlaps, leaving its bounds unchanged."""
        return self._with_bins(spans).withColumn(
            self.column, self._slot_of(self.column)
        )

    def cut(self, spans: DataFrame) -> DataFrame:
        """Split spans at bin boundaries into one *fragment* per slot.

        If a span wraps around the cycle, its fragment extends from its first bin in the slot to its last.
        """
        first_bin = self.column
        num_cycles = (
            f"(({time_bin_sql('span_end', self.width)} - {first_bin}) DIV {self.slots})"
        )
        last_bin = f"({first_bin} + {num_cycles} * {self.slots})"
        return self._with_bins(spans).withColumns(
            {
                "span_start": F.expr(
                    f"greatest(span_start, {first_bin} * {self.width})"
                ),
                "span_end": F.expr(
                    f"least(span_end, ({last_bin} + 1) * {self.width} - 1)"
                ),
                self.column: self._slot_of(first_bin),
            }
        )

    def time_in_slot(self, start: str, end: str) -> Column:
        """Return how many microseconds of [``start``, ``end``) fall in the bins of the row's slot."""
        cycle_length = f"({self.width} * {self.slots})"

        def cumulative_time(time_expr: str) -> Column:
            offset = f"{time_expr} - {self.column} * {self.width}"
            time_in_last_cycle = f"least(pmod({offset}, {cycle_length}), {self.width})"
            return F.expr(
                f"{time_bin_sql(offset, cycle_length)} * {self.width} + {time_in_last_cycle}"
            )

        return cumulative_time(end) - cumulative_time(start)

    def _with_bins(self, spans: DataFrame) -> DataFrame:
        first_bin = time_bin_sql("span_start", self.width)
        last_bin = time_bin_sql("span_end", self.width)
        bins_sql = f"explode(sequence({first_bin}, least({last_bin}, {first_bin} + {self.slots} - 1)))"
        return spans.withColumn(self.column, F.expr(bins_sql))

    def _slot_of(self, bin_number: str) -> Column:
        return F.expr(f"pmod({bin_number}, {self.slots})")


# One cycle covers more than five years.
DAY_BINS = CyclicTimeBins("day_slot", DAY, slots=2048)


def to_spans(
    intervals: DataFrame, start: str = "start_time", end: str = "end_time"
) -> DataFrame:
    """Add span columns, dropping intervals that are inverted or have a null bound."""
    valid_intervals = intervals.filter(f"{start} <= {end}")
    return valid_intervals.withColumns(
        {"span_start": to_epoch_micros(start), "span_end": to_epoch_micros(end)}
    )


def to_half_open_spans(spans: DataFrame) -> DataFrame:
    """Treat each span's end as exclusive, dropping zero-length spans."""
    return spans.filter("span_start < span_end").withColumn(
        "span_end", F.col("span_end") - 1
    )


def explode_span_edges(
    spans: DataFrame, columns: Sequence[str], weights: Mapping[str, str]
) -> DataFrame:
    """Emit two rows per span: its weights ``at`` its start, and its negated weights just after its end.

    ``weights`` maps output column names to SQL expressions; a boolean expression counts as 1 or 0.
    """
    edges_sql = "inline(array(struct(span_start AS at, 1 AS _edge), struct(span_end + 1 AS at, -1 AS _edge)))"
    signed_weights = [
        f"_edge * CAST({weight} AS INT) AS {name}" for name, weight in weights.items()
    ]
    return spans.selectExpr("*", edges_sql).selectExpr(*columns, "at", *signed_weights)
