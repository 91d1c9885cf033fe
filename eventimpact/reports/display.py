"""Render the reports as fixed-width text tables, one per city."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventimpact.functions.formatting import pad_right, rounded_percent, rounded_ratio
from eventimpact.reports.severity import IMPACT_BANDS, direction
from eventimpact.reports.tally import INTENSITIES, RAIN_BANDS, band_mean_severity

NO_DATA = "No data"
_TYPE_HEADING = "Traffic Type"
_TYPE_WIDTH = 20


@dataclass(frozen=True)
class TextTable:
    """A text table with one line per traffic type and ``cells`` computed from the output of ``build_report_grid``."""

    title: str
    headings: Sequence[str]
    cell_width: int
    cells: Callable[[], list[Column]]
    needs_traffic: bool = False

    def line(self) -> Column:
        """Return an expression that formats a grid row as a fixed-width line."""
        cells = [
            pad_right(F.coalesce(cell, F.lit(NO_DATA)), self.cell_width)
            for cell in self.cells()
        ]
        return F.concat_ws(" ", pad_right(F.col("type"), _TYPE_WIDTH), *cells)

    def lines(self, grid: DataFrame) -> DataFrame:
        """Filter the grid to the configured traffic types and add the formatted ``line`` column."""
        return grid.filter("type IS NOT NULL").withColumn("line", self.line())

    def render(self, grid: DataFrame, cities: Sequence[str]) -> Iterator[str]:
        """Render the table for each city, in the order of ``cities``."""
        return render_tables(grid, {self: cities})

    def text(
        self, city: str, traffic_events: int, rain_events: int, lines: Iterable[str]
    ) -> str:
        """Format one city's table with its caption and heading."""
        caption = f"{city}: {self.title} ({traffic_events:,} traffic reports, {rain_events:,} rain reports)"
        heading = " ".join(
            [
                _TYPE_HEADING.ljust(_TYPE_WIDTH),
                *(name.ljust(self.cell_width) for name in self.headings),
            ]
        )
        return "\n".join([caption, heading, "-" * len(heading), *lines, ""])


def render_tables(
    grid: DataFrame, cities_by_table: Mapping[TextTable, Sequence[str]]
) -> Iterator[str]:
    """Render each table for its cities, in the given order. The grid is small and is collected to the driver once."""
    lines = F.array(*(table.line() for table in cities_by_table)).alias("lines")
    formatted = grid.filter("type IS NOT NULL").select(
        "city", "traffic_events", "weather_events", "type_no", lines
    )
    rows = formatted.collect()
    for table_index, (table, cities) in enumerate(cities_by_table.items()):
        table_rows = [
            row
            for row in rows
            if row.city in cities and (row.traffic_events or not table.needs_traffic)
        ]
        table_rows.sort(key=lambda row: (cities.index(row.city), row.type_no))
        for caption_fields, city_rows in groupby(table_rows, key=lambda row: row[:3]):
            yield table.text(
                *caption_fields, (row.lines[table_index] for row in city_rows)
            )


def _format_mean(band: str) -> Column:
    return rounded_ratio(f"{band}_sum", f"{band}_rated", 3).cast("string")


def _impact_cells() -> list[Column]:
    return [_format_mean(band) for band in IMPACT_BANDS]


def _share_cells() -> list[Column]:
    shares = (rounded_percent(f"{band}_count", "rain_count") for band in INTENSITIES)
    return [F.concat(share.cast("string"), F.lit("%")) for share in shares]


def _comparison_cells() -> list[Column]:
    mean_cells = [
        F.concat(_format_mean(band), F.expr(f"concat(' (n=', {band}_count, ')')"))
        for band in RAIN_BANDS
    ]
    dry_mean, wet_mean = (
        band_mean_severity(band, zero_is_missing=True) for band in RAIN_BANDS
    )
    difference = wet_mean - dry_mean
    difference_cell = F.concat(
        F.format_string("%+.3f", difference), direction(difference, up=" ↑", down=" ↓")
    )
    return [*mean_cells, F.when(difference.isNotNull(), difference_cell)]


IMPACT_TABLE = TextTable(
    "mean severity by rain intensity",
    ("No Weather", "Light Rain", "Mod Rain", "Heavy Rain"),
    12,
    _impact_cells,
)
RAIN_SHARE_TABLE = TextTable(
    "share of rainy events by intensity",
    ("Light Rain", "Moderate Rain", "Heavy Rain"),
    15,
    _share_cells,
)
COMPARISON_TABLE = TextTable(
    "mean severity with and without rain",
    ("No Weather", "Rain", "Difference"),
    20,
    _comparison_cells,
    needs_traffic=True,
)
