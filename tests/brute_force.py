"""Brute-force DuckDB reference that matches each traffic report to the rain at its start time."""

import pandas as pd

from tests.comparison import connect_duckdb


def load_traffic_with_rain(data_dir: str) -> pd.DataFrame:
    """Return every traffic row with ``condition``, ``wet``, ``minutes`` and ``is_current`` (true once per event)."""
    with connect_duckdb(data_dir) as connection:
        return (
            connection.sql("""
            SELECT t.* EXCLUDE (description), coalesce((
                SELECT ['Unknown', 'Light', 'Moderate', 'Heavy'][
                    1 + max(coalesce(list_position(['Light', 'Moderate', 'Heavy'], w.severity), 0))]
                FROM weather_events w
                WHERE w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
            ), 'Dry') AS condition,
            (epoch_us(end_time) - epoch_us(start_time)) / 60e6 AS minutes,
            row_number() OVER (PARTITION BY event_id ORDER BY reported_at DESC) = 1 AS is_current
            FROM traffic_events t
            """)
            .project(
                "* REPLACE (severity::DOUBLE AS severity), condition <> 'Dry' AS wet"
            )
            .df()
        )
