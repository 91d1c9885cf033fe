"""Tests for CSV ingestion: line numbering, quality metrics, quarantine and landing tables."""

import gzip

import pytest

from eventimpact.quality.intake import ingest_feeds
from eventimpact.session import session_settings
from eventimpact.sources.feeds import TRAFFIC_FEED, WEATHER_FEED
from eventimpact.sources.landing import landed_path, read_landed, stage_and_land
from eventimpact.sources.lines import read_lines
from tests.comparison import assert_rows_equal


def write_csv(path, feed, *records):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([",".join(feed.header), *records]))


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "long 1+1%.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 3001))
    )
    (tmp_path / "dos.csv.gz").write_bytes(gzip.compress(b"head\r\n\r\nlast"))
    (tmp_path / "unix.csv").write_bytes(b"head\nstray\r\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_lines(spark, str(tmp_path))
        expected = [
            ("in/long 1+1%.csv", line_no, str(line_no)) for line_no in range(1, 3001)
        ]
        expected += [
            ("dos.csv.gz", 1, "head"),
            ("dos.csv.gz", 2, ""),
            ("dos.csv.gz", 3, "last"),
        ]
        assert_rows_equal(
            lines_df.drop("line_id"),
            [*expected, ("unix.csv", 1, "head"), ("unix.csv", 2, "stray\r")],
        )


def test_ingestion_reports_metrics_quarantines_invalid_records_and_lands_valid_ones(
    spark, tmp_path
):
    write_csv(
        tmp_path / "traffic" / "a.csv",
        TRAFFIC_FEED,
        "T-1,Accident,4,,2021-01-01 10:00:00,,,Aville,S1",
        'T-2,Accident,"high",,01/02/2021 10:00,,,Aville,S1',
        "T-3,Accident, 3,,2021-01-01 10:00:00",
        "  ",
    )
    write_csv(tmp_path / "weather" / "only header.csv", WEATHER_FEED)
    messages, work_dir = [], str(tmp_path / "work")
    metrics_df = ingest_feeds(
        spark,
        str(tmp_path / "traffic"),
        str(tmp_path / "weather"),
        work_dir,
        messages.append,
    )

    assert_rows_equal(
        metrics_df.filter("file_name = 'a.csv'").drop("source", "file_name"),
        [
            ("type", 3, 2, "string", 0, 0, None),
            ("severity", 3, 2, "string", 0, 2, " 3"),
            ("start_time", 3, 2, "string", 0, 1, "01/02/2021 10:00"),
            ("end_time", 3, 2, "string", 3, 0, None),
            ("city", 3, 2, "string", 1, 0, None),
            ("state", 3, 2, "string", 1, 0, None),
        ],
    )
    assert (
        metrics_df.filter(
            "source = 'weather' AND file_name = 'only header.csv' AND records = 0"
        ).count()
        == 6
    )
    assert messages[0] == "traffic: 3 records, 2 of them quarantined"
    assert (
        sum(message.startswith("Warning: traffic file a.csv") for message in messages)
        == 2
    )
    quarantined_df = spark.read.parquet(f"{work_dir}/quarantine").select(
        "file_name", "line_no", "reason"
    )
    assert_rows_equal(
        quarantined_df, [("a.csv", 3, "bad_severity"), ("a.csv", 4, "bad_shape")]
    )
    assert_rows_equal(
        read_landed(spark, TRAFFIC_FEED, landed_path(work_dir, TRAFFIC_FEED)).select(
            "severity"
        ),
        [(4,)],
    )


def test_staging_preserves_raw_lines_and_rejects_mismatched_headers(spark, tmp_path):
    extra_field_record = 'T-1,"Accident",4,,,,,Aville,S1,one field too many'
    write_csv(tmp_path / "in" / "a.csv", TRAFFIC_FEED, extra_field_record)
    stage_and_land(
        spark, {TRAFFIC_FEED: str(tmp_path / "in")}, str(tmp_path / "work"), "run"
    )
    assert extra_field_record in "".join(
        path.read_text() for path in tmp_path.glob("work/staged/**/part-*")
    )

    write_csv(tmp_path / "in" / "b.csv", WEATHER_FEED)
    with pytest.raises(ValueError, match="has the header"):
        stage_and_land(
            spark, {TRAFFIC_FEED: str(tmp_path / "in")}, str(tmp_path / "other"), "run"
        )
