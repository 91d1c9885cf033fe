"""Tests for staging, landing, validation and the versioned table. CSV lines are synthetic, some intentionally corrupt."""

import gzip
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from eventimpact.quality.csv_checks import quarantine_invalid_records
from eventimpact.scratch import materialize, new_scratch_path, temporary_scratch
from eventimpact.session import session_settings
from eventimpact.sources import files
from eventimpact.sources.feeds import TRAFFIC_FEED, WEATHER_FEED, write_lines_as_csv
from eventimpact.sources.landing import land, stage_and_land
from eventimpact.sources.staging import stage_if_absent, find_staged_copy
from eventimpact.sources.tables import read_with_schema
from eventimpact.sources.versioned_table import VersionedTable
from tests.comparison import assert_rows_equal
from tests.made_up import make_csv_lines, frame, traffic, write_tables

START = datetime(2021, 3, 14, 2, 30)
END = datetime(2021, 3, 14, 4)
VALID_LINE = f'T-1,Accident,2,"slow, ""very""",{START},{END},Main St, Aville ,01'
VALID_ROW = ("Accident", 2, START, END, " Aville ", "01")
ALLOW_CORE_SETTINGS = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}


def test_staging_rewrites_incomplete_copy_and_reuses_complete_copy(spark, tmp_path):
    target = str(tmp_path / "missing" / "base" / "traffic")

    def write_then_fail(path):
        spark.range(100, 103).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        stage_if_absent(spark, target, write_then_fail, "first")
    assert find_staged_copy(spark, target) is None

    staged_copy = stage_if_absent(spark, target, spark.range(2).write.parquet, "second")
    assert stage_if_absent(spark, target, write_then_fail, "third") == staged_copy
    assert staged_copy.run_id == "second"
    assert_rows_equal(spark.read.parquet(staged_copy.path), [(0,), (1,)])
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        == 2
    )


def test_existing_marker_is_not_overwritten(spark, tmp_path):
    marker_path = str(tmp_path / "marker.json")
    files.write_marker(spark, marker_path, {"é": 1})
    with pytest.raises(FileExistsError):
        files.write_marker(spark, marker_path, {"é": 2})
    assert files.read_marker(spark, marker_path) == {"é": 1}


def test_csv_part_files_preserve_order_and_each_include_header(spark, tmp_path):
    records = [f"T-{i},Accident" for i in range(25)]
    lines_df = frame(
        spark, "traffic_lines", *reversed(make_csv_lines(TRAFFIC_FEED, records))
    )
    write_lines_as_csv(
        lines_df.repartitionByRange(3, "line_no"), TRAFFIC_FEED, str(tmp_path)
    )
    parts = [path.read_text().splitlines() for path in sorted(tmp_path.rglob("part-*"))]
    assert [part[0] for part in parts] == [",".join(TRAFFIC_FEED.header)] * 3
    assert [line for part in parts for line in part[1:]] == records


def test_landing_is_idempotent_and_writes_snappy_parquet_partitioned_by_state(
    spark, tmp_path
):
    records = [
        VALID_LINE,
        VALID_LINE,
        "",
        "   ",
        "T-2,Event,high,,2021-02-30 10:00:00",
        'T-3,Event,1,"never closed',
    ]
    write_tables(tmp_path, traffic_lines=make_csv_lines(TRAFFIC_FEED, records))
    sources = {TRAFFIC_FEED: str(tmp_path / "traffic_lines.parquet")}
    for run_id in ("first", "second"):
        (landed_df,) = stage_and_land(spark, sources, str(tmp_path / "work"), run_id)
        assert_rows_equal(
            landed_df,
            [VALID_ROW, VALID_ROW, ("Event", *[None] * 5), ("Event", 1, *[None] * 4)],
        )
    (part_file,) = (tmp_path / "work" / "traffic_parquet" / "state=01").glob("part-*")
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "SNAPPY"


def test_landing_reads_gzipped_crlf_csv_and_resolves_columns_by_name(spark, tmp_path):
    header = "State,TMC,City,EndTime(UTC),StartTime(UTC),Description,Severity,Type"
    source = tmp_path / "traffic.csv.gz"
    source.write_bytes(
        gzip.compress(
            f'{header}\r\n01,201, Aville ,{END},{START},"a,""b",2,Accident\r\n'.encode()
        )
    )
    (landed_df,) = stage_and_land(
        spark, {TRAFFIC_FEED: str(source)}, str(tmp_path / "work"), "run"
    )
    assert_rows_equal(landed_df, [VALID_ROW])


def test_reading_file_from_wrong_feed_raises(spark, tmp_path):
    (tmp_path / "weather.csv").write_text(
        ",".join(WEATHER_FEED.header) + "\nW-1,Rain\n"
    )
    with pytest.raises(Exception, match="weather.csv"):
        TRAFFIC_FEED.read(spark.read, str(tmp_path)).collect()


def test_landing_refuses_to_overwrite_unrelated_files(traffic_of, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        land(traffic_of(traffic("10:00")), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_records_are_accepted_or_quarantined_with_first_failure_reason(spark, tmp_path):
    expected_reasons = {
        f'T-2,Accident,high,say "hi",{START},{END},,Aville,S1': "bad_shape",
        f"T-3,Accident,high,,soon,{END},,Aville,S1": "bad_severity",
        f"T-4,,2,,soon,{END},,Aville,S1": "bad_time",
        f'T-5,Accident,2,,{END},{START},,"",S1': "missing_value",
        f"T-6,Accident,,,{END},{START},,Aville,": "inverted",
    }
    lines_df = frame(
        spark,
        "traffic_lines",
        *make_csv_lines(TRAFFIC_FEED, [VALID_LINE, " ", *expected_reasons]),
    )
    assert_rows_equal(
        quarantine_invalid_records({TRAFFIC_FEED: lines_df}, str(tmp_path)).select(
            "line", "reason"
        ),
        expected_reasons.items(),
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "accepted_traffic")), [VALID_ROW]
    )


def test_read_with_schema_casts_wider_integers_and_tz_aware_timestamps(spark, tmp_path):
    path = str(tmp_path / "table.parquet")
    pq.write_table(
        pa.table({"extra": ["x"], "n": [7], "t": [START.replace(tzinfo=UTC)]}), path
    )
    df = read_with_schema(spark, path, "n int, t timestamp_ntz")
    assert df.dtypes == [("n", "int"), ("t", "timestamp_ntz")]
    assert_rows_equal(df, [(7, START)])


def test_scratch_paths_use_checkpoint_dir_and_require_it_on_clusters(spark):
    with session_settings(spark, ALLOW_CORE_SETTINGS):
        with session_settings(spark, {"spark.checkpoint.dir": "hdfs:///shared/"}):
            assert new_scratch_path(spark, "x").startswith(
                "hdfs:///shared/eventimpact-x-"
            )
        with session_settings(
            spark, {"spark.checkpoint.dir": "", "spark.master": "yarn"}
        ):
            with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
                new_scratch_path(spark, "x")


def test_temporary_scratch_cleans_up_only_its_own_tables(spark, tmp_path):
    checkpoint_settings = {"spark.checkpoint.dir": str(tmp_path)}
    with session_settings(spark, ALLOW_CORE_SETTINGS), session_settings(
        spark, checkpoint_settings
    ):
        retained_df = materialize(spark.range(2), "kept")
        with pytest.raises(InterruptedError), temporary_scratch(spark):
            assert materialize(spark.range(3), "passing").count() == 3
            raise InterruptedError
    assert len(list(tmp_path.iterdir())) == 1
    assert retained_df.count() == 2


class TestVersionedTable:
    SCHEMA = "part string, id int"

    @pytest.fixture
    def table(self, spark, tmp_path):
        return VersionedTable(spark, str(tmp_path), self.SCHEMA, partition_by="part")

    def rows(self, table, *rows):
        return table.spark.createDataFrame(rows, self.SCHEMA)

    def test_starts_empty(self, table):
        assert table.read().dtypes == [("part", "string"), ("id", "int")]
        assert table.read().isEmpty()

    def test_replaces_and_clears_only_specified_partitions(self, table):
        table.replace(
            self.rows(
                table,
                ("kept", 1),
                ("a/b=%20+é", 2),
                ("emptied", 3),
                (None, 4),
                ("01", 5),
            )
        )
        unchanged_files = [
            name for name in table.read().inputFiles() if "part=kept" in name
        ]
        table.replace_partitions(
            self.rows(table, ("a/b=%20+é", 6), ("1", 7)),
            emptied=["emptied", None],
            note=[1],
        )
        assert_rows_equal(
            table.read(), [("kept", 1), ("01", 5), ("a/b=%20+é", 6), ("1", 7)]
        )
        assert [
            name for name in table.read().inputFiles() if "part=kept" in name
        ] == unchanged_files
        assert table.note == [1]

    def test_failed_write_preserves_previous_version(self, table):
        table.replace(self.rows(table, ("a", 1)))
        failing_df = self.rows(table, ("a", 2), ("b", 3)).selectExpr(
            "part", "IF(id = 3, raise_error('lost'), id) AS id"
        )
        with pytest.raises(PySparkException):
            table.replace_partitions(failing_df)
        assert_rows_equal(table.read(), [("a", 1)])

    def test_upsert_is_idempotent_and_superseded_folders_are_listed(self, table):
        table.upsert(self.rows(table, ("a", 1), ("a", 2)), ["id"])
        for _ in range(2):
            table.upsert(self.rows(table, ("a", 2), ("b", 3)), ["id"])
        assert_rows_equal(table.read(), [("a", 1), ("a", 2), ("b", 3)])
        superseded = [Path(folder).name for folder in table.superseded_folders()]
        assert len(superseded) == 2
        assert not any(
            name in path for name in superseded for path in table.read().inputFiles()
        )
