"""End-to-end CLI tests, from ingesting synthetic CSV files to viewing results."""

import json

import pytest

from eventimpact import cli
from eventimpact.sources.feeds import TRAFFIC_FEED, WEATHER_FEED


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_run_then_view(tmp_path, capsys):
    records = {
        TRAFFIC_FEED: [
            "T-1,Accident,4,,2021-01-01 10:00:00,,,Aville,S1",
            "T-2,Accident,2,,2021-01-01 12:00:00,,,Aville,S1",
        ],
        WEATHER_FEED: [
            "W-1,Rain,Heavy,2021-01-01 09:00:00,2021-01-01 10:00:00,7,Aville,S1"
        ],
    }
    for feed, lines in records.items():
        (tmp_path / feed.name).write_text("\n".join([",".join(feed.header), *lines]))
    path_args = [
        f"--{name}={tmp_path / name}"
        for name in ("traffic", "weather", "work", "store")
    ]

    assert (
        cli.main(
            [
                "run",
                *path_args,
                "--cities",
                "Aville",
                "Bville",
                "--types=Accident",
                "--impact-cities=Aville",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "Landed 2 traffic records and 1 weather records." in stdout
    assert "Accident             2.000        No data      No data      4.000" in stdout
    assert "+2.000 ↑" in stdout
    assert stdout.endswith("Documents stored: 4\n")

    assert (
        cli.main(["view", str(tmp_path / "store"), "traffic_weather_analysis", "1"])
        == 0
    )
    document = json.loads(capsys.readouterr().out.partition("[1]")[2])
    assert (
        document["body"]["traffic_type_analysis"]["Accident"]["severity_difference"]
        == 2.0
    )

    assert cli.main(["view", str(tmp_path / "store"), "nothing"]) == 1
    assert "rain_proportion_analysis" in capsys.readouterr().err


def test_intake_then_report_joined_on_city_and_state(spark, tmp_path, capsys):
    records = {
        TRAFFIC_FEED: [
            "T-1,Accident,4,,2021-01-01 10:00:00,,,Aville,S1",
            "T-2,Accident,1,,2021-01-01 10:00:00,,,Aville,S2",
            "T-3,Accident,2,,noon,,,Aville,S1",
        ],
        WEATHER_FEED: [
            "W-1,Rain,Heavy,2021-01-01 09:00:00,2021-01-01 10:00:00,7,Aville,S1"
        ],
    }
    for feed, lines in records.items():
        (tmp_path / feed.name).write_text("\n".join([",".join(feed.header), *lines]))
    assert (
        cli.main(
            [
                "intake",
                *(
                    f"--{name}={tmp_path / name}"
                    for name in ("traffic", "weather", "work")
                ),
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert (
        "traffic: 3 records, 1 of them quarantined" in stdout
        and "Severity int" in stdout
        and "'noon'" in stdout
    )

    options = [
        "--cities=Aville",
        "--types=Accident",
        "--match-on=city_state",
        f"--output={tmp_path / 'out'}",
    ]
    assert cli.main(["report", "city_report", str(tmp_path / "work"), *options]) == 0
    (row,) = spark.read.csv(str(tmp_path / "out"), header=True).collect()
    assert (row.no_weather_count, row.rain_count, row.severity_difference) == (
        "1",
        "1",
        "3.0",
    )


def test_nested_columns_are_exported_to_csv_as_json(spark, awkward_dir, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "city_documents",
                awkward_dir,
                f"--output={tmp_path / 'out'}",
                "--format=csv",
            ]
        )
        == 0
    )
    exported = spark.read.csv(str(tmp_path / "out"), header=True, escape='"').first()
    assert "Accident" in json.loads(exported.traffic_type_analysis)


def test_non_numeric_limit_raises_usage_error(tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["view", str(tmp_path), "any", "ten"])
    assert "whole number" in capsys.readouterr().err


def test_listed_query_can_be_exported(spark, awkward_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "source_row_counts" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "query",
                "source_row_counts",
                awkward_dir,
                f"--output={tmp_path / 'out'}",
                "--format=csv",
            ]
        )
        == 0
    )
    assert spark.read.csv(str(tmp_path / "out"), header=True).count() == 2
