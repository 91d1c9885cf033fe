"""Generate random tables that cover the edge cases allowed in the input data.

All data is synthetic, including the corrupted CSV lines and JSON bodies.
"""

import json
from datetime import datetime, timedelta
from random import Random

from eventimpact.sources.feeds import TRAFFIC_FEED, WEATHER_FEED, Feed
from eventimpact.store.routing import ROUTES
from tests.made_up import Record, document, make_csv_lines

# Near a daylight-saving gap, two month ends (one of them the delivery cutoff), and the Unix epoch.
BASE_TIMESTAMPS = (
    [datetime(2020, 3, 7, 12)] * 2
    + [datetime(2020, 2, 29)]
    + [datetime(2020, 11, 30)] * 4
)
BASE_TIMESTAMPS += [datetime(1969, 12, 31)]
CITIES = (
    ["Aville"] * 9
    + ["Bville"] * 3
    + [" Aville", "aville", "Café", "Café", "\U0001f327", "￮", "", None]
)
STATES = ["S1"] * 6 + ["S2", "01", "a/b=c%20", " S1", "ÑM", "", None]
TRAFFIC_TYPES = (
    ["Accident"] * 5
    + ["Congestion"] * 5
    + ["Event", "Debris", "accident", "None", "", None]
)
WEATHER_TYPES = ["Rain"] * 8 + ["Fog", "rain", "Rain ", "No Weather Event", None]
INTENSITIES = ["Light", "Light", "Moderate", "Heavy", "UNK", "heavy", None]
TIME_ZONES = ["America/New_York"] * 4 + [
    "Asia/Kathmandu",
    "UTC",
    "EST",
    "ROC",
    "PST",
    "+01:00",
    "utc",
    "unknown",
    "",
    None,
]

# A town, the date line, a pole, and the area around (0, 0), the sentinel for an unknown location.
BASE_COORDINATES = [(40.0, -74.0)] * 5 + [(-16.5, 180.0), (90.0, 0.0), (0.0, 0.0)]
INVALID_COORDINATES = [
    (0.0, 0.0),
    (999.0, 5.0),
    (None, 5.0),
    (5.0, None),
    (float("nan"), 5.0),
    (5.0, float("-inf")),
]

EDGE_CASE_FIELDS = [
    "",
    '""',
    "high",
    " 2",
    "+3",
    "007",
    "2.5",
    "3000000000",
    "9" * 25,
    "2021-02-30 10:00:00",
]
EDGE_CASE_FIELDS += [
    "2021-01-05",
    "2021-01-05T10:00:00",
    "2021-01-05 24:00:00",
    " 2021-01-05 10:00:00",
    '"a, ""b"""',
    "\\",
]
EDGE_CASE_BODIES = [
    None,
    "",
    "{}",
    " { } ",
    "[]",
    "null",
    '"text"',
    '[{"a": 1}]',
    '{"a": 1',
    '{"a": 1} x',
    "{'a': 1}",
]
EDGE_CASE_BODIES += [
    '{"a": 1}]',
    '{"a": 1},{"b": 2}',
    ' \n{"a": null} ',
    '{"traffic_type_analysis": [1]}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    """Generate edge-case rows for every data table, keyed by table name."""
    random = Random(seed)
    return {
        "traffic_events": _generate_reports(random, 900, _generate_traffic_report),
        "weather_events": _generate_reports(random, 220, _generate_weather_report)
        + _make_long_rain_events(),
        "traffic_lines": _lines(random, TRAFFIC_FEED),
        "weather_lines": _lines(random, WEATHER_FEED),
        "stored_documents": [
            _generate_document(random, doc_id) for doc_id in range(-5, 150)
        ],
        "incoming_documents": [
            _generate_document(random, doc_id) for doc_id in range(90)
        ],
    }


def generate_skewed_tables(seed: int) -> dict[str, list[Record]]:
    """Generate event tables where about a third of the rows fall in one city-hour and a third duplicate one report."""
    random = Random(seed)

    def add_skew(reports: list[Record], event_type: str) -> list[Record]:
        burst = []
        for event_id, report in enumerate(reports, start=1_000_000):
            start = BASE_TIMESTAMPS[3] + timedelta(
                hours=23.5, seconds=random.uniform(0, 3600)
            )
            times = {
                "start_time": start,
                "end_time": start + timedelta(seconds=random.expovariate(1 / 200)),
            }
            burst.append(
                report
                | times
                | {
                    "event_id": event_id,
                    "reported_at": start,
                    "city": "Aville",
                    "type": event_type,
                }
            )
        return [*reports, *burst, *[burst[0]] * len(reports)]

    return {
        "traffic_events": add_skew(
            _generate_reports(random, 200, _generate_traffic_report), "Accident"
        ),
        "weather_events": add_skew(
            _generate_reports(random, 200, _generate_weather_report), "Rain"
        )
        + _make_long_rain_events(),
    }


def _generate_reports(random: Random, n_events: int, make_report) -> list[Record]:
    """Generate shuffled reports with revisions, duplicates, and positive, negative and near-maximum bigint ids."""
    reports = []
    for index in range(n_events):
        event_id = random.choice([index + 10, -index - 10, 2**63 - 1 - index])
        versions = {}
        for _ in range(random.choice([1, 1, 1, 1, 2, 3])):
            report = make_report(random)
            delay = timedelta(
                hours=random.choice([0, 0, 0.25, 3, 24, -24, 24.0000001, -30, 7000])
            )
            reported_at = (
                report["start_time"] or random.choice(BASE_TIMESTAMPS)
            ) + delay
            versions[reported_at] = report | {
                "event_id": event_id,
                "reported_at": reported_at,
            }
        reports += [
            report
            for report in versions.values()
            for _ in range(random.choice([1] * 8 + [2, 5]))
        ]
    random.shuffle(reports)
    return reports


def _generate_traffic_report(random: Random) -> Record:
    return _generate_common_fields(random, spread=0.012) | {
        "type": random.choice(TRAFFIC_TYPES),
        "severity": random.choice([0, 0, 1, 1, 2, 3, 4, -1, 9, None]),
        "time_zone": random.choice(TIME_ZONES),
        "street": random.choice(
            ["Main St"] * 6 + [f"{name} Fwy" for name in "ABCDEF"] + ["", None]
        ),
        "distance_mi": random.choice(
            [0.0, 1.5, 2.25, None, float("nan"), float("inf"), float("-inf")]
        ),
    }


def _generate_weather_report(random: Random) -> Record:
    return _generate_common_fields(random, spread=0.6) | {
        "type": random.choice(WEATHER_TYPES),
        "severity": random.choice(INTENSITIES),
    }


def _generate_common_fields(random: Random, spread: float) -> Record:
    def sample_jitter() -> timedelta:
        return timedelta(microseconds=random.choice([0] * 6 + [1, -1, 250_000]))

    start = (
        random.choice(BASE_TIMESTAMPS)
        + timedelta(minutes=30 * random.randrange(96))
        + sample_jitter()
    )
    end = (
        start
        + timedelta(
            minutes=30 * random.choice([0, 1, 1, 1, 2, 2, 3, -1] * 4 + [48, 49])
        )
        + sample_jitter()
    )
    lat, lng = (
        centre + random.choice([0, 1, 1]) * random.uniform(-spread, spread)
        for centre in random.choice(BASE_COORDINATES)
    )
    lat, lng = random.choice(
        [(lat, lng if lng <= 180 else lng - 360)] * 60 + INVALID_COORDINATES
    )
    return {
        "start_time": random.choice([start] * 25 + [None]),
        "end_time": random.choice([end] * 25 + [None]),
        "city": random.choice(CITIES),
        "state": random.choice(STATES),
        "lat": lat,
        "lng": lng,
        "station_id": random.choice([1, 2, 3, 2**62 + 1, None]),
    }


def _make_long_rain_events() -> list[Record]:
    intervals = [
        (datetime(2020, 12, 1, 6), datetime(9999, 12, 31)),
        (datetime(1, 1, 1), datetime(1969, 12, 31, 20)),
        (datetime(2001, 1, 1), datetime(2020, 2, 29, 10)),
    ]
    common_fields = {
        "type": "Rain",
        "severity": "Moderate",
        "city": "Bville",
        "state": "S1",
        "station_id": 3,
    }
    return [
        common_fields
        | {
            "event_id": event_id,
            "start_time": start,
            "end_time": end,
            "reported_at": max(start, BASE_TIMESTAMPS[-1]),
        }
        for event_id, (start, end) in enumerate(intervals)
    ]


def _lines(random: Random, feed: Feed) -> list[Record]:
    def generate_line(corruption_rate: float) -> str:
        start = datetime(2021, 3, 14) + timedelta(minutes=30 * random.randrange(60))
        fields = {
            "Type": random.choice(
                TRAFFIC_TYPES if feed.numeric_severity else WEATHER_TYPES
            ),
            "Severity": (
                random.choice("0123")
                if feed.numeric_severity
                else random.choice(INTENSITIES)
            ),
            "Description": random.choice(
                ["plain", '"a, ""quoted"" café"', '"' + 'long, ""text"" ' * 800 + '"']
            ),
            "StartTime(UTC)": str(start),
            "EndTime(UTC)": f'"{start + timedelta(minutes=random.choice([0, 30, 90, -30]))}"',
            "Station": random.choice(["7", "7000000000"]),
            "City": random.choice(CITIES),
            "State": random.choice(STATES),
        }
        clean_values = [fields.get(name, "#x") or "" for name in feed.header]
        values = [
            (
                random.choice(EDGE_CASE_FIELDS)
                if random.random() < corruption_rate
                else value
            )
            for value in clean_values
        ]
        if random.random() < 2 * corruption_rate:
            values = random.choice(
                [
                    values[:3],
                    values[:-1],
                    [*values, "more"],
                    [""],
                    ["  "],
                    ["\t"],
                    feed.header,
                ]
            )
        return ",".join(values)

    file_specs = {
        "clean.csv": (60, 0),
        "_hidden/é *.csv": (120, 0.08),
        "header only.csv": (0, 0),
        "": (4, 0.3),
    }
    files = [
        make_csv_lines(feed, [generate_line(rate) for _ in range(size)], name)
        for name, (size, rate) in file_specs.items()
    ]
    headerless_lines = make_csv_lines(
        feed, [generate_line(0.5) for _ in range(3)], "headless.csv"
    )[1:]
    return random.sample(lines := sum(files, headerless_lines), len(lines))


def _generate_document(random: Random, doc_id: int) -> Record:
    def generate_metric():
        return random.choice([2, 3, 5.0, 1e2, None, "7", True, [1], {"count": 4}])

    def generate_stats():
        well_formed = {"avg_severity": generate_metric(), "count": generate_metric()}
        return random.choice(
            [well_formed] * 4 + [{"Count": 1}, None, 3, '{"count": 1}']
        )

    type_names = random.sample(
        ["Accident", "Debris", 'a "quoted": \\ name', "", "café"], random.randrange(4)
    )
    entry = {
        "no_weather": generate_stats(),
        "rain": generate_stats(),
        "severity_difference": generate_metric(),
    }
    body = {
        "note": "x",
        "traffic_type_analysis": {
            name: random.choice([entry] * 4 + [None, "y"]) for name in type_names
        },
    }
    analysis_type = random.choice(
        [*ROUTES][:3] + ["analyze_city"] * 3 + ["Analyze_City", "other", "", None]
    )
    collections = [route.collection for route in ROUTES.values()] + [
        "notes",
        "Notes",
        "",
    ]
    if analysis_type in ROUTES:
        collections += [ROUTES[analysis_type].collection] * 12
    return document(
        doc_id,
        analysis_type,
        random.choice([json.dumps(body)] * 25 + EDGE_CASE_BODIES),
        collection=random.choice(collections),
        city=random.choice(CITIES),
        analysis_timestamp=random.choice([*BASE_TIMESTAMPS, None]),
    )
