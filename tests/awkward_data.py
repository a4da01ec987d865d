"""Generate a small test dataset of edge cases. All ids, profiles and malformed lines are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.sources.tables import TABLE_SCHEMAS

# The last two ids sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
EDGE_CASE_IDS = [
    "",
    " ",
    " pad",
    "pad ",
    "pad\xa0",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash",
    "#1",
    "null",
    "é",
    "～",
    "😀",
]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]

USER_IDS = [f"u{i}" for i in range(35)] + ["U1", "two\nlines", *EDGE_CASE_IDS]
POPULAR_BUSINESS_IDS = [f"z{i}" for i in range(13)] + [
    "Z1",
    "two\r\nlines",
    *EDGE_CASE_IDS,
]
RARE_BUSINESS_IDS = [f"b{i:03d}" for i in range(330)]


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        ),
        path,
    )


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def _random_stars(rng: random.Random) -> float | None:
    return (
        rng.choice([*NON_FINITE_VALUES, 0.0, 6.0, -1.0])
        if rng.random() < 0.05
        else rng.randint(2, 10) / 2
    )


def _random_pair(rng: random.Random) -> tuple[str | None, str | None]:
    return rng.choice([*USER_IDS, "everywhere", "stranger", None]), rng.choice(
        [*POPULAR_BUSINESS_IDS, *RARE_BUSINESS_IDS[:4], "unlisted", None]
    )


def _generate_ratings(rng: random.Random) -> list[tuple]:
    rows = [(*_random_pair(rng), _random_stars(rng)) for _ in range(1400)]
    rows += [
        ("everywhere", business, float(rng.randint(1, 5)))
        for business in RARE_BUSINESS_IDS + POPULAR_BUSINESS_IDS
    ]
    for i, user in enumerate(USER_IDS[:20]):
        stars = 1.0 + i % 5
        rows += [
            (user, "twin a", stars),
            (user, "twin b", stars),
            (user, "opposite", 6 - stars),
        ]
        rows += [
            (user, "always five", 5.0),
            (user, "unrelated", [5.0, 1.0, 3.0, 1.0, 5.0][i % 5]),
        ]
    return (
        rows
        + rows[:50]
        + [("user_id", "business_id", None), ("user_id", "business_id", 4.0)]
    )


def _generate_requests(rng: random.Random) -> list[tuple]:
    pairs = [_random_pair(rng) for _ in range(300)] + [
        ("everywhere", business) for business in POPULAR_BUSINESS_IDS
    ]
    pairs += [
        (user, business)
        for user in ("u0", "u30")
        for business in ("twin a", "always five")
    ]
    pairs += [*pairs[:20], ("user_id", "business_id"), (None, None)]
    request_numbers = rng.sample(range(-50, 5000), len(pairs))
    return [
        (request_no, *pair, _random_stars(rng))
        for request_no, pair in zip(request_numbers, pairs)
    ]


def _generate_user_profiles(rng: random.Random) -> list[tuple]:
    averages = [*NON_FINITE_VALUES, *(rng.randint(100, 500) / 100 for _ in USER_IDS)]
    return [
        (user, average, *(rng.choice([None, 0, 1, 7, 2**40]) for _ in range(4)), None)
        for user, average in zip([*USER_IDS[2:], "everywhere", "idle"], averages)
    ]


def _random_attributes(rng: random.Random) -> dict[str, str | None] | None:
    flag_values = ["True", "False", "true", "TRUE", " True", "True\n", "None", "", None]
    values_by_attribute = {
        "RestaurantsPriceRange2": [
            "1",
            "4",
            "2.5",
            " 3 ",
            "-1",
            "1e1",
            "$$",
            "None",
            "NaN",
            "inf",
            "2d",
            "",
            None,
        ],
        "HasTV": flag_values,
        "hastv": flag_values,
        "RestaurantsTakeOut": flag_values,
        "OutdoorSeating": flag_values,
        "GoodForMeal": [
            "{'lunch': True, 'dinner': False, 'lunch': False}",
            "{'Lunch': True, 'brunch': True, 'late-night': None}",
            "{'breakfast':True}",
            '{"dinner": true}',
            "also 'dinner': True",
            "{}",
            None,
        ],
    }
    if rng.random() < 0.1:
        return rng.choice([None, {}])
    return {
        key: rng.choice(values)
        for key, values in values_by_attribute.items()
        if rng.random() < 0.8
    }


def _generate_business_profiles(rng: random.Random) -> list[tuple]:
    businesses = [
        *POPULAR_BUSINESS_IDS[2:],
        *RARE_BUSINESS_IDS[1:60],
        "twin a",
        "twin b",
        "opposite",
        "closed down",
    ]
    return [
        (
            business,
            _random_stars(rng),
            rng.choice([None, 5, 80]),
            rng.choice([1, 1, 1, 0, None]),
            _random_attributes(rng),
        )
        for business in businesses
    ]


def _generate_prior_scores(rng: random.Random, requests: list[tuple]) -> list[tuple]:
    pairs = [request[1:3] for request in requests] + [
        _random_pair(rng) for _ in range(40)
    ]
    rows = [
        (scorer, *pair, rng.choice([_random_stars(rng), rng.uniform(-2, 7), 1 / 3]))
        for scorer in ("item_cf", "model", "Model")
        for pair in pairs
        if rng.random() < 0.85
    ]
    rng.shuffle(rows)
    return [
        (3 * i, *row) for i, row in enumerate([*rows, ("broken", "u1", "z1", math.nan)])
    ]


def feed_events(rng: random.Random) -> list[tuple]:
    start_time = datetime(2025, 3, 3, tzinfo=UTC)
    delays = [
        timedelta(0),
        timedelta(hours=-3),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(9),
    ]
    events = []
    for event_id in range(500):
        rated_at = start_time + timedelta(
            hours=12 * rng.randrange(6), seconds=rng.choice([0, -1])
        )
        pair = (
            _random_pair(rng)
            if event_id % 3
            else (rng.choice(USER_IDS[:3]), rng.choice(POPULAR_BUSINESS_IDS[:4]))
        )
        nullable_rated_at = None if rng.random() < 0.03 else rated_at
        events.append(
            (
                event_id,
                *pair,
                _random_stars(rng),
                nullable_rated_at,
                rated_at + rng.choice(delays),
            )
        )
    events += rng.choices(events, k=60)
    rng.shuffle(events)
    return events


def _interleave_file_lines(
    rng: random.Random, lines_by_file: dict[str, list[str]]
) -> list[tuple]:
    file_order = [name for name, lines in lines_by_file.items() for _ in lines]
    rng.shuffle(file_order)
    line_iterators = {name: iter(lines) for name, lines in lines_by_file.items()}
    rows = [
        (2 * i + 5, name, next(line_iterators[name]))
        for i, name in enumerate(file_order)
    ]
    rng.shuffle(rows)
    return rows


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    malformed_lines = [
        "",
        "u1",
        "u1;z1;4",
        ",z1,4",
        "u1,,4",
        "u1,z1",
        "u1,z1,4,extra,more",
        '"u1","z1",4',
    ]
    malformed_lines.append("user_id,business_id")
    star_values = [
        "4",
        " 4.0",
        "4.50 ",
        "+3",
        "-1",
        "0",
        "2",
        "5",
        "",
        "None",
        "NaN",
        "4.",
        ".5",
        "1e0",
        "\t4",
        "٤",
    ]

    def generate_body(n_lines: int) -> list[str]:
        return [
            f"{rng.choice(USER_IDS)},{rng.choice(POPULAR_BUSINESS_IDS)},{rng.choice(star_values)}"
            for _ in range(n_lines)
        ] + malformed_lines

    header = "user_id,business_id,stars"
    return _interleave_file_lines(
        rng,
        {
            "a.csv": [header, *generate_body(150), header],
            "b.csv": ["user_id, business_id", *generate_body(30), header],
            "blank header.csv": ["", *generate_body(5)],
            "only header.csv": [header],
        },
    )


def _generate_json_lines(
    rng: random.Random, key: str, ids: list[str], generate_profile
) -> list[tuple]:
    malformed_lines = [
        "",
        "  ",
        "[]",
        "null",
        "7",
        "cut",
        f'{{"{key}": "cut',
        f'{{"{key}": "x"}} y',
        f"{{'{key}': 'x'}}",
        "{}",
    ]
    malformed_lines += [json.dumps({key: value}) for value in ("", None, 7, ["x"])] + [
        json.dumps({key.upper(): "x"})
    ]
    lines = [
        json.dumps(
            {"extra": [{key: "inner"}], **generate_profile(), key: profile_id},
            ensure_ascii=rng.random() < 0.5,
        )
        for profile_id in rng.choices([*ids, "newcomer"], k=60)
    ]
    return _interleave_file_lines(
        rng, {"a.json": lines[:40] + malformed_lines, "b.json": lines[40:]}
    )


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    field_values = [3, 0, 12, -2, 4.5, 3.0, "3", None, True, 2**31, 2**63, [1]]

    def generate_fields(*names: str) -> dict:
        return {name: rng.choice(field_values) for name in names if rng.random() < 0.9}

    def generate_business() -> dict:
        non_string_attributes = {
            "HasTV": True,
            "RestaurantsPriceRange2": 3,
            "GoodForMeal": {"lunch": True},
            "BikeRack": None,
        }
        numeric_fields = generate_fields("stars", "review_count", "is_open")
        return {
            **numeric_fields,
            "attributes": rng.choice(
                [_random_attributes(rng), non_string_attributes, "{}", 5]
            ),
        }

    requests = _generate_requests(rng)
    return {
        "ratings": _generate_ratings(rng),
        "requests": requests,
        "user_profiles": _generate_user_profiles(rng),
        "business_profiles": _generate_business_profiles(rng),
        "prior_scores": _generate_prior_scores(rng, requests),
        "rating_feed": feed_events(rng),
        "rating_lines": _generate_csv_lines(rng),
        "request_lines": _generate_csv_lines(rng),
        "user_lines": _generate_json_lines(
            rng,
            "user_id",
            USER_IDS,
            lambda: generate_fields("average_stars", "review_count", "fans"),
        ),
        "business_lines": _generate_json_lines(
            rng, "business_id", POPULAR_BUSINESS_IDS, generate_business
        ),
    }
