"""Generate small synthetic test tables with nulls, ties, extreme values, skewed keys and malformed text.

Labels follow simple rules with some noise, so that models have a signal to learn.
"""

import json
import math
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from millrace.sources import schemas
from tests.support import write_rows

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1
LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1

# The last two sort differently by code point than by UTF-16 code unit.
TEXTS = ["a", "a", "A", " a", "", "it's \\", None, "～", "\U0001f600"]
NON_FINITE = [None, math.nan, math.inf, -math.inf]
FLAGS = [0, 0, 0, 0, 1, 1, 2, None]
COUNTS = [*range(12), -1, INT_MAX, None]
AMOUNTS = [*(250.5 * step for step in range(40)), -0.0, *NON_FINITE]
AIRPORT_CODES = ["HUB", "HUB", "HUB", "AAA", "BBB", "CCC", "hub", " AAA", "", None]

# Includes a time in New York's DST gap and both sides of a quarter boundary.
TIMESTAMPS = [
    datetime(2023, 1, 31, 23, 59, 59, 999999),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 3, 31),
    datetime(2023, 9, 30, 23, 59, 59),
    datetime(2023, 10, 1),
    datetime(2023, 12, 31, 23),
]

TAXI_HEADER = ",".join(f"field_{position}" for position in range(18))
TAXI_TIMES = [
    *(f"2020-{month:02d}-15 08:30:00" for month in (1, 1, 2, 2, 9, 9, 10, 10, 12, 12)),
    *(
        "2020-1-5 1:2:3",
        "2020-02-29 23:59:59",
        "2020-03-08 02:30:00",
        '"2020-01-15 08:30:00"',
    ),
    *(
        "2020-02-30 00:00:00",
        "2020-01-15 24:00:00",
        "2019-12-31 23:59:59",
        "2020-01-15T08:30:00",
    ),
    *(" 2020-01-15 08:30:00", "2020-01-15 08:30:00.5", "2020-01-15", ""),
]
TAXI_CODES = [
    *"111111112223456",
    " 1 ",
    "+1",
    "01",
    '"2"',
    "0",
    "7",
    "-1",
    "99999999999",
    "1.0",
    "",
    "cash",
]
TAXI_NUMBERS = [
    *"0012345",
    "2.50",
    " 3.25 ",
    "-1.5",
    "1e1",
    ".5",
    "5.",
    '"4.75"',
    "",
    "nan",
    "1e999",
    "1d",
    '"1,5"',
]

RUN_PARAMETERS = [
    *(
        f"stage_{stage}_{part}"
        for stage in range(3)
        for part in ("input", "output", "type")
    ),
    *(
        "stage_3_features",
        "stage_3_label",
        "stage_3_type",
        "impurity",
        "max_depth",
        "max_num_trees",
    ),
]


def make_taxi_line(
    pickup="2020-01-15 08:30:00",
    payment="1",
    tip="2",
    zone="7",
    distance="1",
    fare="10",
    flag="N",
) -> str:
    return f"1,{pickup},{pickup},1,{distance},1,{flag},{zone},9,{payment},{fare},0,0.5,{tip},0,0.3,12.8,0"


def make_location(location_id, residents: int = 0, **fields) -> dict:
    defaults = {"name": f"Place {location_id}", "type": "Planet", "dimension": "Near"}
    return {
        "id": location_id,
        **defaults,
        "residents": [f"person/{resident_id}" for resident_id in range(residents)],
        **fields,
    }


def make_page(page_id: int, fetched_at: datetime, *locations, **overrides) -> dict:
    body = json.dumps({"info": {}, "results": locations})
    return {
        "page_id": page_id,
        "fetched_at": fetched_at,
        "page_no": 1,
        "status_code": 200,
        "body": body,
        **overrides,
    }


def write_all_tables(folder: Path, rows_per_table: int) -> str:
    for table, (schema, make_rows) in _TABLES.items():
        write_rows(
            folder / f"{table}.parquet",
            schema,
            make_rows(Random(table), rows_per_table),
        )
    return str(folder)


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write each table's rows to Parquet using its predefined schema; missing fields become null."""
    for table, rows in tables.items():
        write_rows(folder / f"{table}.parquet", _TABLES[table][0], rows)
    return str(folder)


def _generate_rows(
    random: Random, count: int, key: str | None, **value_pools: Sequence
) -> list[dict]:
    """Generate rows by sampling each column's value pool, with a unique ``key`` that includes the bigint bounds."""
    keys = [LONG_MIN, LONG_MAX, *range(count)][:count]
    return [
        {
            key: value,
            **{name: random.choice(pool) for name, pool in value_pools.items()},
        }
        for value in keys
    ]


def _generate_noisy_label(random: Random, is_positive: bool) -> int | None:
    """Return the true label, occasionally replaced by a flipped, invalid or null one."""
    return random.choice(
        [*[int(is_positive)] * 50, int(not is_positive), 2, None, None]
    )


def _with_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    return random.sample(rows + rows[::10], len(rows) + len(rows[::10]))


def _generate_flights(random: Random, count: int) -> list[dict]:
    rows = _generate_rows(
        random,
        count,
        None,
        flight_id=[*[7] * (count // 2), *range(count), LONG_MIN, LONG_MAX],
        scheduled_departure=[*TIMESTAMPS, None],
        day_of_week=[1, 1, 2, 3, 7, 0, 8, None],
        airline=["AA", "AA", "AB", "BB", "NN", "aa", "ZZ", None],
        tail_number=[*TEXTS, *"NOPQRST"],
        origin_airport=AIRPORT_CODES,
        destination_airport=AIRPORT_CODES,
        departure_delay=[-5, 0, 15, 16, 1000, 1001, 1001, 1500, INT_MIN, INT_MAX, None],
        air_time=COUNTS,
        distance=COUNTS,
        diverted=FLAGS,
        cancelled=FLAGS,
        cancellation_reason=[*"ABCDEa", "", None, None],
    )
    load_lags = [
        timedelta(hours=hours) for hours in (-1, *range(1, 49, 4), 48, 900)
    ] + [timedelta(hours=48, microseconds=1)]
    for row in rows:
        if random.random() < 0.7:
            row["departure_delay"] = 30 if row["origin_airport"] == "HUB" else 0
        row["loaded_at"] = (
            row["scheduled_departure"] or TIMESTAMPS[0]
        ) + random.choice(load_lags)
    return _with_duplicates(
        random,
        list({(row["flight_id"], row["loaded_at"]): row for row in rows}.values()),
    )


def _generate_airlines(random: Random, count: int) -> list[dict]:
    names_by_code = {"AA": "Twin", "AB": "Twin", "BB": "twin", "NN": None, "XX": "Idle"}
    return [
        {"iata_code": code, "airline": name} for code, name in names_by_code.items()
    ][:count]


def _generate_airports(random: Random, count: int) -> list[dict]:
    rows = _generate_rows(
        random,
        count,
        None,
        airport=TEXTS,
        country=TEXTS,
        latitude=[1.5, None],
        longitude=[-2.5, math.nan],
    )
    return [
        {**row, "iata_code": code}
        for code, row in zip(["HUB", "AAA", "BBB", "CCC", "", "OFF"], rows)
    ]


def _generate_taxi_lines(random: Random, count: int) -> list[dict]:
    amount_pools = dict.fromkeys(["tip", "distance", "fare"], TAXI_NUMBERS)
    flags = ["N", "N", '"N, maybe"', '"say ""N"","', 'N"']
    value_pools = {
        "pickup": TAXI_TIMES,
        "payment": TAXI_CODES,
        "zone": TAXI_CODES,
        "flag": flags,
        **amount_pools,
    }
    complete_lines = [
        make_taxi_line(
            **{name: random.choice(pool) for name, pool in value_pools.items()}
        )
        for _ in range(count)
    ]
    malformed_lines = [
        "",
        TAXI_HEADER,
        *(make_taxi_line().rsplit(",", num_dropped)[0] for num_dropped in (4, 5)),
        make_taxi_line(flag='"open'),
    ]
    fares = range(10, 10 + count // 2)
    tipped_lines = [
        make_taxi_line(
            random.choice(TAXI_TIMES[:10]), fare=str(fare), tip=str(fare // 5)
        )
        for fare in fares
    ]
    lines = _with_duplicates(
        random, complete_lines + tipped_lines + malformed_lines[:count]
    )
    lines_by_file = {
        "trips_2020-01.csv": lines[::3],
        "trips_2020-02.csv": lines[1::3],
        "x.csv": lines[2::3],
        "y.csv": [],
    }
    rows = [
        {"source_file": name, "line_no": line_no, "raw_line": line}
        for name, file_lines in lines_by_file.items()
        for line_no, line in enumerate(
            [TAXI_HEADER, *file_lines, *file_lines[:3]], start=1
        )
    ]
    return (
        [{**row, "line_id": line_id} for line_id, row in enumerate(rows)]
        if count
        else []
    )


def _generate_location_pages(random: Random, count: int) -> list[dict]:
    def generate_location() -> Mapping | int | None:
        value_pools = {
            "id": [
                *[7] * 12,
                *range(20),
                LONG_MIN,
                LONG_MAX,
                LONG_MAX + 1,
                None,
                "3",
                1.5,
            ],
            "name": [*TEXTS, '"quoted"\n', "\U0001f600" * 100, "x" * 101],
            "type": TEXTS,
            "dimension": TEXTS,
            "residents": [
                *(random.choices(TEXTS, k=size) for size in (0, 0, 1, 2, 3, 4, 4, 4)),
                None,
                "nobody",
            ],
        }
        fields = {
            name: random.choice(pool)
            for name, pool in value_pools.items()
            if random.random() < 0.95
        }
        return random.choice([*[fields] * 20, None, 5, [fields]])

    def generate_body() -> str | None:
        payload = json.dumps(
            {"results": [generate_location() for _ in range(random.randrange(6))]},
            indent=random.choice([None, 1]),
        )
        return random.choice(
            [
                *[payload] * 20,
                payload[:-1],
                payload + "}",
                f"[{payload}]",
                '{"results": {}}',
                "{}",
                "",
                None,
            ]
        )

    rows = _generate_rows(
        random,
        count // 3,
        "page_id",
        fetched_at=TIMESTAMPS,
        page_no=range(12),
        status_code=[*[200] * 8, 500],
    )
    is_outage = TIMESTAMPS[2].__eq__
    return [
        {**row, "body": "<html>" if is_outage(row["fetched_at"]) else generate_body()}
        for row in rows
    ]


def _generate_documents(random: Random, count: int) -> list[dict]:
    texts = {
        0: "Unused",
        1: " Monday \r\nBody",
        2: "One line",
        3: None,
        4: "\nBody",
        5: "",
        7: "Sunday",
    }
    return [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()][:count]


def _generate_shop_users(random: Random, count: int) -> list[dict]:
    rows = _generate_rows(
        random,
        count,
        None,
        id=[*[7] * (count // 2), *range(count), *[None] * 20, LONG_MIN, LONG_MAX],
        **dict.fromkeys(
            ["name", "surname", "second_name", "passport_num", "city"], TEXTS
        ),
        sex=[*["male", "female"] * 4, "Male", "", None],
        age=[0, 18, 30, 45, 60, 100, 101, -1, INT_MAX, None],
        total_orders=COUNTS,
        card_number=[
            "0000111122223333",
            "0000 1111 2222 3333",
            "000",
            "00001111",
            "",
            "00\U0001f600" + "1" * 13,
            None,
        ],
        loaded_at=TIMESTAMPS,
    )
    return _with_duplicates(random, rows)


def _generate_session_stats(random: Random, count: int) -> list[dict]:
    count_pools = dict.fromkeys(
        ["duration", "item_info_events", "select_item_events", "make_order_events"],
        COUNTS,
    )
    value_pools = {
        "started_at": [*TIMESTAMPS, None],
        "user_type": TEXTS,
        "platform": TEXTS,
        "events_per_min": AMOUNTS,
    }
    rows = _generate_rows(random, 3 * count, "session_id", **value_pools, **count_pools)
    for row in rows:
        row["is_bot"] = _generate_noisy_label(
            random, (row["events_per_min"] or 0) > 6000
        )
    for row in rows[::50]:
        row.update(is_bot=None, platform="unlabelled only")
    return rows


def _generate_insured_drivers(random: Random, count: int) -> list[dict]:
    count_pools = dict.fromkeys(
        ["age", "speeding_penalties", "parking_penalties", "total_car_accident"], COUNTS
    )
    value_pools = {
        "dataset": ["train", "train", "test", "score", "Train"],
        "sex": TEXTS,
        "car_class": TEXTS,
    }
    rows = _generate_rows(
        random,
        3 * count,
        "driver_id",
        **value_pools,
        **count_pools,
        driving_experience=range(9),
    )
    for row in rows:
        row["has_car_accident"] = _generate_noisy_label(
            random, (row["speeding_penalties"] or 0) > row["driving_experience"]
        )
    for row in rows[::7]:
        row.update(
            dataset="test",
            car_class="never trained",
            driving_experience=random.choice([-1, 99]),
        )
    return rows


def _generate_credit_records(random: Random, count: int) -> list[dict]:
    count_pools = dict.fromkeys(
        ["age", "successfully_credit_completed", "active_credits"], COUNTS
    )
    amount_pools = dict.fromkeys(
        ["salary", "credit_completed_amount", "active_credits_amount", "credit_amount"],
        AMOUNTS,
    )
    value_pools = {
        "dataset": ["train", "train", "test", "other"],
        "sex": TEXTS,
        "married": [*[True, False] * 4, None],
    }
    rows = _generate_rows(
        random, 4 * count, "credit_id", **value_pools, **count_pools, **amount_pools
    )
    for row in rows:
        row["is_credit_closed"] = _generate_noisy_label(
            random, (row["salary"] or 0) > 5000
        )
        row["credit_amount"] = row["credit_amount"] and row["credit_amount"] + 5 * (
            row["salary"] or 0
        )
    for row in rows[::13]:
        row.update(dataset="test", sex="never trained")
    return rows


def _generate_passengers(random: Random, count: int) -> list[dict]:
    count_pools = dict.fromkeys(["pclass", "sibsp", "parch", "family_size"], COUNTS)
    rows = _generate_rows(
        random,
        2 * count,
        "passenger_id",
        sex=TEXTS,
        embarked=TEXTS,
        age=AMOUNTS,
        fare=AMOUNTS,
        **count_pools,
    )
    for row in rows[::40]:
        row["embarked"] = f"port of one, {row['passenger_id']}"
    return [
        {**row, "survived": _generate_noisy_label(random, (row["fare"] or 0) > 5000)}
        for row in rows
    ]


def _generate_flowers(random: Random, count: int) -> list[dict]:
    lengths = [*[1.0, 1.75, 1.76, 3.15, 4.65, 4.66, 6.55, 6.85, 70.0] * 4, *NON_FINITE]
    measurement_pools = dict.fromkeys(
        ["sepal_length", "sepal_width", "petal_length", "petal_width"], lengths
    )
    rows = _generate_rows(
        random, count, "sample_id", **measurement_pools, species=TEXTS
    )
    for row in rows[count // 10 :]:
        row["species"] = (
            "a"
            if (row["petal_width"] or 0) < 2
            else "A" if (row["petal_length"] or 0) < 5 else ""
        )
    return rows


def _generate_model_runs(random: Random, count: int) -> list[dict]:
    scores = [0.5, 0.5, 0.75, 0.0, -0.0, *NON_FINITE]
    numeric_strings = [
        "3",
        "5",
        " 5 ",
        "+16",
        "0.25",
        "1e-2",
        "5.0",
        "99999999999",
        "NaN",
        "",
        None,
    ]
    value_pools = {
        **dict.fromkeys([*RUN_PARAMETERS, "experiment"], TEXTS),
        **dict.fromkeys(["impurity", "max_depth", "max_num_trees"], numeric_strings),
        **dict.fromkeys(
            ["accuracy", "f1", "weighted_precision", "weighted_recall"], scores
        ),
        "stage_3_type": [
            "numTrees=20, x",
            "numTrees=x numTrees=3",
            "numTrees=99999999999",
            "numtrees=2",
            None,
        ],
        "start_time": [*TIMESTAMPS[:2], None],
        "duration": [
            "850ms",
            "41.3s",
            "7.5min",
            "1.2h",
            "1.s",
            ".5s",
            "5 s",
            "5S",
            "5s\n",
            "-1s",
            "",
            None,
        ],
        "status": ["FINISHED", "FINISHED", "FAILED", "finished"],
        "model_name": [*["hot"] * 25, *TEXTS, *map(str, range(40))],
        "model_version": [1, 1, 2, 3, LONG_MIN, LONG_MAX, None],
        "model_stage": [
            "Production",
            "Production",
            "production",
            "Staging",
            "Archived",
            None,
        ],
    }
    rows = [
        {**row, "run_id": f"{random.getrandbits(128):032x}"}
        for row in _generate_rows(random, count, None, **value_pools)
    ]
    return _with_duplicates(random, rows)


_TABLES = {
    "flights": (schemas.FLIGHTS, _generate_flights),
    "airlines": ("iata_code string, airline string", _generate_airlines),
    "airports": (
        "iata_code string, airport string, country string, latitude double, longitude double",
        _generate_airports,
    ),
    "taxi_lines": (schemas.TAXI_LINES, _generate_taxi_lines),
    "location_pages": (schemas.LOCATION_PAGES, _generate_location_pages),
    "documents": ("doc_id bigint, text string", _generate_documents),
    "shop_users": (schemas.SHOP_USERS, _generate_shop_users),
    "session_stats": (schemas.SESSION_STATS, _generate_session_stats),
    "insured_drivers": (
        "driver_id bigint, dataset string, age int, sex string, car_class string, driving_experience int, "
        "speeding_penalties int, parking_penalties int, total_car_accident int, has_car_accident int",
        _generate_insured_drivers,
    ),
    "credit_records": (
        "credit_id bigint, dataset string, age int, sex string, married boolean, salary double, "
        "successfully_credit_completed int, credit_completed_amount double, active_credits int, "
        "active_credits_amount double, credit_amount double, is_credit_closed int",
        _generate_credit_records,
    ),
    "passengers": (
        "passenger_id bigint, pclass int, sex string, age double, sibsp int, parch int, fare double, "
        "embarked string, family_size int, survived int",
        _generate_passengers,
    ),
    "flowers": (
        "sample_id bigint, sepal_length double, sepal_width double, petal_length double, petal_width double, "
        "species string",
        _generate_flowers,
    ),
    "model_runs": (
        "run_id string, experiment string, start_time timestamp_ntz, duration string, status string, "
        + "".join(f"{name} string, " for name in RUN_PARAMETERS)
        + "accuracy double, f1 double, weighted_precision double, weighted_recall double, model_name string, "
        "model_version bigint, model_stage string",
        _generate_model_runs,
    ),
}
