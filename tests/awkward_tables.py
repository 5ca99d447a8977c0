"""Edge-case input tables that still satisfy their key and required-value constraints.

All data is synthetic, and much of the text is deliberately malformed. Values are drawn from short
lists so that ties, boundary values and duplicates are common.
"""

from __future__ import annotations

from math import inf, nan
from random import Random

from farelake.schema import (
    CAST_TYPES,
    CRITICAL_COLUMNS,
    DOUBLE,
    INT,
    PICKUP,
    TIMESTAMP,
    TRIP_COLUMNS,
)
from tests.builders import (
    HEADER,
    Record,
    utc_timestamp,
    csv_line,
    delete,
    make_delivery,
    raw_trip,
    square,
    make_trip,
    make_upsert,
    make_zone,
)

PICKUP_TIMES = [
    "1969-12-31 23:59:55",
    "2014-11-02 03:50",
    "2014-12-31 23:59:55",
    "2015-01-15 05:59:55",
    "2015-01-31 23:59:55",
    "2015-03-08 02:30",
    "2015-03-08 08:30",
    "2015-04-16 22:59:55",
    "2015-04-20 17:59:55",
]
RECEIVED_TIMES = [
    "2014-12-31 23:59:59",
    "2015-01-01",
    "2015-02-01",
    "2015-02-28 23:59:59",
    "2015-03-01",
]
EDGE_CASE_NOTES = [
    "",
    " ",
    " a, b ",
    'say "hi"',
    '"',
    "a\nb",
    "a\r\nb",
    "a\r",
    "a\\",
    "#1",
    "\ufeffé🚕",
]
RAW_VALUES_BY_TYPE = {
    INT: [
        "+2",
        "007",
        " 1\t",
        "-1",
        "0",
        "1.0",
        "2147483647",
        "2147483648",
        "２",
        "1\x01",
        "-",
    ],
    DOUBLE: [
        ".5",
        "0.50",
        "5e-1",
        "2.",
        "-0.0",
        "0",
        " NaN",
        "Infinity",
        "-Infinity",
        "1,5",
        "1e",
    ],
    TIMESTAMP: [
        "2015-01-15T10:00:00",
        " 2015-01-15 10:00:00.000\t",
        "2015-01-15 10:00:00.999999",
        "2015-02-30 10:00:00",
        "2015-01-15 24:00:00",
        "2015-01-15",
        "12:00:00",
    ],
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[Record]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = Random(seed)
    history = _generate_history(rng)
    return {
        "source_files": _generate_deliveries(),
        "bronze_trips": _generate_bronze(rng),
        "trip_history": history,
        "trip_corrections": _generate_corrections(rng, history),
        "serving_extract": _generate_extract(rng, history),
        "zones": _generate_zones(),
        "code_labels": [
            {"code_field": field, "code_value": value, "code_label": f"{field} {value}"}
            for field in ("vendorid", "payment_type", "VendorID", "colour")
            for value in (1, 9)
        ],
    }


def _generate_bronze(rng: Random) -> list[Record]:
    def make_row(start: str = "2015-01-15 10:00", **changes: str | None) -> Record:
        file_name = rng.choice(["", "a.csv", "A.csv", *(f"{i}.csv" for i in range(60))])
        return raw_trip(
            start, rng.choice(RECEIVED_TIMES), source_file=file_name, **changes
        )

    rows = [make_row() for _ in range(150)]
    rows += [
        make_row(**dict.fromkeys(TRIP_COLUMNS, fill_value))
        for fill_value in (None, None, "")
    ]
    rows += [make_row(**{name: name for name in TRIP_COLUMNS})]
    rows += [
        make_row(driver_note=note) for note in [*EDGE_CASE_NOTES, "long " * 10_000]
    ]
    for name, data_type in CAST_TYPES.items():
        rows += [
            make_row(**{name: text})
            for text in [*RAW_VALUES_BY_TYPE[data_type], "", " ", None, "N/A"]
        ]
    raw_ids = ["1", "01", " 1", "", None]
    for _ in range(120):
        rows.append(
            make_row(
                rng.choice(PICKUP_TIMES),
                cab_id=rng.choice(raw_ids),
                pickup_zone_id=rng.choice(raw_ids),
                vendorid=rng.choice(raw_ids),
                total_amount=rng.choice(["5", "5.0", "-5", "Infinity"]),
                extra=rng.choice(["0", "-0.0"]),
            )
        )
    return rows


def _generate_history(rng: Random) -> list[Record]:
    def sample_value(typical: object, *edge_cases: object) -> object:
        return typical if rng.random() < 0.85 else rng.choice(edge_cases)

    def sample_coordinate(origin: float) -> object:
        typical = origin + rng.choice([0.5, 0.5, 0.9, 1.7]) + rng.gauss(0, 0.002)
        return sample_value(
            typical, None, nan, inf, 0.0, -404.7, origin + rng.uniform(-1, 4)
        )

    trips = []
    for trip_id in rng.sample(range(-500, 5_000), 900):
        offset = rng.choice(
            [0, 0.9, 5, 6, 10, 11, 60, 660, 14_460, 14_461, 21_600, 43_201]
        )
        seconds = sample_value(
            rng.choice([60, 61, 65, 66, 600, 900.5]), -60, 0, 0.2, 7_200, 400_000
        )
        trips.append(
            make_trip(
                trip_id,
                utc_timestamp(rng.choice(PICKUP_TIMES), offset),
                seconds,
                vendorid=sample_value(1, 2, None, -1),
                passenger_count=sample_value(1, 0, -1, 2**31 - 1),
                trip_distance=sample_value(
                    rng.choice([1.0, 2.5, 7.1]), 0.0, -0.0, nan, inf, 1e6
                ),
                total_amount=sample_value(
                    rng.choice([12.3, 5.0]), -12.3, -5.0, 0.0, -0.0, nan, inf
                ),
                fare_amount=sample_value(
                    rng.choice([10.0, 4.5]), None, nan, -inf, 0.0, 501.0
                ),
                tip_amount=sample_value(
                    rng.choice([1.5, 0.0]), None, nan, inf, -0.0, -1.0
                ),
                payment_type=sample_value(1, 2, None),
                ratecodeid=sample_value(1, 99, None),
                cab_id=rng.choice([1, 1, 1, 2, -3, 2**40, None]),
                pickup_zone_id=sample_value(
                    rng.choice([1, 2, 3, 4]), None, 0, 5, 999, -1
                ),
                dropoff_zone_id=sample_value(rng.choice([1, 2, 3, 6]), None, 5, 998),
                pickup_longitude=sample_coordinate(10),
                pickup_latitude=sample_coordinate(20),
                driver_note=sample_value(None, *EDGE_CASE_NOTES, "long " * 10_000),
            )
        )
    return trips


def _generate_corrections(rng: Random, history: list[Record]) -> list[Record]:
    trip_ids = [record["trip_id"] for record in history[:25]] + [9_001, 9_002, 9_003]
    corrections = []
    for correction_id in rng.sample(range(-50, 500), 120):
        trip_id = rng.choice(trip_ids)
        changed_at = rng.choice(RECEIVED_TIMES)
        upsert = make_upsert(
            correction_id, changed_at, {**rng.choice(history), "trip_id": trip_id}
        )
        variants = [
            upsert,
            upsert,
            delete(correction_id, changed_at, trip_id),
            {**upsert, "change_kind": rng.choice(["delete", "review", "Upsert", ""])},
            {**upsert, rng.choice(CRITICAL_COLUMNS): None},
        ]
        corrections += [rng.choice(variants)] * rng.choice([1, 1, 3])
    return rng.sample(corrections, len(corrections))


def _generate_extract(rng: Random, history: list[Record]) -> list[Record]:
    changes = [{}] * 8 + [{"total_amount": 0.0}, {PICKUP: None}, {"trip_id": 9_001}]
    return [
        {**record, **rng.choice(changes)}
        for record in history
        for _ in range(rng.choice([1, 1, 1, 1, 0, 2, 3]))
    ]


def _generate_zones() -> list[Record]:
    concave = [(10, 21), (12, 21), (12, 23), (11, 21.3), (10, 23)]
    self_intersecting = [(11, 20), (12, 21), (12, 20), (11, 21)]
    return [
        make_zone(3, square(10, 20)),
        make_zone(1, square(10.7, 20.7), district="South"),
        make_zone(2, concave, district=None),
        make_zone(4, self_intersecting, district="north"),
        make_zone(5, None),
        make_zone(6, square(10, 20)[:2]),
        make_zone(-7, [*square(10, 20), (nan, 20)]),
        make_zone(-8, [*square(10, 20), (None, 20)]),
        make_zone(-9, [*square(10, 20), None]),
        make_zone(10, []),
        make_zone(11, [(12.2, 19), (1e9, 19), (12.2, 25)]),
    ]


def _generate_deliveries() -> list[Record]:
    first = csv_line()
    second = csv_line("2015-02-01 00:00", driver_note='" a, b "')
    malformed_lines = (
        f"1,2\n{first},more,fields\n,,,\n{HEADER}\n#{first}\n{first}x\ry\\\n"
    )
    critical_header = ",".join(reversed(CRITICAL_COLUMNS))
    quoted_header = ",".join(f'"{name}"' for name in TRIP_COLUMNS)
    text_by_path = {
        "plain.csv": f"{HEADER}\n{first}\n{first}\n{second}",
        "Plain.CSV": f"\ufeff{HEADER.upper()}\r\n{first}\r\n{second}\r\n1\r\n1,\r\n",
        "2015/01/deep/er/blank first.csv": f"\n \t\r\n{HEADER}\n\n  \n{malformed_lines}",
        "year=2015/a+b %20 100% ç.csv": f'{quoted_header}\n"1",""\n{second}\n',
        "_hidden.csv": f"\ufeff{HEADER}\r\n{second}\r\n\n{malformed_lines}",
        ".dot/inner.csv": f"{HEADER}\n{csv_line(cab_id='8')}\n",
        "at 10:30.csv": f"{HEADER}\n{csv_line(cab_id='9')}\n",
        "10:30/[a]{b}*?.csv": f"{HEADER}\n{csv_line(cab_id='10')}\n",
        "[a]{b}*?#.csv": f"{HEADER}\n{csv_line(cab_id='11')}\n",
        "wider.csv": f'{HEADER}, Über ,"a,b",tip_amount,\n{first},x,"y,z",9,w,beyond\n{first}\n',
        "_spaced.csv": f" {HEADER}\n{first}\n",
        "narrow.csv": f"colour,{critical_header},Colour\nred,5,1,1,a,b,blue\n,5\n",
        "headless.csv": f"{first}\n{second}\n",
        "header only.csv": HEADER,
        "empty.csv": "",
        "blank.csv": "\ufeff \r\n\n",
        "folder.csv/memo.txt": f"{HEADER}\n{first}\n",
        "not zipped.csv.gz": "plain text",
        "_SUCCESS": "",
    }
    deliveries = [
        make_delivery(100 + i, *file) for i, file in enumerate(text_by_path.items())
    ]
    return deliveries + [
        make_delivery(1, "plain.csv", f"{HEADER}\n{first}\n", "2015-01-16"),
        make_delivery(
            300, "plain.csv", f"\ufeff{HEADER}\r\n\r\n \n{second}\n", "2015-01-10"
        ),
        make_delivery(2, "emptied.csv", f"{HEADER}\n{first}\n", "2015-01-10"),
        make_delivery(301, "emptied.csv", "", "2015-01-11"),
        make_delivery(3, "overtaken.csv", "", "2015-01-12"),
        make_delivery(302, "overtaken.csv", f"{HEADER}\n{first}\n", "2015-01-11"),
        make_delivery(303, "empty.csv", "", "2015-01-20"),
    ]
