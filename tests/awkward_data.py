"""Synthetic edge-case tables with ties, nulls, gaps and deliberately corrupted text.

Values are drawn from short lists so that collisions and boundary cases occur frequently.
"""

import random
from datetime import date, datetime, timedelta

from forecourt.schemas import COMMUNES, WIDE_QUOTES
from tests.builders import (
    archive,
    at,
    entry,
    feed,
    info,
    page,
    pdv,
    price,
    record,
    station_html,
    stock_out,
    make_zip,
)

FUELS = ["Gazole", "Gazole", "E10", "E10", "SP98", "E85", "gazole", "H2 `vert`.x"]
PRICES = [
    1.7,
    1.7,
    1.75,
    1.87,
    1.871,
    1.8004,
    1.8005,
    0.5,
    3.0,
    0.0,
    -1.25,
    9.999,
    1800.0,
]
# Dates around week, month and year boundaries, the dashboard cut-offs and the start of DST; none in November.
DAYS = """
    2023-09-30 2023-10-01 2023-10-02 2023-10-29 2023-12-03 2023-12-04 2023-12-31 2024-01-01 2024-01-08
    2024-01-15 2024-01-24 2024-01-31 2024-02-01 2024-02-02 2024-02-08 2024-02-26 2024-02-29 2024-03-31
""".split()
TIMES = [
    "00:00:00",
    "02:15:00",
    "02:45:00",
    "03:00:00",
    "03:15:01",
    "06:00:00",
    "21:00:00",
    "23:59:59.5",
]
POSITIONS = [
    (45.0, 1.0),
    (45.0, 1.0),
    (45.008, 1.0),
    (45.016, 1.0),
    (45.0, 1.02),
    (48.0, -0.004),
    (48.0, 0.004),
    (41.0, -6.0),
    (52.0, 10.0),
    (0.0, 0.0),
    (1.0, 45.0),
    (450.0, 10.0),
    (None, 1.0),
    (None, None),
]
POSTAL_CODES = ["01000", "01000", "01100", "2A004", "99999", "7", "", None]
ADDRESSES = ["1 rue Été", "1 RUE\u00a0 ÉTÉ\n", "1 rue Ete", " ", "", None]
BRANDS = [
    "Acmé",
    "Acme\u0301",
    "ACME",
    "Ac-mé",
    "Bolt 24",
    "Bolt 24",
    "Indépendant",
    "",
    "!!",
]
SERVICES = [
    "<services><service>Bar &amp; <!-- c -->café </service><service/></services>"
    "<services><service>Air</service></services>",
    "<services><service>air</service><service>air</service><other><service>nested</service></other></services>",
    "<service>misplaced</service>",
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    prices = _generate_prices(rng)
    return {
        "daily_prices": prices,
        "station_infos": [
            info(s_id, rng.choice(BRANDS), rng.choice(["Relais", "N/A", ""]))
            for s_id in range(8, 45)
        ],
        "station_pages": _generate_pages(rng),
        "feed_archives": _generate_archives(rng, prices),
        "feed_records": _generate_records(rng),
        "communes": _generate_communes(),
        "commune_files": _generate_commune_files(),
        "market_quotes": _generate_quotes(rng),
        "lake_files": _generate_listing(),
        "shortage_archives": _generate_shortage_archives(rng),
    }


def _generate_prices(rng: random.Random) -> list[dict]:
    def make_station_attributes(s_id: int) -> dict:
        latitude, longitude = (
            rng.choice(POSITIONS) if s_id < 30 else (44 + s_id / 150, 3.0)
        )
        return {
            "s_latitude": latitude,
            "s_longitude": longitude,
            "s_cp": rng.choice(POSTAL_CODES),
            "s_pop": rng.choice(["R", "R", "A", "a", None]),
            "s_adresse": rng.choice(ADDRESSES),
            "s_ville": rng.choice(["Alpha", "alpha", "Éze", None]),
            "p_carburant_id": rng.choice([1, None]),
        }

    rows = []
    for s_id in range(1, 41):
        station_versions = [
            make_station_attributes(s_id) for _ in range(rng.choice([1, 1, 2, 3]))
        ]
        for _ in range(600 if s_id == 9 else rng.choice([1, 5, 40, 90])):
            timestamp = f"{rng.choice(DAYS)} {rng.choice(TIMES)}"
            rows.append(
                price(
                    s_id,
                    timestamp,
                    rng.choice(PRICES),
                    rng.choice(FUELS),
                    **rng.choice(station_versions),
                )
            )
    rows += rng.choices(rows, k=150)
    rng.shuffle(rows)
    return rows


def _generate_pages(rng: random.Random) -> list[dict]:
    unparseable_html = "<strong>Marque</strong><i>x</i>"
    bodies = [
        station_html("Relais", "ACME"),
        station_html("Halte", "Bolt"),
        unparseable_html,
        "",
        None,
    ]
    fetch_times = ["2024-01-01 08:00", "2024-03-03 08:00", "2024-03-03 09:00"]
    statuses = [200, 200, 200, 203, 404, None]
    return [
        page(
            rng.randint(1, 20),
            rng.choice(bodies),
            rng.choice(fetch_times),
            rng.choice(statuses),
        )
        for _ in range(90)
    ]


def _generate_archives(rng: random.Random, prices: list[dict]) -> list[dict]:
    def format_timestamp(timestamp: datetime) -> str:
        return timestamp.isoformat(rng.choice("T "), "seconds")

    def make_station_xml(s_id: int, day: str) -> str:
        station_prices = [row for row in prices if row["s_id"] == s_id]
        timestamps = (
            [row["p_maj"] for row in rng.choices(station_prices, k=6)]
            if day.endswith("01-01")
            else []
        )
        timestamps += [
            at(day) + timedelta(hours=rng.choice([-1, 0, 8, 23, 25]))
            for _ in range(rng.randint(0, 3))
        ]
        children = [
            *(
                entry(
                    format_timestamp(timestamp),
                    str(rng.choice(PRICES)),
                    rng.choice(FUELS),
                )
                for timestamp in timestamps
            ),
            *rng.sample(
                [
                    "<adresse> 1 rue &amp; Œuf\n</adresse>",
                    "<adresse/>",
                    "<ville>Été</ville>",
                    "<prix/>",
                ],
                2,
            ),
            entry("2020-01-01T00:00:00", "n/d"),
            entry("never", ""),
            '<!-- <prix nom="x"/> --><services><prix nom="nested"/></services>',
            SERVICES[(s_id + at(day).toordinal()) % len(SERVICES)],
        ]
        rng.shuffle(children)
        pdv_id = rng.choice([f"{s_id}", f"{s_id:08}"])
        return pdv(
            pdv_id, *children, latitude=rng.choice(["4500000.5", None]), cp="01000"
        )

    feeds = [("annee", f"{year}-01-01") for year in (2022, 2023, 2024)]
    feeds += [("jour", day) for day in ("2024-03-01", "2024-03-02", "2024-03-03")]
    feeds += [("instantane", day) for day in ("2024-03-02", "2024-03-03")]
    rows = [archive("jour", "2024-02-28", None, None)]
    for kind, day in feeds:
        stations = [make_station_xml(s_id, day) for s_id in rng.sample(range(1, 15), 6)]
        body = feed(*stations, encoding=rng.choice(["UTF-8", "ISO-8859-1"]))
        payloads = [
            make_zip(body),
            make_zip(body, b"not xml"),
            make_zip(feed()),
            make_zip(),
            make_zip(body)[:-30],
            b"",
            None,
        ]
        rows += [archive(kind, day, payload) for payload in payloads]
        rows += [
            archive(kind, day, make_zip(body), status) for status in (399, 400, None)
        ]
    return rows


def _generate_shortage_archives(rng: random.Random) -> list[dict]:
    def make_notice() -> str:
        start = at(rng.choice(DAYS)) + timedelta(
            hours=12, seconds=rng.choice([-1, 0, 0, 1])
        )
        end_times = [
            str(start + timedelta(days=days))
            for days in (-1, 0, 0.25, 1, 1, 1, 7, 7, 40)
        ]
        raw_start = rng.choice(
            [str(start), start.isoformat()] * 5
            + [f"{start} ", "2024-02-30 08:00:00", "", None]
        )
        return stock_out(
            raw_start,
            rng.choice([*end_times, *end_times, "soon", "", None]),
            rng.choice([*FUELS[:5], "", None]),
        )

    station_ids = ["9", "009", "2", "3", "4", "5", "77", "9a", "", None]
    stations = [
        pdv(
            pdv_id,
            *(make_notice() for _ in range(40)),
            f"<x>{make_notice()}</x><!-- {make_notice()} -->",
        )
        for pdv_id in station_ids
    ]
    payloads = [make_zip(feed(station)) for station in [*stations, stations[0]]] + [
        make_zip(),
        b"junk",
        None,
    ]
    failed_download = archive(
        "jour",
        "2024-03-01",
        make_zip(feed(pdv("6", stock_out("2024-01-01 00:00:00")))),
        500,
    )
    return [
        *(archive("annee", "2024-01-01", payload) for payload in payloads),
        failed_download,
    ]


def _generate_records(rng: random.Random) -> list[dict]:
    def make_random_entry() -> dict | None:
        valid_times = [
            f"{day}{separator}{time[:8]}"
            for day in DAYS[-4:]
            for time in TIMES[:3]
            for separator in "T "
        ]
        invalid_times = [
            "2024-02-30T08:00:00",
            "2024-02-29T24:00:00",
            "2024-02-29",
            "2024-02-29T08:00:00\n",
            "",
            None,
        ]
        raw_prices = ["1.7", "1.700", "1.75", "0", "-1", "1.871"] * 3 + [
            "1,7",
            "NaN",
            "1.",
            ".5",
            "1e0",
            " 1.7",
            "",
            None,
        ]
        fields = (
            rng.choice(valid_times + invalid_times),
            rng.choice(raw_prices),
            rng.choice([*FUELS, "", None]),
        )
        return (
            entry(*fields, rng.choice(["1", "1", "01", "", None, "x"]))
            if rng.random() < 0.97
            else None
        )

    station_ids = [
        "9",
        "9",
        "009",
        "2",
        "3",
        "77",
        "9" * 18,
        "9" * 19,
        "12a",
        "٣",
        " 9",
        "",
        None,
    ]
    return [
        record(
            rng.choice(station_ids),
            rng.choice(["2024-02-26 02:15", "2024-02-29 02:15", "2024-02-29 09:00"]),
            rng.choice(
                [
                    None,
                    [],
                    *(
                        [make_random_entry() for _ in range(size)]
                        for size in (1, 3, 5, 5)
                    ),
                ]
            ),
            latitude=rng.choice(["4500000", "4500000.25", "", None, "45,1"]),
            longitude=rng.choice(["-100000", "100000", None]),
            cp=rng.choice(POSTAL_CODES),
            adresse=rng.choice([None, [], [""], [None, "x"], [" 1 rue ", "2 rue"]]),
            ville=["Alpha"],
        )
        for _ in range(400)
    ]


def _generate_communes() -> list[dict]:
    columns = "code_insee code_postal dep_code reg_nom population superficie_hectare latitude_centre longitude_centre"
    rows = [
        ("01002", "01000", "01", "Nord", 100.0, 100.0, 45.0, 1.1),
        ("01001", "01000", "02", None, 900.0, 100.0, 45.0, 1.1),
        ("01003", "01100", "01", "Nord", 100.0, 100.0, 48.0, 0.0),
        ("01004", "01100", "01", "Nord", None, 5000.0, None, 3.0),
        ("2A004", "2A004", None, "unknown", 99.0, 0.0, -21.1, 55.5),
        ("97001", "", "97", "Sud", 99.0, 100.0, -45.0, -179.0),
        ("97002", None, "97", "Sud", 1.0, 1.0, 44.3, 3.05),
    ]
    return [dict(zip(columns.split(), row)) for row in rows]


def _generate_commune_files() -> list[dict]:
    names = [
        '"Alpha, dit ""le Haut"""',
        '"Deux\r\nlignes\n"',
        "Barre\\",
        " Bêta ",
        '""',
        'Tuyau 5"',
        '""""',
    ]
    lines = [
        ["01001", name, "01000", "", "Nord", "800", "", '"16.5"', *["-1e2"] * 8]
        for name in names
    ]
    standard_csv = "\n".join(
        ",".join(line) for line in [COMMUNES.names, *lines, lines[0]]
    )
    reversed_columns_csv = "".join(
        ",".join(reversed(line)) + "\r\n" for line in [COMMUNES.names, *lines]
    )
    texts = [standard_csv, reversed_columns_csv, ",".join(COMMUNES.names), ""]
    return [
        {"file_name": f"communes_{index}.csv", "csv_text": text}
        for index, text in enumerate(texts)
    ]


def _generate_quotes(rng: random.Random) -> list[dict]:
    days = [
        date(2023, 10, 2) + timedelta(days=offset)
        for offset in range(140)
        if offset % 7 < 5 and offset // 7 != 5
    ]
    rows = [
        {name: rng.choice([None, 0, *range(70, 78)]) for name in WIDE_QUOTES.names[:11]}
        | {"quote_date": day}
        for day in days
    ]
    boundary_rows = [
        {"quote_date": date(2019, 3, day), "volume_bz": 0} for day in (2, 3)
    ]
    return [*rows, *boundary_rows, {"quote_date": date(2020, 1, 1)}]


def _generate_listing() -> list[dict]:
    files = {
        "daily_prices/year=2023/month=09/day=30/data.parquet": "2023-10-01",
        "daily_prices/year=2023/month=09/data.parquet": "2023-10-01",
        "daily_prices/year=2023/month=10/day=01/data.parquet": "2023-12-02",
        "daily_prices/year=2023/month=10/data.parquet": "2023-12-01",
        "daily_prices/year=2023/month=12/day=03/data.parquet": "2023-12-04",
        "daily_prices/year=2023/month=12/data.parquet\n": "2024-01-01",
        "daily_prices/year=2024/month=01/day=31/data.parquet": "2024-02-01",
        "daily_prices/year=2024/month=1/data.parquet": "2024-02-01",
        "daily_prices/year=2024/month=02/day=29/data.parquet": "2024-03-01",
        "daily_prices/year=2024/month=02/day=30/data.parquet": "2024-03-01",
        "daily_prices/year=2024/month=02/data.parquet": "2024-03-01",
        "daily_prices/year=2024/month=04/data.parquet": "2024-03-01",
        "daily_prices/year=2024/month=13/data.parquet": "2024-03-01",
        "daily_prices/year=2024/month=03/day=01/dataxparquet": "2024-03-01",
        "Daily_prices/year=2024/month=03/day=02/data.parquet": "2024-03-01",
        "backup/daily_prices/year=2024/month=03/day=02/data.parquet": "2024-03-01",
    }
    return [
        {"file_path": path, "size_bytes": len(path), "modified_at": at(day)}
        for path, day in files.items()
    ]
