import re
import sys
import unicodedata
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from forecourt.functions import calendar, geo, parsing, text
from forecourt.functions.prices import mills
from forecourt.operators.prices import recent_months_start
from forecourt.session import setting


def apply_to_values(spark, function, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("function", "readable", "unreadable"),
    [
        (
            parsing.parse_integer,
            {"007": 7, "9" * 18: 10**18 - 1},
            ["9" * 19, "-1", "1.0", "7\n", " 7", "٣"],
        ),
        (
            parsing.parse_decimal,
            {"1.850": 1.85, "-2": -2.0},
            ["1,8", "NaN", "1e0", "1.", ".5", "+1", "1.5d"],
        ),
        (
            parsing.scale_coordinate,
            {"4839000.5": 48.390005, "-448600": -4.486},
            ["n/d"],
        ),
        (
            parsing.parse_update_time,
            {
                time: datetime.fromisoformat(time)
                for time in ("2024-02-29T23:59:59", "2024-03-31 02:30:00")
            },
            [
                "2023-02-29 00:00:00",
                "2024-01-01 24:00:00",
                "2024-01-01 00:00:60",
                "0000-01-01 00:00:00",
                "2024",
            ],
        ),
    ],
)
def test_parsers_accept_only_well_formed_input(
    spark, ansi, function, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, "", None])
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert apply_to_values(spark, function, expected) == list(expected.values())


def test_first_child_text(spark):
    arrays = [[" a ", "b"], ["", "b"], [None, "b"], [], None]
    assert apply_to_values(
        spark, parsing.first_child_text, arrays, "array<string>"
    ) == [" a ", None, None, None, None]


def test_mills_rounds_half_away_from_zero(spark):
    prices = [1.859, 1.0005000001, 0.0625, -0.0625, 0.0, None]
    assert apply_to_values(spark, lambda _: mills("value"), prices, "double") == [
        1859,
        1001,
        63,
        -63,
        0,
        None,
    ]


def test_clean_brand(spark):
    assert apply_to_values(
        spark, text.clean_brand, ["\u00a0: A:B \n c\u2003\n", " : ", None]
    ) == ["AB \n c", "", None]


def test_address_key(spark):
    assert apply_to_values(
        spark, text.address_key, ["\t1  RUE\u00a0ÉTÉ\r\n", " \n"]
    ) == ["1 rue été", ""]


def test_brand_key_equals_canonical_decomposition_for_every_character(spark):
    characters = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    expected = re.sub("[^a-z0-9]", "", unicodedata.normalize("NFD", characters).lower())
    assert apply_to_values(spark, text.brand_key, [characters]) == [expected]


def test_date_series_is_null_when_start_is_after_end(spark):
    starts = [date(2024, 2, 29), date(2024, 3, 2)]
    series = apply_to_values(
        spark,
        lambda start: calendar.date_series(start, lit(date(2024, 3, 1))),
        starts,
        "date",
    )
    assert series == [[date(2024, 2, 29), date(2024, 3, 1)], None]


@pytest.mark.parametrize(
    ("today", "start"),
    [
        (date(2024, 2, 3), date(2024, 1, 1)),
        (date(2024, 2, 4), date(2024, 2, 1)),
        (date(2024, 1, 2), date(2023, 12, 1)),
    ],
)
def test_recent_months_start_handles_month_and_year_boundaries(today, start):
    assert recent_months_start(today) == start


@pytest.mark.parametrize(
    ("ends", "degrees"),
    [
        ((45, 3, 46, 3), 1),
        ((0, 179.5, 0, -179.5), 1),
        ((89, 0, 89, 180), 2),
        ((45, 3, -45, -177), 180),
        ((45, 3, 45, 3), 0),
    ],
)
def test_great_circle_distance(spark, ends, degrees):
    coords_df = spark.createDataFrame(
        [tuple(map(float, ends))], "a double, b double, c double, d double"
    )
    points_df = coords_df.select(
        *geo.to_cartesian("a", "b"), *geo.to_cartesian("c", "d", "other_")
    )
    distance = points_df.select(geo.great_circle_km(geo.chord_distance_km())).first()[0]
    assert distance == pytest.approx(geo.HALF_CIRCUMFERENCE_KM * degrees / 180)
