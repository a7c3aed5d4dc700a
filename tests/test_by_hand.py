"""Edge-case tests for the reports, using small synthetic inputs and hand-computed expected results."""

from collections import Counter
from datetime import date, timedelta
from itertools import chain

from pyspark.sql import functions as F

from forecourt.analytics import competition, history, shortages, stations
from tests.builders import at, feed_archive, make_dataframe, pdv, price, stock_out
from tests.comparing import assert_same_rows

PERIODS_SCHEMA = (
    "s_id long, p_carburant string, out_from timestamp_ntz, out_until timestamp_ntz"
)


def test_base_price_is_valid_for_exactly_seven_days(spark):
    rows = [price(1, "2024-02-01 08:00", 1.7, "E10")]
    rows += [
        price(1, "2024-02-01 07:59:59", 1.0),
        price(1, "2024-02-01 08:00", 1.75),
        price(1, "2024-02-08 08:00", 1.68),
        price(1, "2024-02-08 08:00:01", 9.0),
    ]
    spreads_df = history.compute_fuel_spreads(
        make_dataframe(spark, "daily_prices", rows)
    )
    assert_same_rows(spreads_df, [(1, "Gazole", date(2024, 2, 1), 2, 30, -20, 50)])


def test_follower_change_requires_same_direction_within_three_hours(spark):
    leader = {
        "01 00:00": 1.5,
        "02 08:00": 1.6,
        "03 08:00": 1.7,
        "04 08:00": 1.8,
        "05 08:00": 1.9,
    }
    follower = {
        "01 00:00": 1.5,
        "02 11:00": 1.6,
        "03 11:00:01": 1.7,
        "04 08:00": 1.8,
        "05 09:00": 1.7,
    }
    rows = [
        price(
            s_id,
            f"2024-02-{time}",
            p_prix,
            s_latitude=45 + s_id / 1000,
            s_longitude=1.0,
        )
        for s_id, series in ((1, leader), (2, follower))
        for time, p_prix in series.items()
    ]
    counts_df = competition.count_follower_changes(
        make_dataframe(spark, "daily_prices", rows)
    )
    assert_same_rows(counts_df, [(1, "Gazole", 2, 4, 0), (2, "Gazole", 1, 4, 1)])


def test_follower_counts_handle_duplicates_and_nulls(spark):
    def updates(
        s_id: int | None, fuel: str | None, by_hour: dict[int, float | None]
    ) -> list[dict]:
        coords = {"s_latitude": 45 + (s_id or 0) ** 2 / 1000, "s_longitude": 1.0}
        return [
            price(s_id, f"2024-02-01 {hour:02}:00", p_prix, fuel, **coords)
            for hour, p_prix in by_hour.items()
        ]

    rows = updates(1, "E10", {0: 1.5, 8: 1.6, 12: None, 13: 1.9}) + updates(
        2, "E10", {0: 1.5, 9: 1.6, 10: 1.7, 14: 1.8}
    )
    rows += updates(3, "E10", {11: 1.6}) + [
        row | {"p_maj": None} for row in updates(3, "E10", {0: 1.5})
    ]
    rows += updates(4, "E10", {0: 1.5}) + updates(None, "E10", {0: 1.5, 7: 1.6})
    rows += updates(1, None, {0: 1.5, 8: 1.6}) + updates(2, None, {0: 1.5, 9: 1.6})
    counts_df = competition.count_follower_changes(
        make_dataframe(spark, "daily_prices", rows * 2)
    )
    assert_same_rows(
        counts_df,
        [
            (1, "E10", 2, 1, 0),
            (2, "E10", 1, 3, 2),
            (3, "E10", 2, 1, 1),
            (4, "E10", 3, 0, 0),
        ],
    )


def test_competitor_prices_handle_duplicates_and_nulls(spark):
    offers = [
        (1, "E10", 1.5, 45.0),
        (2, "E10", 1.7, 45.001),
        (3, "E10", 1.6, 46.0),
        (4, "E10", 1.0, None),
    ]
    offers += [(None, "E10", 1.0, 45.0), (1, None, 1.0, 45.0), (2, None, 1.0, 45.001)]
    rows = [
        price(s_id, "2024-03-01", p_prix, fuel, s_latitude=latitude, s_longitude=1.0)
        for s_id, fuel, p_prix, latitude in offers
    ]
    assert_same_rows(
        competition.compare_competitor_prices(
            make_dataframe(spark, "daily_prices", rows * 2), date(2024, 3, 3)
        ),
        [
            (1, "E10", 1.5, 1, 0, 1.7, 1.7),
            (2, "E10", 1.7, 1, 1, 1.5, 1.5),
            (3, "E10", 1.6, 0, 0, None, None),
        ],
    )


def test_price_is_forward_filled_for_thirty_days(spark):
    rows = [
        price(1, "2024-01-01", 1.0),
        price(2, "2024-01-30 08:00", 9.0),
        price(2, "2024-01-30 09:00", 2.0),
    ]
    means_df = history.compute_station_weighted_average(
        make_dataframe(spark, "daily_prices", [*rows, price(2, "2024-02-01", 3.0)])
    )
    recent_df = means_df.filter("price_date >= '2024-01-29'").selectExpr(
        "day(price_date)", "n_stations", "mean_price"
    )
    assert_same_rows(recent_df, [(29, 1, 1.0), (30, 2, 1.5), (31, 2, 1.5), (1, 1, 3.0)])


def test_stock_outs_merge_across_months_and_are_evaluated_at_noon(spark):
    def notice(start: str, end: str | None = None) -> str:
        return stock_out(f"2024-{start} 12:00:00", end and f"2024-{end}T12:00:00")

    overlapping = [
        notice("01-01"),
        notice("01-01", "03-01"),
        notice("02-01", "02-02"),
        notice("03-01", "03-02"),
    ]
    archive = feed_archive(
        "annee",
        "2024-01-01",
        pdv("01", *overlapping, notice("03-03"), notice("05-01", "05-02")),
    )
    periods_df = shortages.stock_outs(make_dataframe(spark, "feed_archives", [archive]))
    expected = [
        (at("2024-01-01 12:00"), at("2024-03-02 12:00"), 3),
        (at("2024-03-03 12:00"), None, 2),
    ]
    assert_same_rows(periods_df.drop("s_id", "p_carburant"), expected)

    prices_df = make_dataframe(
        spark,
        "daily_prices",
        [price(1, "2024-03-01", s_cp="01000"), price(2, "2024-03-03", s_cp="01100")],
    )
    rates_df = shortages.compute_daily_shortage_rates(prices_df, periods_df).withColumn(
        "stock_date", F.day("stock_date")
    )
    expected = [
        (1, "01", "Gazole", 1, 1.0),
        (2, "01", "Gazole", 1, 0.0),
        (3, "01", "Gazole", 2, 0.5),
    ]
    assert_same_rows(rates_df.drop("n_out"), expected)


def test_adjacent_stock_outs_merge_ignoring_duplicate_and_malformed_notices(spark):
    first = stock_out("2024-01-01 00:00:00", "2024-03-01 00:00:00")
    malformed = stock_out(None)
    adjacent = pdv(
        "1",
        first,
        stock_out("2024-03-01 00:00:00"),
        stock_out("2023-01-01 00:00:00", nom=None),
    )
    with_gap = pdv("2", first, stock_out("2024-03-01 00:00:01"), malformed)
    archive = feed_archive(
        "annee",
        "2024-01-01",
        adjacent,
        with_gap,
        pdv(None, first),
        pdv("x", first),
        pdv("3"),
    )
    assert_same_rows(
        shortages.stock_outs(make_dataframe(spark, "feed_archives", [archive] * 2)),
        [
            (1, "Gazole", at("2024-01-01"), None, 2),
            (2, "Gazole", at("2024-01-01"), at("2024-03-01"), 1),
            (2, "Gazole", at("2024-03-01 00:00:01"), None, 1),
        ],
    )


def test_station_is_active_for_thirty_days_after_each_update_regardless_of_start_date(
    spark,
):
    starts = [date(2023, 12, 20) + timedelta(days=offset) for offset in range(33)]
    update_dates = [
        (start, start + timedelta(days=gap))
        for start in starts
        for gap in (29, 30, 31, 32, 33, 150)
    ]
    rows = [
        price(s_id, str(day), s_cp="01000")
        for s_id, days in enumerate(update_dates)
        for day in days
    ]
    rates_df = shortages.compute_daily_shortage_rates(
        make_dataframe(spark, "daily_prices", rows),
        spark.createDataFrame([], PERIODS_SCHEMA),
    )

    active_dates = (
        {day + timedelta(days=offset) for day in days for offset in range(31)}
        for days in update_dates
    )
    counts = Counter(chain(*active_dates))
    last_day = max(chain(*update_dates))
    assert_same_rows(
        rates_df,
        [
            (day, "01", "Gazole", n, 0, 0.0)
            for day, n in counts.items()
            if day <= last_day
        ],
    )


def test_shortage_rates_handle_duplicates_and_nulls(spark):
    rows = [
        price(1, "2024-02-01", s_cp="01000"),
        price(1, "2024-02-03", fuel=None),
        price(2, "2024-02-02"),
    ]
    rows += [
        price(None, "2024-02-03", s_cp="02000"),
        price(3, "2024-02-01", s_cp="01000") | {"p_maj_date": None},
    ]
    periods = [
        (1, "Gazole", None, at("2024-02-01 12:00:01")),
        (1, "Gazole", at("2024-01-01"), at("2024-02-03 12:00")),
        (1, "Gazole", at("2024-02-03 12:00:01"), None),
        (1, "E10", at("2024-01-01"), None),
        (2, "Gazole", at("2024-01-01"), at("2024-02-02 13:00")),
        (2, "Gazole", at("2024-02-04"), at("2024-02-01")),
        (None, "Gazole", at("2024-01-01"), None),
    ]
    rates_df = shortages.compute_daily_shortage_rates(
        make_dataframe(spark, "daily_prices", rows * 2),
        spark.createDataFrame(periods * 2, PERIODS_SCHEMA),
    )
    assert_same_rows(
        rates_df.withColumn("stock_date", F.day("stock_date")),
        [
            (1, "01", "Gazole", 1, 1, 1.0),
            (2, "01", "Gazole", 1, 1, 1.0),
            (3, "01", "Gazole", 1, 0, 0.0),
            (3, "01", None, 1, 0, 0.0),
            (2, None, "Gazole", 1, 1, 1.0),
            (3, None, "Gazole", 2, 1, 0.5),
        ],
    )


def test_site_price_history_continues_across_station_id_change(spark):
    updates = [(7, "2024-01-01", 1.0), (7, "2024-02-01", 1.1), (3, "2024-02-01", 1.1)]
    rows = [price(*update, s_latitude=45.0, s_longitude=1.0) for update in updates]
    assert_same_rows(
        stations.build_site_price_history(make_dataframe(spark, "daily_prices", rows)),
        [
            (3, "Gazole", at("2024-01-01"), at("2024-02-01"), 7, 1.0, False),
            (3, "Gazole", at("2024-02-01"), None, 3, 1.1, True),
        ],
    )


def test_shortage_premium_excludes_baseline_spread_and_market_trend(spark):
    station_prices = {
        (1, "01000"): [1.75, 1.9, 1.95, 2.5],
        (2, "01100"): [1.75],
        (3, "02000"): [1.7, 1.8, 1.9],
    }
    rows = [
        price(s_id, f"2024-02-0{day} 08:00", p_prix, s_cp=s_cp)
        for (s_id, s_cp), series in station_prices.items()
        for day, p_prix in enumerate(series, 1)
    ]
    superseded = price(1, "2024-02-02 07:00", 1.0)
    outlier = price(1, "2024-02-02 09:00", 19.0)
    prices_df = make_dataframe(spark, "daily_prices", [*rows, superseded, outlier])
    periods_df = spark.createDataFrame(
        [(2, "Gazole", at("2024-02-02 06:00"), at("2024-02-03 06:00"))],
        "s_id long, p_carburant string, out_from timestamp_ntz, out_until timestamp_ntz",
    )
    response_df = shortages.compute_price_response(
        prices_df, shortages.compute_daily_shortage_rates(prices_df, periods_df)
    )
    assert_same_rows(
        response_df,
        [("01", "Gazole", 3, 1, 0.5, 0.05), ("02", "Gazole", 3, 0, 0.0, None)],
    )
