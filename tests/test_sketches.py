"""Test that approximate results match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from forecourt.analytics import queries
from forecourt.analytics.sketches import StationSketches
from tests.builders import make_dataframe, price, write_tables
from tests.comparing import connect, collect_rows


@pytest.fixture(scope="module")
def many_stations_dir(tmp_path_factory) -> str:
    """Write a dataset with more stations and prices than the sketches can represent exactly."""
    station_ids = [*range(100, 60_100), *[1] * 30_000, *[2] * 930, *[3] * 440]
    rows = [
        price(s_id, "2024-02-01", i * 7919 % 100_003 / 50_000)
        for i, s_id in enumerate(station_ids)
    ]
    return write_tables(
        tmp_path_factory.mktemp("many"),
        daily_prices=sorted(rows, key=lambda row: row["p_prix"]),
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir", "many_stations_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_active_stations_within_error_bounds(spark, data_dir):
    exact = connect(data_dir).sql("""
        SELECT coalesce(period, 'all'), p_carburant, count(*), count(DISTINCT s_id)
        FROM (SELECT *, strftime(p_maj, '%Y-%m') AS period FROM daily_prices)
        GROUP BY CUBE (period, p_carburant) HAVING count(*) > 0
    """)
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(queries.approx_active_stations(spark, data_dir))
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact.fetchall()}, rel=0.05, abs=2
    )


def test_daily_sketches_merge_over_date_range(spark, tmp_path):
    store = StationSketches(spark, str(tmp_path))
    for day, station_ids in [
        ("2024-01-31", (1, 2)),
        ("2024-02-01", (8, 9)),
        ("2024-02-02", (5,)),
        ("2024-02-01", (2, 3)),
    ]:
        store.replace_days(
            make_dataframe(
                spark, "daily_prices", [price(s_id, day) for s_id in station_ids]
            )
        )
    assert collect_rows(store.between(date(2024, 1, 31), date(2024, 2, 1))) == [
        ("Gazole", 4, 3)
    ]


def test_approx_quantiles_within_rank_error_bounds(spark, data_dir):
    groups = connect(data_dir).sql("""
        SELECT date_trunc('month', p_maj)::DATE, p_carburant, list(p_prix ORDER BY p_prix)
        FROM daily_prices GROUP BY ALL
    """)
    estimates = {
        row[:3]: row[3:]
        for row in collect_rows(queries.approx_price_quantiles(spark, data_dir))
    }
    assert len(estimates) == 5 * len(groups)
    for month, fuel, prices in groups.fetchall():
        n, previous_value = len(prices), prices[0]
        for percentile in (1, 10, 50, 90, 99):
            n_rows, value = estimates[month, fuel, percentile]
            min_rank = bisect_left(prices, value) + 1
            max_rank = bisect_right(prices, value)
            tolerance = 0.005 * n + 1
            assert n_rows == n and min_rank <= max_rank and value >= previous_value
            assert min_rank - tolerance <= percentile / 100 * n <= max_rank + tolerance
            previous_value = value


def test_approx_heavy_hitters_within_error_bounds(spark, data_dir):
    exact = connect(data_dir).sql("""
        SELECT date_trunc('month', p_maj)::DATE AS month_start, s_id,
               sum(count(*)) OVER (PARTITION BY month_start), count(*)
        FROM daily_prices GROUP BY month_start, s_id
    """)
    exact_counts = {row[:3]: row[3] for row in exact.fetchall()}
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(queries.approx_heavy_posters(spark, data_dir))
    }
    assert {
        key for key, n in exact_counts.items() if n >= 0.01 * key[2]
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.005 * key[2] >= abs(estimate - exact_counts[key])
