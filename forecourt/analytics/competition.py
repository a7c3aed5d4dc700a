"""Competition analysis between nearby stations."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from forecourt.functions.calendar import time_slot
from forecourt.functions.geo import AXES
from forecourt.operators.components import group_stations
from forecourt.operators.grouping import MAX_HOT_KEYS
from forecourt.operators.lookup import LookupTable, join_lookup
from forecourt.operators.neighbours import (
    Neighbourhoods,
    build_patch_edges,
    find_nearest_neighbours,
    find_neighbourhoods,
    patch,
)
from forecourt.operators.prices import (
    current_prices,
    get_price_changes,
    get_station_points,
)
from forecourt.schemas import SERIES_KEY
from forecourt.session import materialize, run_concurrently

# Stations with the same location, fuel and price are grouped into one offer for the neighbour search.
_OFFER_COLUMNS = (*AXES, "p_carburant", "p_prix")

# A timeline holds one fuel's price changes for a competitor and all stations that have it as their nearest competitor.
_TIMELINE_KEY = ("rival_id", "p_carburant")
CHANGES_PER_SHARE = 100_000


def compare_competitor_prices(
    prices: DataFrame, today: date, km: float = 2
) -> DataFrame:
    """Return each current price with the count, minimum and mean of competitor prices within `km`."""
    stations = materialize(
        current_prices(prices, today)
        .join(get_station_points(prices), "s_id")
        .drop("p_maj")
    )
    offers = materialize(stations.groupBy(*_OFFER_COLUMNS).agg(count("*").alias("n")))
    neighbourhoods = find_neighbourhoods(offers, km, ["p_carburant"])
    partial_stats = _aggregate_pair_stats(neighbourhoods.pairs())
    if neighbourhoods.blocks is not None:
        partial_stats = partial_stats.unionByName(_aggregate_cell_stats(neighbourhoods))
    totals = partial_stats.groupBy(*_OFFER_COLUMNS).agg(
        *(
            F.sum(column).alias(column)
            for column in ("n_all", "n_cheaper", "n_equal", "sum_different")
        ),
        F.min("lowest_different").alias("lowest_different"),
    )

    # Subtract the station itself, which is counted in both n_all and n_equal.
    price = col("p_prix")
    n_competitors = col("n_all") - 1
    n_matching = col("n_equal") - 1
    return join_lookup(stations, totals, _OFFER_COLUMNS).select(
        *SERIES_KEY,
        price,
        n_competitors.alias("n_rivals"),
        zeroifnull("n_cheaper").alias("n_cheaper"),
        least("lowest_different", when(n_matching > 0, price)).alias(
            "lowest_rival_price"
        ),
        try_divide(
            zeroifnull("sum_different") + n_matching * price, n_competitors
        ).alias("mean_rival_price"),
    )


def _aggregate_pair_stats(pairs: DataFrame) -> DataFrame:
    own_price = col("p_prix")
    other_price = col("other_p_prix")
    n = col("other_n")
    return pairs.select(
        *_OFFER_COLUMNS,
        n.alias("n_all"),
        when(other_price < own_price, n).alias("n_cheaper"),
        when(other_price == own_price, n).alias("n_equal"),
        when(other_price != own_price, n * other_price).alias("sum_different"),
        when(other_price != own_price, other_price).alias("lowest_different"),
    )


def _aggregate_cell_stats(neighbourhoods: Neighbourhoods) -> DataFrame:
    """Rank each cell's offers against a combined price histogram of the cells entirely within its search radius."""
    price, n = col("p_prix"), col("n")
    histograms = neighbourhoods.members.groupBy("cell", price).agg(F.sum(n).alias("n"))
    neighbour_histograms = neighbourhoods.blocks.select("cell", "other_cell").join(
        histograms.withColumnRenamed("cell", "other_cell"), "other_cell"
    )
    prices_to_rank = histograms.drop("n").join(
        neighbourhoods.blocks, "cell", "left_semi"
    )

    price_window = Window.partitionBy("cell").orderBy(price)
    cell_window = price_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lower_window = price_window.rowsBetween(Window.unboundedPreceding, -1)
    higher_window = (
        Window.partitionBy("cell")
        .orderBy(price.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    min_price = F.min(when(n > 0, price))
    total = F.sum(n * price)
    ranks = (
        neighbour_histograms.unionByName(prices_to_rank, allowMissingColumns=True)
        .groupBy("cell", price)
        .agg(F.sum(n).alias("n"))
        .select(
            "cell",
            price,
            F.sum(n).over(cell_window).alias("n_all"),
            F.sum(n).over(lower_window).alias("n_cheaper"),
            n.alias("n_equal"),
            (
                zeroifnull(total.over(lower_window))
                + zeroifnull(total.over(higher_window))
            ).alias("sum_different"),
            least(min_price.over(lower_window), min_price.over(higher_window)).alias(
                "lowest_different"
            ),
        )
    )
    return join_lookup(neighbourhoods.members, ranks, ["cell", "p_prix"]).drop(
        "cell", "n"
    )


def find_nearest_competitors(prices: DataFrame, km: float) -> DataFrame:
    """Find each series' rival_id: the nearest other station within `km` selling the same fuel, with ties broken by id."""
    fuel, station_id = "p_carburant", col("s_id")
    sellers = materialize(
        prices.select(*SERIES_KEY).distinct().join(get_station_points(prices), "s_id")
    )
    # The lowest id at a location is the nearest competitor of all others there, so only these representatives need a search.
    representatives = materialize(
        sellers.groupBy(*AXES, fuel).agg(F.min(station_id).alias("head"))
    )
    colocated = join_lookup(sellers, representatives, [*AXES, fuel]).filter(
        station_id != col("head")
    )
    second_lowest_ids = colocated.groupBy("head", fuel).agg(
        F.min(station_id).alias("second")
    )
    candidates = find_nearest_neighbours(representatives, km, "head", [fuel]).join(
        second_lowest_ids, ["head", fuel], "full"
    )
    return (
        colocated.select(station_id, fuel, "head")
        .union(candidates.select("head", fuel, coalesce("second", "neighbour_id")))
        .toDF(*SERIES_KEY, "rival_id")
    )


def count_follower_changes(
    prices: DataFrame, km: float = 2, max_delay: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Count each series' price changes that follow its nearest competitor's, in the same direction, within `max_delay`.

    Competitor and follower changes are merged in timestamp order. Each change is compared only with the competitor's
    latest earlier change in that direction, avoiding join fan-out for competitors with many updates or followers.
    """
    competitors, changes = run_concurrently(
        prices.sparkSession,
        lambda: materialize(find_nearest_competitors(prices, km)),
        lambda: materialize(get_price_changes(prices)),
    )
    changed_at = col("p_maj")
    is_competitor = _is_competitor_change()
    # Sort competitor rows last on timestamp ties, because only a strictly earlier change can be followed.
    running_window = (
        Window.partitionBy(*_TIMELINE_KEY, "is_rise", "share")
        .orderBy(changed_at, is_competitor)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counts = (
        _build_timelines(changes, competitors, max_delay)
        .withColumn(
            "follows",
            changed_at - F.max(when(is_competitor, changed_at)).over(running_window)
            <= lit(max_delay),
        )
        .filter(~is_competitor)
        .groupBy(*SERIES_KEY)
        .agg(count("*").alias("n_changes"), count_if("follows").alias("n_following"))
    )
    return competitors.join(counts, list(SERIES_KEY), "left").fillna(
        0, ["n_changes", "n_following"]
    )


def _build_timelines(
    changes: DataFrame, competitors: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Key each change by its series' rival_id, and duplicate each competitor's changes under its own id.

    Most timelines fit in one salt bucket (`share`). Those too large for a task are salted by time slots of length
    `max_delay`, with competitor changes replicated to the next slot's bucket to preserve matches across slots.
    """
    followed_series = competitors.select(
        col("rival_id").alias("s_id"), "p_carburant"
    ).distinct()
    competitor_lookup = LookupTable(
        competitors.join(
            followed_series.withColumn("is_followed", lit(True)),
            list(SERIES_KEY),
            "left",
        ),
        SERIES_KEY,
    )

    def assign_timelines(df: DataFrame) -> DataFrame:
        timeline_ids = when(col("is_followed"), array("rival_id", "s_id")).otherwise(
            array("rival_id")
        )
        return competitor_lookup.attach_to(df).withColumn(
            "rival_id", explode(timeline_ids)
        )

    hot_keys = (
        assign_timelines(changes.groupBy(*SERIES_KEY).count())
        .groupBy(*_TIMELINE_KEY)
        .agg(ceil(F.sum("count") / CHANGES_PER_SHARE).alias("n_shares"))
        .filter(col("n_shares") > 1)
        .orderBy(desc("n_shares"))
        .limit(MAX_HOT_KEYS)
    )
    slot = time_slot("p_maj", max_delay)
    n_buckets = col("n_shares")
    salts = (
        when(n_buckets.isNull(), lit([0]))
        .when(_is_competitor_change(), array(slot % n_buckets, (slot + 1) % n_buckets))
        .otherwise(array(slot % n_buckets))
    )
    return (
        assign_timelines(changes)
        .join(broadcast(hot_keys), list(_TIMELINE_KEY), "left")
        .withColumn("share", explode(salts))
    )


def _is_competitor_change() -> Column:
    return col("s_id") == col("rival_id")


def cluster_local_markets(prices: DataFrame, km: float = 1) -> DataFrame:
    """Cluster geolocated stations into markets: connected components whose edges link stations at most `km` apart."""
    stations = materialize(get_station_points(prices))
    edges = build_patch_edges(materialize(stations.select(*AXES).distinct()), km)
    components = group_stations(stations.select("s_id", patch(km).alias("node")), edges)
    return components.toDF("s_id", "market_id", "market_size")
