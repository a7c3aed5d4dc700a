WITH weekly AS (
    SELECT s_id, s_pop, p_carburant, date_trunc('week', p_maj_date)::DATE AS week_start, p_prix
    FROM daily_prices
    WHERE s_pop IN ('A', 'R')
    QUALIFY row_number() OVER (PARTITION BY s_id, s_pop, p_carburant, week_start ORDER BY p_maj DESC, p_prix DESC) = 1
),
sides AS (
    SELECT week_start, p_carburant,
           count(*) FILTER (s_pop = 'A') AS n_motorway, count(*) FILTER (s_pop = 'R') AS n_road,
           list(round(p_prix * 1000)::BIGINT ORDER BY p_prix) FILTER (s_pop = 'A') AS motorway,
           list(round(p_prix * 1000)::BIGINT ORDER BY p_prix) FILTER (s_pop = 'R') AS road
    FROM weekly
    GROUP BY ALL
)
SELECT week_start, p_carburant, n_motorway, n_road,
       motorway[(n_motorway + 1) // 2] AS motorway_mills, road[(n_road + 1) // 2] AS road_mills,
       motorway_mills - road_mills AS premium_mills
FROM sides
