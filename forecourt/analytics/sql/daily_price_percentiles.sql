WITH closings AS (
    SELECT s_id, p_carburant, p_maj_date, p_prix
    FROM daily_prices
    QUALIFY row_number() OVER (PARTITION BY s_id, p_carburant, p_maj_date ORDER BY p_maj DESC, p_prix DESC) = 1
),
days AS (
    SELECT p_maj_date, p_carburant, count(*) AS n, list(p_prix ORDER BY p_prix) AS sorted
    FROM closings
    GROUP BY ALL
)
SELECT p_maj_date, p_carburant, n AS n_stations, sorted[1] AS min_price, sorted[(n + 9) // 10] AS p10,
       sorted[(n + 1) // 2] AS p50, sorted[(9 * n + 9) // 10] AS p90, sorted[n] AS max_price
FROM days
