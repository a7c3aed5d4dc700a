WITH calendar AS (
    SELECT unnest(generate_series(min(p_maj_date), max(p_maj_date), INTERVAL 1 DAY))::DATE AS price_date
    FROM daily_prices
),
standing AS (
    SELECT price_date, p_carburant, p_prix
    FROM calendar JOIN daily_prices ON p_maj_date BETWEEN price_date - 30 AND price_date
    QUALIFY row_number() OVER (PARTITION BY price_date, s_id, p_carburant ORDER BY p_maj DESC, p_prix DESC) = 1
)
SELECT price_date, p_carburant, count(*) AS n_stations, avg(p_prix) AS mean_price
FROM standing
GROUP BY ALL
