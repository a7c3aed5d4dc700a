WITH closings AS (
    SELECT s_id, p_carburant, p_maj_date, p_prix
    FROM daily_prices
    WHERE p_prix > 0
    QUALIFY row_number() OVER (PARTITION BY s_id, p_carburant, p_maj_date ORDER BY p_maj DESC, p_prix DESC) = 1
),
compared AS (
    SELECT *, avg(p_prix) OVER (PARTITION BY p_maj_date, p_carburant) AS market_price FROM closings
)
SELECT date_trunc('month', p_maj_date)::DATE AS month_start, p_carburant, marque,
       count(DISTINCT s_id) AS n_stations, count(*) AS n_station_days, avg(p_prix) AS mean_price,
       sum(p_prix) / sum(market_price) AS price_ratio
FROM compared LEFT JOIN station_infos ON id_pdv = s_id
GROUP BY ALL
