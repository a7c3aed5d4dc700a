WITH closes AS (
    SELECT quote_date, close_bz FROM market_quotes WHERE close_bz IS NOT NULL
),
means AS (
    SELECT p_maj_date, p_carburant, avg(p_prix) AS mean_price
    FROM daily_prices
    WHERE p_prix BETWEEN 0.5 AND 3
    GROUP BY ALL
),
lagged AS (
    SELECT *, unnest(range(31))::INT AS lag_days FROM means
),
pairs AS (
    SELECT *, if(close_bz IS NULL, NULL, mean_price) AS pump
    FROM lagged ASOF LEFT JOIN closes ON p_maj_date - lag_days >= quote_date
)
SELECT p_carburant, lag_days, count(close_bz) AS n_days,
       CASE WHEN count(close_bz) >= 3 AND max(pump) - min(pump) >= 1e-6 AND max(close_bz) - min(close_bz) >= 1e-6
            THEN corr(pump, close_bz)
       END AS correlation
FROM pairs
GROUP BY ALL
