WITH closes AS (
    SELECT quote_date, close_bz FROM market_quotes WHERE close_bz IS NOT NULL
),
means AS (
    SELECT p_maj_date, p_carburant, avg(p_prix) AS mean_price FROM daily_prices GROUP BY ALL
)
SELECT means.*, quote_date, close_bz AS crude_close,
       mean_price / (nullif(close_bz, 0) / 158.987) AS price_to_crude
FROM means ASOF LEFT JOIN closes ON p_maj_date >= quote_date
