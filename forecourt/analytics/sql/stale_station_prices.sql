WITH past AS (
    SELECT *, DATE '2024-03-03' - p_maj_date AS age FROM daily_prices WHERE age >= 0
),
newest AS (
    SELECT * FROM past
    QUALIFY row_number() OVER (PARTITION BY s_id, p_carburant ORDER BY p_maj DESC, p_prix DESC) = 1
)
SELECT s_id, p_carburant, p_maj AS last_update, p_prix AS last_price, age::INT AS days_silent,
       s_id IN (SELECT s_id FROM past WHERE age <= 30) AS station_active
FROM newest
WHERE age > 30
