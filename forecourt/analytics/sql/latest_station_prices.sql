SELECT s_id, p_carburant, p_maj_date, p_prix
FROM daily_prices
WHERE p_maj_date BETWEEN '2024-02-01' AND '2024-12-31'
QUALIFY row_number() OVER (PARTITION BY s_id, p_carburant ORDER BY p_maj DESC, p_prix DESC) = 1
