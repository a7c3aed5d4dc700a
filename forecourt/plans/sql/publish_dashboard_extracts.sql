SELECT 'avg_prix' AS extract_name, count(*) AS n_rows
FROM (SELECT DISTINCT p_maj_date, p_carburant FROM daily_prices)
UNION ALL
SELECT 'prix_jour', count(*)
FROM (SELECT DISTINCT s_id, p_carburant FROM daily_prices WHERE p_maj_date BETWEEN '2024-02-01' AND '2024-12-31')
UNION ALL
SELECT 'stations', count(*)
FROM (SELECT DISTINCT s_id, s_latitude, s_longitude, s_cp, s_pop, s_adresse, s_ville FROM daily_prices)
UNION ALL
SELECT 'communes', count(*)
FROM communes
UNION ALL
SELECT 'stocks', count(coalesce(close_bz, high_bz, low_bz, open_bz, volume_bz))
FROM market_quotes
WHERE quote_date >= '2019-03-03'
