SELECT s_id, p_carburant, p_maj, max(p_prix) AS p_prix, count(*) AS n_rows, count(DISTINCT p_prix) AS n_prices
FROM daily_prices
GROUP BY ALL
