SELECT p_maj_date, p_carburant, avg(p_prix) AS prix
FROM daily_prices
GROUP BY ALL
