SELECT p_maj_date, p_carburant, avg(p_prix) AS prix
FROM daily_prices
WHERE p_maj_date >= '2023-12-04'
GROUP BY ALL
