SELECT p_maj_date, p_carburant, count(*) AS n_updates, avg(p_prix) AS prix,
       min(p_prix) AS min_price, max(p_prix) AS max_price
FROM daily_prices
GROUP BY ALL
