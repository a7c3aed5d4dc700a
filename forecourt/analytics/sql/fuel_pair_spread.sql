WITH updates AS (
    SELECT s_id, p_carburant, p_maj, p_maj_date, max(p_prix) AS p_prix FROM daily_prices GROUP BY ALL
),
pairs AS (
    SELECT u.*, (round(u.p_prix * 1000) - round(base.p_prix * 1000))::BIGINT AS spread
    FROM updates AS u
    ASOF JOIN (SELECT * FROM updates WHERE p_carburant = 'E10') AS base
      ON base.s_id = u.s_id AND u.p_maj >= base.p_maj
    WHERE u.p_carburant IN ('SP98', 'E85', 'Gazole') AND base.p_maj >= u.p_maj - INTERVAL 7 DAY
)
SELECT s_id, p_carburant, date_trunc('month', p_maj_date)::DATE AS month_start, count(*) AS n_pairs,
       sum(spread)::BIGINT AS sum_spread_mills, min(spread) AS min_spread_mills, max(spread) AS max_spread_mills
FROM pairs
GROUP BY ALL
