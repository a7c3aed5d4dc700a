WITH calendar AS (
    SELECT unnest(generate_series(min(p_maj_date), max(p_maj_date), INTERVAL 1 DAY))::DATE AS p_maj_date
    FROM daily_prices
),
days AS (
    SELECT p_maj_date, count(s_id) AS n_rows, count(DISTINCT s_id) AS n_stations
    FROM calendar LEFT JOIN daily_prices USING (p_maj_date)
    GROUP BY ALL
)
SELECT d.*, earlier.n_stations AS n_stations_week_before,
       CASE WHEN d.n_rows = 0 THEN 'missing'
            WHEN d.n_stations < earlier.n_stations / 2 THEN 'thin'
            ELSE 'ok' END AS verdict
FROM days AS d
LEFT JOIN days AS earlier ON earlier.p_maj_date = d.p_maj_date - 7
