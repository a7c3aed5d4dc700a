WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(p_maj_date)), max(p_maj_date), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM daily_prices
),
active AS (
    SELECT DISTINCT s_id, date_trunc('month', p_maj_date)::DATE AS active_in FROM daily_prices
),
presence AS (
    SELECT month_start, s_id,
           bool_or(active_in = month_start) AS now,
           bool_or(active_in < month_start) AS earlier,
           bool_or(active_in = month_start - INTERVAL 1 MONTH) AS just_before
    FROM months JOIN active ON active_in <= month_start
    GROUP BY ALL
)
SELECT month_start,
       count(*) FILTER (now) AS n_active,
       count(*) FILTER (now AND NOT earlier) AS n_new,
       count(*) FILTER (now AND earlier AND NOT just_before) AS n_returned,
       count(*) FILTER (just_before AND NOT now) AS n_lost
FROM presence
GROUP BY ALL
