WITH updates AS (
    SELECT s_id, p_carburant, p_maj, p_maj_date, max(p_prix) AS p_prix FROM daily_prices GROUP BY ALL
),
steps AS (
    SELECT *, lag(p_maj) OVER series AS previous_maj, lag(p_prix) OVER series AS previous_prix
    FROM updates
    WINDOW series AS (PARTITION BY s_id, p_carburant ORDER BY p_maj)
)
SELECT date_trunc('week', p_maj_date)::DATE AS week_start, p_carburant,
       count(*) FILTER (change > 0) AS n_rises,
       count(*) FILTER (change < 0) AS n_cuts,
       count(*) FILTER (change = 0) AS n_unchanged,
       avg(change) FILTER (change > 0) AS mean_rise_mills,
       avg(-change) FILTER (change < 0) AS mean_cut_mills
FROM (SELECT *, round(p_prix * 1000) - round(previous_prix * 1000) AS change FROM steps)
WHERE change IS NOT NULL
GROUP BY ALL
