WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(p_maj_date)), max(p_maj_date), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM daily_prices
)
SELECT last_day(month_start) AS month_end, s_id, p_carburant, p_maj, p_prix,
       (month_end - p_maj_date)::INT AS age_days
FROM months JOIN daily_prices ON p_maj_date <= last_day(month_start)
QUALIFY row_number() OVER (PARTITION BY month_start, s_id, p_carburant ORDER BY p_maj DESC, p_prix DESC) = 1
