WITH texts AS (
    SELECT date_trunc('month', p_maj_date)::DATE AS month_start,
           COLUMNS(* EXCLUDE (p_maj_date, p_year, p_month, p_day))::VARCHAR
    FROM daily_prices
)
SELECT month_start, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_nulls,
       count(DISTINCT cell) AS n_distinct
FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE month_start)))
GROUP BY ALL
