WITH months AS (
    SELECT p_year, p_month, row_number() OVER (ORDER BY p_year DESC, p_month DESC) AS age
    FROM daily_prices
    GROUP BY p_year, p_month
)
SELECT daily_prices.*
FROM daily_prices JOIN months USING (p_year, p_month)
WHERE age <= 2
   OR printf('daily_prices/year=%04d/month=%02d/data.parquet', p_year, p_month)
      NOT IN (SELECT file_path FROM lake_files)
