WITH partitions AS (
    SELECT if(contains(file_path, 'day='), 'day', 'month') AS grain,
           try_cast(
               file_path[19:22] || '-' || file_path[30:31] || '-' || if(grain = 'day', file_path[37:38], '01')
               AS DATE
           ) AS period_start,
           size_bytes, modified_at
    FROM lake_files
    WHERE regexp_full_match(file_path, 'daily_prices/year=\d{4}/month=\d{2}(/day=\d{2})?/data\.parquet')
      AND period_start IS NOT NULL
)
SELECT *, period_start = max(period_start) OVER (PARTITION BY grain) AS is_newest
FROM partitions
