SELECT DISTINCT s_id, 'https://www.fuel.example/station/' || s_id AS url
FROM daily_prices
WHERE s_id NOT IN (SELECT id_pdv FROM station_infos)
  AND coalesce(p_maj_date >= (SELECT max(date_scraping)::DATE FROM station_infos), true)
