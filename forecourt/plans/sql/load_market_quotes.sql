SELECT quote_date, 'BZ=F' AS ticker, close_bz AS close_price, high_bz AS high_price, low_bz AS low_price,
       open_bz AS open_price, volume_bz AS volume
FROM market_quotes
WHERE coalesce(close_bz, high_bz, low_bz, open_bz, volume_bz) IS NOT NULL AND quote_date >= '2019-03-03'
