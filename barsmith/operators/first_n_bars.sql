-- The first 50,000 bars of every key in series order, all columns.
SELECT ticker, session_date, time, open, high, low, close, volume, received_at
FROM minute_bars
QUALIFY row_number() OVER (
    PARTITION BY ticker, session_date
    ORDER BY time, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST
) <= 50000
