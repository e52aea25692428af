-- Distinct tickers with a bar in each midday minute (12:00 to 15:59).
SELECT DISTINCT session_date, time, ticker
FROM minute_bars
WHERE time >= 1200 AND time < 1600 AND time % 100 <= 59
