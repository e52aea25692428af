-- Distinct tickers and bars (repeats counted) in each grid minute.
SELECT session_date, time, count(DISTINCT ticker) AS tickers, count(*) AS bars
FROM minute_bars
WHERE time >= 400 AND time < 1959 AND time % 100 <= 59
GROUP BY session_date, time
