-- Epoch milliseconds of each stored (session_date, HHMM) as New York wall-clock time.
SELECT session_date, time,
       CASE WHEN time % 100 <= 59 AND time >= 0 AND time < 2400 THEN
           epoch_ms(timezone('America/New_York',
               make_timestamp(year(session_date), month(session_date), day(session_date),
                              time // 100, time % 100, 0)))
       END AS epoch_ms
FROM (SELECT DISTINCT session_date, time FROM minute_bars)
