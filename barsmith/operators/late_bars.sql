-- Bars received more than 10 minutes after their Eastern wall-clock minute ended.
WITH e AS (
    SELECT ticker, session_date, time, received_at,
           CASE WHEN time % 100 <= 59 AND time < 2400 THEN
               timezone('America/New_York',
                   make_timestamp(year(session_date), month(session_date), day(session_date),
                                  time // 100, time % 100, 0)) + INTERVAL 1 MINUTE
           END AS minute_end
    FROM minute_bars
)
SELECT ticker, session_date, time, received_at,
       (epoch_us(received_at) - epoch_us(minute_end)) / 1000000.0 AS delay_seconds
FROM e
WHERE minute_end IS NOT NULL AND received_at > minute_end + INTERVAL 10 MINUTE
