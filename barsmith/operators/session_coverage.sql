-- Per key: first and last valid time, grid minutes with bars, longest silence on the grid.
WITH g AS (
    SELECT DISTINCT ticker, session_date, time FROM minute_bars
    WHERE time >= 400 AND time < 1959 AND time % 100 <= 59
),
gaps AS (
    SELECT ticker, session_date,
           (lead(time) OVER (PARTITION BY ticker, session_date ORDER BY time) // 100 * 60
            + lead(time) OVER (PARTITION BY ticker, session_date ORDER BY time) % 100)
           - (time // 100 * 60 + time % 100) - 1 AS gap
    FROM g
),
agg_g AS (
    SELECT ticker, session_date, count(*) AS grid_minutes, coalesce(max(gap), 0) AS longest_gap
    FROM gaps GROUP BY ticker, session_date
),
keys AS (
    SELECT ticker, session_date,
           min(CASE WHEN time % 100 <= 59 AND time < 2400 AND time >= 0 THEN time END) AS first_time,
           max(CASE WHEN time % 100 <= 59 AND time < 2400 AND time >= 0 THEN time END) AS last_time
    FROM minute_bars GROUP BY ticker, session_date
)
SELECT k.ticker, k.session_date, k.first_time, k.last_time,
       coalesce(a.grid_minutes, 0) AS grid_minutes, coalesce(a.longest_gap, 0) AS longest_gap
FROM keys k LEFT JOIN agg_g a USING (ticker, session_date)
