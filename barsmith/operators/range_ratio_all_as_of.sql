-- Range ratio of each key's newest minute at or before 11:00, traded at 11:00 or not.
WITH r AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY ticker, session_date
               ORDER BY time DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST
           ) AS rn
    FROM minute_bars
    WHERE time <= 1100
),
w AS (SELECT * FROM r WHERE rn <= 20),
s AS (
    SELECT ticker, session_date, max(high) AS hh, min(low) AS ll, max(time) AS t0
    FROM w GROUP BY ticker, session_date
)
SELECT w.ticker, w.session_date, w.time,
       CASE WHEN s.hh - s.ll = 0 THEN w.high - w.low ELSE (w.high - w.low) / (s.hh - s.ll) END AS rangeratio21
FROM w JOIN s USING (ticker, session_date)
WHERE w.time = s.t0
