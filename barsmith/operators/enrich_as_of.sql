-- Enriched rows for the bars at 11:00, computed from bars at or before 11:00.
WITH r AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY ticker, session_date
               ORDER BY time DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST
           ) AS rn
    FROM minute_bars
    WHERE time <= 1100
),
w AS (SELECT * FROM r WHERE rn <= 21),
s AS (
    SELECT ticker, session_date,
           sum(CAST(close AS DECIMAL(30, 12))) AS close_sum, count(close) AS close_n,
           max(CASE WHEN rn <= 20 THEN high END) AS hh,
           min(CASE WHEN rn <= 20 THEN low END) AS ll
    FROM w GROUP BY ticker, session_date
)
SELECT w.ticker AS stock, w.session_date, w.time, w.open, w.high, w.low, w.close,
       CASE WHEN s.close_n > 0 THEN CAST(s.close_sum AS DOUBLE) / s.close_n END AS sma21,
       CASE WHEN s.hh - s.ll = 0 THEN w.high - w.low ELSE (w.high - w.low) / (s.hh - s.ll) END AS rangeratio21
FROM w JOIN s USING (ticker, session_date)
WHERE w.time = 1100 AND w.rn <= 20
