-- Sparse range-ratio report: one line per enriched grid bar with a ratio.
WITH b AS (
    SELECT ticker, session_date, time, open, high, low, close,
           row_number() OVER (
               PARTITION BY ticker, session_date
               ORDER BY time, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST
           ) AS pos
    FROM minute_bars
),
m AS (SELECT *, max(pos) OVER (PARTITION BY ticker, session_date, time) AS last_pos FROM b),
ends AS (SELECT DISTINCT ticker, session_date, time, last_pos FROM m),
ind AS (
    SELECT e.ticker, e.session_date, e.time, max(x.high) AS hh, min(x.low) AS ll
    FROM ends e
    JOIN b x ON x.ticker = e.ticker AND x.session_date = e.session_date
            AND x.pos BETWEEN e.last_pos - 19 AND e.last_pos
    GROUP BY e.ticker, e.session_date, e.time
),
rr AS (
    SELECT m.session_date, m.time, m.ticker,
           CASE WHEN i.hh - i.ll = 0 THEN m.high - m.low ELSE (m.high - m.low) / (i.hh - i.ll) END AS v
    FROM m JOIN ind i USING (ticker, session_date, time)
    WHERE m.time >= 400 AND m.time < 1959 AND m.time % 100 <= 59 AND m.last_pos - m.pos < 20
)
SELECT session_date, time, ticker,
       CAST(time AS VARCHAR) || ' ' || ticker || ' Range Ratio: '
       || CAST(CAST(CASE WHEN v >= 1 THEN printf('%.2f', v) ELSE printf('%.3f', v) END AS DOUBLE) AS VARCHAR) AS line
FROM rr
WHERE v IS NOT NULL
