-- Mean close of each key's newest 21 bars at or before 11:00.
WITH r AS (
    SELECT ticker, session_date, close,
           row_number() OVER (
               PARTITION BY ticker, session_date
               ORDER BY time DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST
           ) AS rn
    FROM minute_bars
    WHERE time <= 1100
)
SELECT ticker, session_date, CAST(sum(CAST(close AS DECIMAL(30, 12))) AS DOUBLE) / count(close) AS sma21
FROM r
WHERE rn <= 21
GROUP BY ticker, session_date
HAVING count(close) > 0
