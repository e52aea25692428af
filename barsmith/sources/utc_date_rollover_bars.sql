-- Payload elements whose UTC date differs from the requested day.
WITH e AS (
    SELECT request_id, ticker, query_date, unnest(results) AS b FROM bar_payloads
)
SELECT request_id, ticker, query_date, b.t AS t,
       CAST(make_timestamp(b.t * 1000) AS DATE) AS utc_date,
       CAST(hour(make_timestamp(b.t * 1000)) * 100 + minute(make_timestamp(b.t * 1000)) AS INTEGER) AS utc_time
FROM e
WHERE CAST(make_timestamp(b.t * 1000) AS DATE) <> query_date
