-- Every payload element with its 1-based position and start instant.
WITH e AS (
    SELECT request_id, ticker, query_date, status,
           generate_subscripts(results, 1) AS pos, unnest(results) AS b
    FROM bar_payloads
)
SELECT request_id, ticker, query_date, status, CAST(pos AS INTEGER) AS pos,
       b.t AS t, b.o AS o, b.h AS h, b.l AS l, b.c AS c, b.v AS v, b.vw AS vw, b.n AS n,
       make_timestamp(b.t * 1000) AS bar_start
FROM e
