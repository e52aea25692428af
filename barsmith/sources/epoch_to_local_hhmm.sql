-- Every payload element's start as four-digit New York HHMM text.
WITH e AS (
    SELECT request_id, generate_subscripts(results, 1) AS pos, unnest(results) AS b FROM bar_payloads
)
SELECT request_id, CAST(pos AS INTEGER) AS pos, b.t AS t,
       strftime(timezone('America/New_York', to_timestamp(b.t / 1000)), '%H%M') AS local_hhmm
FROM e
