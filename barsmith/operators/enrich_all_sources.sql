-- Enrichment over stored, uploaded-CSV and vendor-payload (New York time) bars together.
WITH l AS (
    SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM bar_csv_lines
),
p AS (
    SELECT file_name, line_no, text,
           len(string_split(regexp_replace(text, '"[^"]*"', '', 'g'), ',')) AS n_fields,
           list_transform(
               regexp_extract_all(text, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: CASE WHEN f LIKE '"%"' AND length(f) >= 2
                         THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END
           ) AS f
    FROM l
),
checked AS (
    SELECT *,
           CASE WHEN line_no = 1 THEN NULL
                WHEN regexp_full_match(text, '\s*') THEN 'blank'
                WHEN n_fields <> 7 THEN 'field_count'
                WHEN NOT (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
                          AND regexp_full_match(f[7], '[+-]?[0-9]+') AND TRY_CAST(f[7] AS BIGINT) IS NOT NULL
                          AND regexp_full_match(f[3], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                          AND regexp_full_match(f[4], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                          AND regexp_full_match(f[5], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                          AND regexp_full_match(f[6], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) THEN 'bad_number'
           END AS reason
    FROM p
),
rejected AS (SELECT DISTINCT file_name FROM checked WHERE reason IS NOT NULL),
w AS (
    SELECT DISTINCT regexp_replace(split_part(line, ',', 1), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS ticker
    FROM watchlist_lines
),
latest AS (
    SELECT * FROM bar_payloads
    WHERE ticker IN (SELECT ticker FROM w WHERE length(ticker) > 0)
    QUALIFY row_number() OVER (PARTITION BY ticker, query_date ORDER BY fetched_at DESC, request_id DESC) = 1
),
e AS (
    SELECT ticker, unnest(results) AS b FROM latest
    WHERE results IS NOT NULL AND len(results) >= 2
),
all_bars AS (
    SELECT ticker, session_date, time, open, high, low, close, volume FROM minute_bars
    UNION ALL
    SELECT f[1] AS ticker,
           CAST(regexp_extract(file_name, 'uploads/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS session_date,
           CAST(f[2] AS INTEGER) AS time,
           CAST(f[3] AS DOUBLE) AS open, CAST(f[4] AS DOUBLE) AS high,
           CAST(f[5] AS DOUBLE) AS low, CAST(f[6] AS DOUBLE) AS close,
           CAST(f[7] AS BIGINT) AS volume
    FROM checked
    WHERE line_no > 1 AND file_name NOT IN (SELECT file_name FROM rejected)
    UNION ALL
    SELECT ticker,
           CAST(timezone('America/New_York', to_timestamp(b.t / 1000)) AS DATE) AS session_date,
           CAST(hour(timezone('America/New_York', to_timestamp(b.t / 1000))) * 100
                + minute(timezone('America/New_York', to_timestamp(b.t / 1000))) AS INTEGER) AS time,
           b.o AS open, b.h AS high, b.l AS low, b.c AS close,
           CAST(round_even(b.v, 0) AS BIGINT) AS volume
    FROM e
),
b AS (
    SELECT ticker, session_date, time, open, high, low, close,
           row_number() OVER (
               PARTITION BY ticker, session_date
               ORDER BY time, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST
           ) AS pos
    FROM all_bars
),
m AS (
    SELECT *, max(pos) OVER (PARTITION BY ticker, session_date, time) AS last_pos
    FROM b
),
ends AS (
    SELECT DISTINCT ticker, session_date, time, last_pos FROM m
),
ind AS (
    SELECT e.ticker, e.session_date, e.time,
           sum(CAST(x.close AS DECIMAL(30, 12))) AS close_sum,
           count(x.close) AS close_n,
           max(CASE WHEN x.pos > e.last_pos - 20 THEN x.high END) AS hh,
           min(CASE WHEN x.pos > e.last_pos - 20 THEN x.low END) AS ll
    FROM ends e
    JOIN b x
      ON x.ticker = e.ticker AND x.session_date = e.session_date
     AND x.pos BETWEEN e.last_pos - 20 AND e.last_pos
    GROUP BY e.ticker, e.session_date, e.time
)
SELECT m.ticker AS stock, m.session_date, m.time, m.open, m.high, m.low, m.close,
       CASE WHEN i.close_n > 0 THEN CAST(i.close_sum AS DOUBLE) / i.close_n END AS sma21,
       CASE WHEN i.hh - i.ll = 0 THEN m.high - m.low
            ELSE (m.high - m.low) / (i.hh - i.ll) END AS rangeratio21
FROM m
JOIN ind i USING (ticker, session_date, time)
WHERE m.time >= 400 AND m.time < 1959 AND m.time % 100 <= 59
  AND m.last_pos - m.pos < 20
