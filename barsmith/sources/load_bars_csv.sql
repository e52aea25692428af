-- Bars of uploaded CSV files that hold no bad line; line 1 of each file is skipped.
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
rejected AS (SELECT DISTINCT file_name FROM checked WHERE reason IS NOT NULL)
SELECT f[1] AS ticker,
       CAST(regexp_extract(file_name, 'uploads/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS session_date,
       CAST(f[2] AS INTEGER) AS time,
       CAST(f[3] AS DOUBLE) AS open, CAST(f[4] AS DOUBLE) AS high,
       CAST(f[5] AS DOUBLE) AS low, CAST(f[6] AS DOUBLE) AS close,
       CAST(f[7] AS BIGINT) AS volume
FROM checked
WHERE line_no > 1 AND file_name NOT IN (SELECT file_name FROM rejected)
