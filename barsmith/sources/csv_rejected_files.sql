-- Uploaded CSV files with a bad line: counts, first bad line and its reason.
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
per_file AS (
    SELECT file_name, count(*) AS lines,
           count(reason) AS bad_lines,
           min(CASE WHEN reason IS NOT NULL THEN line_no END) AS first_bad_line,
           arg_min(reason, CASE WHEN reason IS NOT NULL THEN line_no END) AS first_reason
    FROM checked GROUP BY file_name
)
SELECT file_name, CAST(lines AS INTEGER) AS lines, CAST(bad_lines AS INTEGER) AS bad_lines,
       CAST(first_bad_line AS INTEGER) AS first_bad_line, first_reason
FROM per_file
WHERE bad_lines > 0
