SELECT raw_value,
       CASE WHEN regexp_full_match(sev, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(sev, '^[+-]?[0-9]+') AS INTEGER) END AS severity,
       n_rows
FROM (
    SELECT "Severity" AS raw_value, regexp_replace("Severity", '^[\s\x00-\x1F\x7F]+|[\s\x00-\x1F\x7F]+$', '', 'g') AS sev, count(*) AS n_rows
    FROM bronze GROUP BY 1, 2
)
