SELECT j.file_name, j.reason, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM (
    SELECT file_name, reason FROM manifest_dated WHERE NOT accepted
    UNION ALL
    SELECT file_name, 'header_collision' FROM manifest_dated WHERE accepted AND file_name IN (SELECT file_name FROM collided)
    UNION ALL
    SELECT DISTINCT source_file, 'unlisted' FROM accident_reports WHERE source_file NOT IN (SELECT file_name FROM delivery_files)
) j
LEFT JOIN (SELECT source_file, count(*) AS n FROM accident_reports GROUP BY 1) c ON c.source_file = j.file_name
