SELECT file_name, received_at, situation_date, accepted, reason,
       CAST(CASE WHEN accepted THEN row_number() OVER (PARTITION BY accepted ORDER BY situation_date) END AS INTEGER) AS delivery_rank,
       coalesce(accepted AND situation_date = max(CASE WHEN accepted THEN situation_date END) OVER (), false) AS is_newest
FROM manifest_dated
