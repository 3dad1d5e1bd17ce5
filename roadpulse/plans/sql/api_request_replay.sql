WITH v AS (
    SELECT request_id, endpoint, mart, page_offset, page_limit,
           CASE WHEN mart IS NULL THEN 'unknown_endpoint'
                WHEN page_offset IS NULL OR page_limit IS NULL OR page_offset < 0 OR page_limit < 0 OR page_limit > 100 THEN 'invalid_params'
                ELSE 'ok' END AS outcome
    FROM (
        SELECT request_id, endpoint,
               CASE endpoint WHEN '/severity-by-city-weather' THEN 'severity_by_city_day_weather'
                             WHEN '/accidents-hourly-state' THEN 'accidents_by_hour_and_state'
                             WHEN '/weather-impact-severity' THEN 'weather_impact_on_severity'
                             WHEN '/temporal-analysis' THEN 'temporal_analysis_accidents' END AS mart,
               CASE WHEN offset_param IS NULL THEN 0 WHEN regexp_full_match(offset_param, '-?[0-9]+') THEN TRY_CAST(offset_param AS BIGINT) END AS page_offset,
               CASE WHEN limit_param IS NULL THEN 10 WHEN regexp_full_match(limit_param, '-?[0-9]+') THEN TRY_CAST(limit_param AS BIGINT) END AS page_limit
        FROM api_requests
    )
),
sizes AS (
    SELECT 'severity_by_city_day_weather' AS mart, count(*) AS n FROM severity_by_city_day_weather
    UNION ALL SELECT 'accidents_by_hour_and_state', count(*) FROM accidents_by_hour_and_state
    UNION ALL SELECT 'weather_impact_on_severity', count(*) FROM weather_impact_on_severity
    UNION ALL SELECT 'temporal_analysis_accidents', count(*) FROM temporal_analysis_accidents
),
answered AS (
    SELECT v.request_id, v.outcome, v.page_offset, v.page_limit,
           CASE WHEN v.outcome = 'ok' THEN greatest(0, least(v.page_limit, s.n - v.page_offset)) ELSE 0 END AS n_rows
    FROM v LEFT JOIN sizes s USING (mart)
)
SELECT request_id, outcome, page_offset, page_limit, CAST(n_rows AS BIGINT) AS n_rows,
       CASE WHEN n_rows > 0 THEN page_offset + 1 END AS first_position
FROM answered
