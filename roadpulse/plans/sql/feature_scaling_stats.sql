SELECT * FROM (
    SELECT 0 AS position, 'City' AS feature, coalesce(stddev_samp(city_idx), 0.0) AS stddev FROM indexed_split WHERE split = 'train'
    UNION ALL SELECT 1, 'State', coalesce(stddev_samp(state_idx), 0.0) FROM indexed_split WHERE split = 'train'
    UNION ALL SELECT 2, 'Country', coalesce(stddev_samp(country_idx), 0.0) FROM indexed_split WHERE split = 'train'
    UNION ALL SELECT 3, 'Timezone', coalesce(stddev_samp(timezone_idx), 0.0) FROM indexed_split WHERE split = 'train'
    UNION ALL SELECT 4, 'Temperature_F_', coalesce(stddev_samp("Temperature_F_"), 0.0) FROM indexed_split WHERE split = 'train'
    UNION ALL SELECT 5, 'Humidity_pct_', coalesce(stddev_samp("Humidity_pct_"), 0.0) FROM indexed_split WHERE split = 'train'
    UNION ALL SELECT 6, 'Visibility_mi_', coalesce(stddev_samp("Visibility_mi_"), 0.0) FROM indexed_split WHERE split = 'train'
    UNION ALL SELECT 7, 'Wind_Speed_mph_', coalesce(stddev_samp("Wind_Speed_mph_"), 0.0) FROM indexed_split WHERE split = 'train'
)
