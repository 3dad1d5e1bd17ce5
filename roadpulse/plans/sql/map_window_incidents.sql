SELECT * FROM silver_accidents
WHERE TRY_CAST("Start_Lat" AS DOUBLE) BETWEEN 28 AND 29 AND TRY_CAST("Start_Lng" AS DOUBLE) BETWEEN -82 AND -81
