SELECT * FROM temporal_analysis_accidents
