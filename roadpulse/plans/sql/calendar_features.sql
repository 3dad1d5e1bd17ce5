SELECT "ID", event_date, hour, year, month, day, day_of_week, is_weekend, duration_min FROM calendar_features
