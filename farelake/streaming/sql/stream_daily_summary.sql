${daily_trip_summary}
