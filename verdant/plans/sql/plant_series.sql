SELECT kind, "at", value, row_id FROM @live_series_view v WHERE plant_id = 1
