"""Forecast accuracy, incident analysis for days with forecast misses, and storage of current forecast versions."""
