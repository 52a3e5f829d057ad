"""Sales by time, location and product."""
