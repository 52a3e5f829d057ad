"""CSV import and export for exchanging tables with other systems."""
