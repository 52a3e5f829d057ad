"""Analyses of units processed by facilities, by date and location."""
