"""Hourly and daily OHLCV candles from stored price API responses."""
