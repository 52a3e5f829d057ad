"""Planned, predicted and actual work rates from CSV exports."""
