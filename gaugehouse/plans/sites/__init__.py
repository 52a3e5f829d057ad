"""The weekly site review and the trends of its metrics."""
