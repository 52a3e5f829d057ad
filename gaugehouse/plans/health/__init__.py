"""Census and medical examination analysis: demographics, risk indicators and a heart disease model."""
