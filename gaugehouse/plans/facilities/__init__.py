"""The facility scorecard, its daily metrics, and audits and analyses of the facility logs."""
