"""Analyses of the unicorn list: private companies that reached a valuation of one billion."""
