"""Toxicity scores from a weighted finite-state grammar of insults and threats; see `scoring`."""
