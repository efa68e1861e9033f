"""Detect and redact PII by classifying candidate spans with boosted trees; see `detection`."""
