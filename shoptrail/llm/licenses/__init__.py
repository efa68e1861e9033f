"""Licence notice detection using ordered signature rules; see `scan`."""
