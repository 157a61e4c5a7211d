"""Approximate metrics from bounded-size sketches, for cases where exact state would grow with the log."""
