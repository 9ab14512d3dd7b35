"""Approximate metrics from bounded-size sketches, where an exact result would require shuffling every buyer."""
