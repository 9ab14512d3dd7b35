"""Cohort analyses: acquisition by month and channel, lifetime value and retention."""
