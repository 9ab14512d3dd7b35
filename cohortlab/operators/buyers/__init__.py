"""Buyer analyses: purchase histories, rankings and active buyer counts."""
