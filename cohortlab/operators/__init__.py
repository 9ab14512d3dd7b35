"""Analytical transformations, grouped by subject area.

Operators take and return DataFrames, with monetary values as exact decimals, so they can be chained.
Each subpackage's ``queries`` module runs its operators against a warehouse directory, and its ``sql``
directory holds equivalent plain SQL that the tests use as a reference.
"""
