"""Catalog mailing experiments: audience selection, holdout assignment and lift measurement.

A drop is one mailing to one audience. Its members are split into two arms, mailed and holdout.
"""
