"""Statistical models of customer behaviour and marketing spend.

Spark computes everything that scales with the data: features, likelihoods, assignments and scores.
Solvers receive only parameters, or aggregates whose size is bounded by the number of time periods or channels.
"""
