"""Marketing economics: spend, margin, customer acquisition cost (CAC) and attribution."""
