"""Market-level metrics: totals, shares, distribution and price trends."""
