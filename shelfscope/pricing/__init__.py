"""Price checks against benchmarks, peer stores and each store's own price history."""
