"""Materialized panel copies that reports read instead of the source: mirrored, item-clustered or store-bucketed."""
