"""Data quality checks on the deliveries and lookup tables that feed reports."""
