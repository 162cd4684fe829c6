"""General-purpose DataFrame algorithms that stay distributed under heavy data skew."""
