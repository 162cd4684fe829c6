"""Column-level helpers. All of them compile to built-in Spark expressions."""
