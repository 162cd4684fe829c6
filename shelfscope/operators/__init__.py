"""DataFrame transformations used to build price reports."""
