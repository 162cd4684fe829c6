"""Readers for panel tables stored in files, a catalog or SQL databases."""
