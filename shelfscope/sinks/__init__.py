"""Output sinks: report folders and atomically updated tables."""
