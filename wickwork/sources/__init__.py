"""Data sources and sinks: input tables, the output store and remote services."""
