"""Data sources and sinks: input tables, landing folders, the bronze store and the silver tables."""
