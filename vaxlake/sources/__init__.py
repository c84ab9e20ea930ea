"""Data sources and sinks: input tables, the web, files and the data lake."""
