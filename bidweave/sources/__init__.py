"""Data sources and sinks: tables, hourly and daily partitions, topics and journals."""
