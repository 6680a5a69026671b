"""Data sources and sinks: invoice sources, CSV deliveries and the warehouse."""
