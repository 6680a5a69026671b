"""Exactly-once loading of source lines into the star schema."""
