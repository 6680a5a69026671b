"""Warehouse maintenance: setup, auditing, restatement and cleanup."""
