"""Margin and demand alerts: detection, message generation, delivery and backtesting."""
