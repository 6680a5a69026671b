"""Read-only queries for the dashboard metrics.

Reports by period cover each year plus all time. When `year` is given, they read only that year's
facts and return only that period.
"""
