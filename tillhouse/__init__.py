"""A Spark retail data mart that builds a star schema, forecasts and alerts from invoice lines."""

from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
