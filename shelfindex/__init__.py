"""Retail price analytics on Spark: from raw supermarket price files to a basket price index."""

from shelfindex.method import Method
from shelfindex.panel import Panel
from shelfindex.session import build_session
from shelfindex.sources.catalog import Catalog
from shelfindex.storage.warehouse import Warehouse

__all__ = ["Catalog", "Method", "Panel", "Warehouse", "build_session"]
