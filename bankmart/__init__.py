"""A retail-banking data warehouse on Spark: ETL, data quality, reporting, monitoring and models."""

from bankmart.clock import Clock
from bankmart.session import build_session
from bankmart.warehouse import Warehouse

__all__ = ["Clock", "Warehouse", "build_session"]
