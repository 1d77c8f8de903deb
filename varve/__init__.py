"""Medallion-architecture pipelines and slowly changing dimensions on PySpark."""

from varve.session import build_session
from varve.storage.lakehouse import Lakehouse
from varve.storage.table import Table

__all__ = ["Lakehouse", "Table", "build_session"]
