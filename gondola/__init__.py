"""Gondola: a shelf-price warehouse on Spark, from raw delimited files to price reports."""

from gondola.session import build_session
from gondola.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
