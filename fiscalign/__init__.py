"""Year-over-year merchant sales from a spending panel, aligned across irregular fiscal calendars."""

from fiscalign.session import build_session
from fiscalign.settings import Settings
from fiscalign.sources.warehouse import Warehouse

__all__ = ["Settings", "Warehouse", "build_session"]
