"""Motorsport event data on Spark: calendar, ticketing, results, telemetry and leaderboards."""

from lapledger.session import build_session
from lapledger.sources.inputs import Inputs
from lapledger.sources.warehouse import Warehouse

__all__ = ["Inputs", "Warehouse", "build_session"]
