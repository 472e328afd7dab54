"""Safety, usage and maintenance analytics for fleet sensor data, on Apache Spark."""

from fleetgauge.rules import Limits, Weights
from fleetgauge.session import build_session

__all__ = ["Limits", "Weights", "build_session"]
