"""Business rules: unsafe driving events, their thresholds and their safety score weights."""

from dataclasses import dataclass

from pyspark.sql import Column


@dataclass(frozen=True)
class Event:
    """An unsafe driving event type, triggered when column `measure` is above its threshold (below if `below`)."""

    name: str
    title: str
    measure: str
    below: bool = False

    @property
    def flag(self) -> str:
        return f"is_{self.name}"

    @property
    def limit(self) -> str:
        return f"{self.name}_limit"

    @property
    def count(self) -> str:
        return f"{self.title}_Count"

    @property
    def rate(self) -> str:
        return f"{self.title}_Rate"


OVERSPEED = Event("overspeed", "OverSpeed", "gps_speed")
IDLE = Event("idle", "Idle", "gps_speed", below=True)
HIGH_RPM = Event("high_rpm", "HighRPM", "rpm")
HARSH_ACCEL = Event("harsh_accel", "Harsh_Accel", "acceleration")
HARSH_BRAKE = Event("harsh_brake", "Harsh_Brake", "acceleration", below=True)

EVENTS = (OVERSPEED, IDLE, HIGH_RPM, HARSH_ACCEL, HARSH_BRAKE)
# Events that can be detected from a single reading, without the previous one.
INSTANT_EVENTS = (OVERSPEED, IDLE, HIGH_RPM)
COUNT_COLUMNS = tuple(event.count for event in EVENTS)


@dataclass(frozen=True)
class Limits:
    """Exclusive event thresholds in km/h, rpm and m/s^2. Pass a Column for a per-row threshold."""

    overspeed: float | Column = 80.0
    idle: float | Column = 5.0
    high_rpm: float | Column = 4000.0
    harsh_accel: float | Column = 2.5
    harsh_brake: float | Column = -2.5

    def of(self, event: Event) -> float | Column:
        return getattr(self, event.name)


@dataclass(frozen=True)
class Weights:
    """Penalty weights for each event rate, and the score points deducted per unit of penalty."""

    overspeed: float = 3.0
    idle: float = 0.8
    high_rpm: float = 2.0
    harsh_accel: float = 4.0
    harsh_brake: float = 4.5
    points_per_penalty: float = 20.0

    def of(self, event: Event) -> float:
        return getattr(self, event.name)


DEFAULT_LIMITS = Limits()
DEFAULT_WEIGHTS = Weights()

# A trip ends when the gap between a vehicle's consecutive readings exceeds this.
TRIP_GAP_SECONDS = 600
# A reading is late when the delay from event time to arrival at the collector exceeds this.
ON_TIME_SECONDS = 3600
