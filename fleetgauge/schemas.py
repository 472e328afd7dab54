"""Schemas for the input tables and published reports."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from fleetgauge.rules import COUNT_COLUMNS, EVENTS

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampType()


def columns(*base_schemas: StructType, **more: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by a nullable field for each entry in `more`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, data_type) for name, data_type in more.items()]
    )


READING = columns(VehicleID=TEXT, timestamp=TIME, gps_speed=DOUBLE, rpm=DOUBLE)
DATED_READING = columns(READING, Date=DATE)
VEHICLE_DAY = columns(VehicleID=TEXT, Date=DATE)
EVENT_COUNTS = columns(**dict.fromkeys(COUNT_COLUMNS, LONG))
VEHICLE_COUNTS = columns(columns(VehicleID=TEXT), EVENT_COUNTS, Total_Records=LONG)

READINGS = columns(READING, received_at=TIME)
ACCEL_READINGS = columns(READING, acceleration=DOUBLE)
DEVICE_EXPORT = columns(
    deviceID=TEXT,
    timeStamp=TEXT,
    gps_speed=TEXT,
    rpm=TEXT,
    battery=TEXT,
    diagnostics=TEXT,
)
CSV_UPLOADS = columns(upload_id=LONG, file_name=TEXT, uploaded_at=TIME, body=TEXT)
COUNTER_DOCS = columns(message_id=LONG, body=TEXT)
VEHICLES = columns(VehicleID=TEXT, fleet_id=LONG, class_id=LONG, model_year=INT)
VEHICLE_CLASSES = columns(
    class_id=LONG, class_name=TEXT, **{event.limit: DOUBLE for event in EVENTS}
)
DRIVER_SHIFTS = columns(
    shift_id=LONG, driver_id=LONG, VehicleID=TEXT, started_at=TIME, ended_at=TIME
)
WORKSHOP_VISITS = columns(
    visit_id=LONG, VehicleID=TEXT, visit_date=DATE, reason=TEXT, notes=TEXT
)

DAILY_SUMMARY = columns(
    VEHICLE_DAY,
    Avg_Speed=DOUBLE,
    Max_Speed=DOUBLE,
    Avg_RPM=DOUBLE,
    Max_RPM=DOUBLE,
    Records=LONG,
)
SAFETY_DAILY = columns(VEHICLE_DAY, EVENT_COUNTS, Records=LONG)
SAFETY_SUMMARY = columns(
    VEHICLE_COUNTS, Records=LONG, Safety_Score=DOUBLE, Risk_Cluster=INT, Risk_Label=TEXT
)
DRIVING_CLUSTERS = columns(READING, Cluster=INT)
CORRELATION = columns(var_x=TEXT, var_y=TEXT, corr=DOUBLE)
SPEED_TRENDS = columns(VEHICLE_DAY, Trend_Key=TEXT, Avg_Speed=DOUBLE, Max_Speed=DOUBLE)
