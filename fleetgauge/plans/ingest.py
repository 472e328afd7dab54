"""Queries that validate, parse and write raw feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetgauge.functions.times import parse_timestamp, utc_date
from fleetgauge.jobs import ingest
from fleetgauge.operators import cleaning, counters, uploads
from fleetgauge.plans import sql_fragments as sql
from fleetgauge.rules import COUNT_COLUMNS
from fleetgauge.sources.tables import load_table, save_table, repartition_small_table
from fleetgauge.sources.workspace import generate_temp_path

_TYPED_FEEDS = {
    "readings": sql.TYPED_READINGS,
    "accel_readings": sql.TYPED_ACCEL,
    "device_export": sql.TYPED_EXPORT,
}
_ALL_FEEDS = " UNION ALL ".join(
    f"SELECT '{name}' AS Feed, {sql.READING_COLUMNS_SQL} FROM ({query})"
    for name, query in _TYPED_FEEDS.items()
)


def _load_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_small_table(load_table(spark, data_dir, name))


def _load_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "readings": load_table(spark, data_dir, "readings"),
        "accel_readings": load_table(spark, data_dir, "accel_readings"),
        "device_export": _load_text_table(spark, data_dir, "device_export"),
    }


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each device export timestamp string into a timestamp and date, or null if it is unparseable."""
    raw_df = _load_text_table(spark, data_dir, "device_export").select(
        "deviceID", col("timeStamp").alias("Time_Text")
    )
    return raw_df.withColumn("timestamp", parse_timestamp(col("Time_Text"))).withColumn(
        "Date", utc_date()
    )


PARSE_TIMESTAMPS_SQL = f"""
SELECT deviceID, Time_Text, parsed AS "timestamp", parsed::DATE AS "Date"
FROM (SELECT deviceID, e.timeStamp AS Time_Text, {sql.timestamp("e.timeStamp")} AS parsed FROM device_export e)"""


def clean_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the valid readings from the main feed, partitioned by date."""
    return ingest.write_clean_readings(
        load_table(spark, data_dir, "readings"), output or generate_temp_path(spark)
    ).table


CLEAN_READINGS_SQL = (
    f'{sql.READINGS_CTES} SELECT {sql.READING_COLUMNS_SQL}, "Date" FROM valid'
)


def clean_device_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the all-string device export as typed readings and quarantine invalid rows."""
    return ingest.ingest_export(
        _load_text_table(spark, data_dir, "device_export"),
        output or generate_temp_path(spark),
    ).valid()


CLEAN_DEVICE_EXPORT_SQL = f'{sql.build_ctes(sql.TYPED_EXPORT)} SELECT {sql.READING_COLUMNS_SQL}, "Date" FROM valid'


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's loaded rows, rejected rows by reason, and valid rows."""
    return cleaning.ingest_counts(_load_feeds(spark, data_dir))


INGEST_COUNTS_SQL = f"""
WITH judged AS (
    SELECT Feed, CASE WHEN coalesce(VehicleID, '') = '' THEN 'id'
        WHEN isfinite(gps_speed) IS NOT TRUE THEN 'speed' WHEN isfinite(rpm) IS NOT TRUE THEN 'rpm'
        WHEN "timestamp" IS NULL THEN 'time' WHEN gps_speed < 0 THEN 'negative' ELSE 'none' END AS fault
    FROM ({_ALL_FEEDS}))
SELECT Feed, count(fault) AS Loaded_Rows, count(*) FILTER (fault = 'id') AS No_Id,
    count(*) FILTER (fault = 'speed') AS Bad_Speed, count(*) FILTER (fault = 'rpm') AS Bad_RPM,
    count(*) FILTER (fault = 'time') AS Bad_Time, count(*) FILTER (fault = 'negative') AS Negative_Speed,
    count(*) FILTER (fault = 'none') AS Cleaned_Rows
FROM (SELECT unnest({list(_TYPED_FEEDS)}) AS Feed) LEFT JOIN judged USING (Feed) GROUP BY Feed"""


def merge_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the three overlapping feeds and write each reading with its occurrence count per feed."""
    count_columns = {
        "readings": "Readings_Copies",
        "accel_readings": "Accel_Copies",
        "device_export": "Export_Copies",
    }
    merged = cleaning.merge_feeds(
        {
            count_columns[name]: feed
            for name, feed in _load_feeds(spark, data_dir).items()
        }
    )
    return save_table(merged, f"{output or generate_temp_path(spark)}/merged_readings")


MERGE_FEEDS_SQL = f"""
SELECT {sql.READING_COLUMNS_SQL}, count(*) FILTER (Feed = 'readings') AS Readings_Copies,
    count(*) FILTER (Feed = 'accel_readings') AS Accel_Copies,
    count(*) FILTER (Feed = 'device_export') AS Export_Copies
FROM ({_ALL_FEEDS}) WHERE {sql.IS_VALID} GROUP BY ALL"""


def upload_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each uploaded CSV header for the required columns and report the matched column names."""
    return uploads.check_headers(load_table(spark, data_dir, "csv_uploads"))


_WITH_UPLOADS = r"""
WITH split AS (
    SELECT upload_id, coalesce(body, '') = '' AS is_empty,
        string_split_regex(regexp_replace(coalesce(body, ''), '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM csv_uploads),
lines AS (SELECT upload_id, is_empty, unnest(lines) AS line, generate_subscripts(lines, 1) AS n FROM split),
records AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM lines),
headers AS (
    SELECT upload_id, fields AS header,
        CASE WHEN 'VehicleID' IN fields THEN 'VehicleID' WHEN 'deviceID' IN fields THEN 'deviceID' END
            AS Id_Column,
        CASE WHEN 'timeStamp' IN fields THEN 'timeStamp' WHEN 'timestamp' IN fields THEN 'timestamp' END
            AS Time_Column,
        concat_ws(',', CASE WHEN Id_Column IS NULL THEN 'VehicleID' END,
            CASE WHEN 'gps_speed' NOT IN fields THEN 'gps_speed' END,
            CASE WHEN 'rpm' NOT IN fields THEN 'rpm' END) AS Missing,
        CASE WHEN is_empty THEN 'empty' WHEN Missing <> '' THEN 'rejected'
            WHEN Time_Column IS NULL THEN 'no_time' ELSE 'accepted' END AS Status
    FROM records WHERE n = 1)"""

UPLOAD_HEADER_CHECK_SQL = f"""{_WITH_UPLOADS}
SELECT upload_id, Status, Id_Column, Time_Column, 'acceleration' IN header AS Has_Acceleration, Missing,
    count(*) FILTER (n > 1 AND line <> '') AS Data_Lines
FROM headers JOIN lines USING (upload_id) GROUP BY ALL"""


def upload_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the valid readings from all uploaded CSV files to one table and record each file's status."""
    return ingest.ingest_uploads(
        _load_text_table(spark, data_dir, "csv_uploads"),
        output or generate_temp_path(spark),
    ).table


UPLOAD_INGEST_SQL = f"""{_WITH_UPLOADS},
texts AS (
    SELECT upload_id, n, fields[list_position(header, Id_Column)] AS VehicleID,
        fields[list_position(header, Time_Column)] AS t, fields[list_position(header, 'gps_speed')] AS s,
        fields[list_position(header, 'rpm')] AS r, fields[list_position(header, 'acceleration')] AS a
    FROM headers JOIN records USING (upload_id) WHERE Status = 'accepted' AND n > 1),
typed AS (
    SELECT upload_id, n AS Line_Number, VehicleID, {sql.timestamp("t")} AS "timestamp",
        {sql.parse_double("s")} AS gps_speed, {sql.parse_double("r")} AS rpm, {sql.parse_double("a")} AS acceleration
    FROM texts)
SELECT * FROM typed WHERE {sql.IS_VALID}"""


def counter_docs_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the counter documents to a typed table and quarantine messages that are not JSON objects."""
    return ingest.ingest_counters(
        _load_text_table(spark, data_dir, "counter_docs"),
        output or generate_temp_path(spark),
    ).valid()


_COUNTER_FIELDS = ",\n".join(
    f"CASE WHEN json_type(doc -> '{name}') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '{name}' AS BIGINT) END AS {name}"
    for name in (*COUNT_COLUMNS, "Total_Records")
)

COUNTER_DOCS_SCAN_SQL = f"""
SELECT message_id, CASE WHEN json_type(doc -> 'VehicleID') = 'VARCHAR' THEN doc ->> 'VehicleID' END AS VehicleID,
    {_COUNTER_FIELDS}
FROM (SELECT message_id, TRY_CAST(body AS JSON) AS doc FROM counter_docs) WHERE json_type(doc) = 'OBJECT'"""


def counter_docs_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the safety score for each counter document, using defaults for missing counts and totals."""
    return counters.score_counters(_load_text_table(spark, data_dir, "counter_docs"))


COUNTER_DOCS_SCORES_SQL = f"""
SELECT message_id, VehicleID, Records, {sql.score("Records")} AS Safety_Score
FROM (
    SELECT message_id, VehicleID, coalesce(nullif(Total_Records, 0), 1) AS Records,
        {", ".join(f"coalesce({name}, 0) AS {name}" for name in COUNT_COLUMNS)}
    FROM ({COUNTER_DOCS_SCAN_SQL}) WHERE VehicleID <> '')"""
