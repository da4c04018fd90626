"""Column names and types of the telemetry tables."""

INGESTION_ID = "ingestion_id"
PROBE_ID = "probe_id"
TIMESTAMP = "timestamp_utc"
MOISTURE = "raw_moisture_pct"
TEMP = "raw_temp_c"
BATTERY = "battery_v"

CLEAN_MOISTURE = "clean_moisture_pct"
INVALID_FLAG = "invalid_moisture_flag"
DROPOUT_FLAG = "battery_dropout_flag"
FROZEN_FLAG = "frozen_temp_flag"

# Logger file columns, in file order, mapped to their data types in staging.
TELEMETRY_TYPES = {
    PROBE_ID: "bigint",
    TIMESTAMP: "timestamp",
    MOISTURE: "decimal(5,2)",
    TEMP: "decimal(5,2)",
    BATTERY: "decimal(4,2)",
}
TELEMETRY_COLUMNS = tuple(TELEMETRY_TYPES)
REQUIRED_COLUMNS = (PROBE_ID, TIMESTAMP, BATTERY)
MEASURES = (MOISTURE, TEMP)
METRICS = (MOISTURE, TEMP, BATTERY)

TELEMETRY_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in TELEMETRY_TYPES.items()
)
READING_SCHEMA = f"{INGESTION_ID} bigint, {TELEMETRY_SCHEMA}"
READING_COLUMNS = (INGESTION_ID, *TELEMETRY_COLUMNS)
CLEAN_VIEW_COLUMNS = (
    PROBE_ID,
    TIMESTAMP,
    MOISTURE,
    CLEAN_MOISTURE,
    TEMP,
    BATTERY,
    DROPOUT_FLAG,
    FROZEN_FLAG,
)

# A probe can report duplicate timestamps, so the ingestion id is the tiebreaker.
SERIES_KEYS = (PROBE_ID,)
SERIES_ORDER = (TIMESTAMP, INGESTION_ID)
