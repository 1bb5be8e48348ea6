"""Schemas of the event message and of the bronze, silver and gold tables."""

from pyspark.sql import types as T

# Hour partition columns shared by bronze, silver and gold.
PARTS = ["year", "month", "day", "hour"]

# The JSON payload of one machine reading. Every field is nullable; the
# timestamp travels as ISO-8601 text and is parsed separately.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("machine_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("vibration", T.DoubleType()),
        T.StructField("energy_kw", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("production_count", T.IntegerType()),
    ]
)

EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]
READINGS = ["temperature", "vibration", "energy_kw"]

# Raw topic records as a file landing zone or an offline snapshot holds them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

BRONZE_COLUMNS = [
    "event_id",
    "machine_id",
    "timestamp",
    "temperature",
    "vibration",
    "energy_kw",
    "status",
    "production_count",
    *PARTS,
]

SILVER_COLUMNS = [
    "event_id",
    "machine_id",
    "timestamp",
    "temperature",
    "vibration",
    "energy_kw",
    "status",
    "production_count",
    "is_failure",
    "processed_at",
    *PARTS,
]

KPI_COLUMNS = [
    "avg_temperature",
    "avg_vibration",
    "avg_energy_kw",
    "total_production_count",
    "failures",
    "alerts",
    "ok_events",
    "efficiency",
]

GOLD_KEYS = ["machine_id", *PARTS]
GOLD_COLUMNS = [*GOLD_KEYS, *KPI_COLUMNS]

# The machine catalogue, declared rather than inferred.
MACHINE_SCHEMA = T.StructType(
    [
        T.StructField("machine_id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("install_date", T.DateType()),
        T.StructField("max_temperature", T.DoubleType()),
        T.StructField("max_vibration", T.DoubleType()),
        T.StructField("max_energy_kw", T.DoubleType()),
    ]
)

MACHINE_ATTRIBUTES = [f.name for f in MACHINE_SCHEMA.fields if f.name != "machine_id"]

# Reported statuses the producer sends.
STATUS_OK = "OK"
STATUS_ALERT = "ALERT"
STATUS_FAILURE = "FAILURE"


def _struct(columns: list[str], types: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(c, types[c]) for c in columns])


_TYPES: dict[str, T.DataType] = {
    "event_id": T.StringType(),
    "machine_id": T.StringType(),
    "timestamp": T.TimestampType(),
    "temperature": T.DoubleType(),
    "vibration": T.DoubleType(),
    "energy_kw": T.DoubleType(),
    "status": T.StringType(),
    "production_count": T.IntegerType(),
    "is_failure": T.BooleanType(),
    "processed_at": T.TimestampType(),
    "year": T.IntegerType(),
    "month": T.IntegerType(),
    "day": T.IntegerType(),
    "hour": T.IntegerType(),
    "avg_temperature": T.DoubleType(),
    "avg_vibration": T.DoubleType(),
    "avg_energy_kw": T.DoubleType(),
    "total_production_count": T.LongType(),
    "failures": T.LongType(),
    "alerts": T.LongType(),
    "ok_events": T.LongType(),
    "efficiency": T.DoubleType(),
}

BRONZE_SCHEMA = _struct(BRONZE_COLUMNS, _TYPES)
SILVER_SCHEMA = _struct(SILVER_COLUMNS, _TYPES)
GOLD_SCHEMA = _struct(GOLD_COLUMNS, _TYPES)
ENRICHED_SILVER_SCHEMA = T.StructType(
    SILVER_SCHEMA.fields + [f for f in MACHINE_SCHEMA.fields if f.name != "machine_id"]
)
