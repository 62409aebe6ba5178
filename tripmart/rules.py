"""Trip-specific rules and labels, kept as plain data.

Generic operators take these as arguments, so a different feed (another
vendor table, other thresholds) is a change of data, not of code.
"""

from __future__ import annotations

from datetime import datetime

# The 19 trip columns of a landed file, in their canonical order.
TRIP_COLUMNS = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "RatecodeID",
    "store_and_fwd_flag",
    "dropoff_longitude",
    "dropoff_latitude",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
)

# Lineage columns added to every bronze row.
LINEAGE_COLUMNS = ("source_file", "file_version")
BRONZE_COLUMNS = TRIP_COLUMNS + LINEAGE_COLUMNS

# Columns typed as double in silver; any text that is not a plain number becomes 0.0.
NUMERIC_COLUMNS = (
    "passenger_count",
    "RatecodeID",
    "payment_type",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
TIMESTAMP_COLUMNS = (PICKUP, DROPOFF)

# The pickup time that meters write when their clock is lost.
FALLBACK_PICKUP = datetime(2016, 1, 1)

# Accepted time formats, tried in this order: (label used in profiles, Spark pattern,
# shape the whole text must have: four-digit years, every other field two digits).
TIME_FORMATS = (
    ("datetime", "yyyy-MM-dd HH:mm:ss", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
    ("us_datetime", "MM/dd/yyyy HH:mm:ss", r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
    ("date", "yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
)

# Other readable styles, used to repair rejected trips: a leading plus, digits on one side of the point only or an
# exponent; a decimal comma; and a time with a T or a fraction of a second.
LOOSE_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
COMMA_NUMBER_PATTERN = r"^[+-]?[0-9]+,[0-9]{1,2}\z"
LOOSE_TIME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?\z"
# A plain number: optional minus, ASCII digits, optional fraction; nothing else.
PLAIN_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

# File version: the text between this prefix and the last ".csv" of the path.
FILE_VERSION_PATTERN = r"yellow_tripdata_(.*)\.csv"

# Silver quality rules in evaluation order: (reason, column, low, low inclusive, high, high inclusive).
# A NULL time fails its rule; a row is tagged with the first rule it breaks.
TIME_RULES = (("pickup_time", PICKUP), ("dropoff_time", DROPOFF))
RANGE_RULES = (
    ("distance", "trip_distance", 0.0, False, 100.0, False),
    ("fare", "fare_amount", 0.0, False, 500.0, False),
    ("total", "total_amount", 0.0, False, 1000.0, False),
    ("passengers", "passenger_count", 0.0, False, 6.0, True),
)
REJECT_REASONS = tuple(r for r, _ in TIME_RULES) + tuple(r[0] for r in RANGE_RULES)

# Trip status classes: the first rule that holds wins, else the default.
STATUS_RULES = (
    ("VERY_LONG", "trip_duration_minutes", ">", 180.0),
    ("VERY_SHORT", "trip_distance", "<", 1.0),
    ("EXPENSIVE", "total_amount", ">", 200.0),
)
STATUS_DEFAULT = "NORMAL"

# Vendor codes and their names; anything else is "Unknown".
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc"}
VENDOR_DEFAULT = "Unknown"

# Payment codes and their names; anything else is "Other".
PAYMENT_NAMES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_DEFAULT = "Other"

# Rare payment names folded together in the grouped payment report.
RARE_PAYMENTS = ("No charge", "Dispute", "Unknown")
RARE_PAYMENTS_LABEL = "Others"

# Day-of-week labels (Portuguese), Sunday = 1 to Saturday = 7.
WEEKDAY_LABELS = {
    1: "Domingo",
    2: "Segunda",
    3: "Terça",
    4: "Quarta",
    5: "Quinta",
    6: "Sexta",
    7: "Sábado",
}

# Outlier audit thresholds.
EXCESSIVE_DURATION_MINUTES = 360.0
EXCESSIVE_AMOUNT = 500.0

# Distance-versus-value report: inclusive distance range, bin decimals, minimum trips per bin (exclusive).
DISTANCE_RANGE = (1.0, 50.0)
DISTANCE_BIN_DECIMALS = 1
DISTANCE_MIN_TRIPS = 10

# Audit labels.
SILVER_GOLD_OK = "OK - No data loss"
SILVER_GOLD_WARNING = "WARNING - Data lost in transformation"

# Declared gold types, applied by the opt-in conform step.
GOLD_DECLARED_TYPES = {
    "vendor_id": "int",
    "payment_type_id": "int",
    "passenger_count": "int",
    "trip_distance": "decimal(8,2)",
    "fare_amount": "decimal(10,2)",
    "tip_amount": "decimal(10,2)",
    "tolls_amount": "decimal(10,2)",
    "total_amount": "decimal(10,2)",
    "trip_duration_minutes": "decimal(8,2)",
    "pickup_latitude": "decimal(10,6)",
    "pickup_longitude": "decimal(10,6)",
    "dropoff_latitude": "decimal(10,6)",
    "dropoff_longitude": "decimal(10,6)",
}

COORDINATE_COLUMNS = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")
FARE_COMPONENTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge")
