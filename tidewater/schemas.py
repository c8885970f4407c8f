"""Declared schemas of the source tables and of the typed histories.

Sources are always read with these schemas; nothing is inferred.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


NOON_REPORTS = _schema(
    ("eventid", LongType()),
    ("imono", LongType()),
    ("eventtype", StringType()),
    ("reporttime", TimestampNTZType()),
    ("spantime", TimestampNTZType()),
    ("spantype", IntegerType()),
    ("updatedtime", TimestampNTZType()),
)

ENGINE_INFO = _schema(
    ("eventid", LongType()),
    ("aveoutput", DoubleType()),
    ("rpm", DoubleType()),
)

FEED_RATE = _schema(
    ("imono", LongType()),
    ("reporttime", TimestampNTZType()),
    ("qa", DoubleType()),
)

VESSEL_INFO = _schema(
    ("imono", LongType()),
    ("vesselname", StringType()),
    ("deldate", DateType()),
    ("metype", StringType()),
    ("typeofvessel", StringType()),
    ("charterer", StringType()),
    ("shipyard", StringType()),
    ("shipmanagement", StringType()),
    ("mename", StringType()),
    ("ownership", StringType()),
)

CODE_MASTER = _schema(
    ("itemno", StringType()),
    ("value", StringType()),
    ("title", StringType()),
)

FLEET = _schema(
    ("IMONo", StringType()),
    ("VesselName", StringType()),
    ("Division", StringType()),
)

ACTIVE_VOYAGES = _schema(
    ("voyage_id", LongType()),
    ("voyage_no", StringType()),
    ("status", StringType()),
    ("vessel_name", StringType()),
)

FLAG_COLUMNS = [f"is_dg{k}_used" for k in range(1, 7)]

CONSUMPTION_EVENTS = _schema(
    ("event_id", StringType()),
    ("voyage_id", LongType()),
    ("voyage_no", StringType()),
    ("vessel_id", LongType()),
    ("vessel_name", StringType()),
    ("imo_no", StringType()),
    ("division_name", StringType()),
    ("event_name", StringType()),
    ("event_datetime", StringType()),
    ("event_date", StringType()),
    ("span_name", StringType()),
    ("span_time", StringType()),
    ("span_time2", StringType()),
    ("is_wind_direction_na", StringType()),
    ("is_swell_direction_na", StringType()),
    ("seawater_temperature", DoubleType()),
    *[(c, StringType()) for c in FLAG_COLUMNS],
    ("machine_id", LongType()),
    ("machine_name", StringType()),
    ("ave_output", DoubleType()),
    ("oil_name", StringType()),
    ("oil_consumption_rate", DoubleType()),
    ("drop_date", DateType()),
)

MACHINE_LOG = _schema(
    ("log_id", LongType()),
    ("imono", LongType()),
    ("log_date", DateType()),
    ("machine_id", LongType()),
    ("seawater_temperature", DoubleType()),
    ("ave_output", DoubleType()),
    ("oil_consumption_rate", DoubleType()),
)

INSPECTED_DAYS = _schema(
    ("inspection_id", LongType()),
    ("imono", LongType()),
    ("log_date", DateType()),
    ("abnormal", BooleanType()),
)

# The cleaned boiler history: the consumption feed with parsed instants,
# normalised dates, integer flags and the first token of the span length.
BOILER_HISTORY = StructType([
    StructField(f.name, {
        "event_datetime": TimestampType(),
        "span_time": TimestampType(),
        **{c: IntegerType() for c in FLAG_COLUMNS},
    }.get(f.name, f.dataType), True)
    for f in CONSUMPTION_EVENTS.fields
] + [StructField("SpanTime3", StringType(), True)])

# What each consumption drop says about every fleet vessel.
STATUS_HISTORY = _schema(
    ("drop_date", DateType()),
    ("Division", StringType()),
    ("IMONo", StringType()),
    ("Vessel Name", StringType()),
    ("day", DateType()),
    ("Event Date", StringType()),
    ("machines", LongType()),
    ("Report Status", StringType()),
    ("is_missing", BooleanType()),
)

# One row per dated copy of the status report and fleet vessel.
STATUS_SNAPSHOT = _schema(
    ("snapshot_date", DateType()),
    ("IMONo", StringType()),
    ("ok", ArrayType(DateType())),
    ("missing", ArrayType(DateType())),
    ("corrected", IntegerType()),
)

# Auxiliary-boiler report for the fleet's staff.
BOILER_REPORT = _schema(
    ("VoyageNo", StringType()),
    ("Division", StringType()),
    ("IMONo", StringType()),
    ("VesselName", StringType()),
    ("EventDateTime", StringType()),
    ("Event Date", StringType()),
    ("EventName", StringType()),
    ("SpanName", StringType()),
    ("Span Time", StringType()),
    ("SeawaterTemperature", DoubleType()),
    ("Machine Name", StringType()),
    ("Dg Using", IntegerType()),
    ("AveOutput", DoubleType()),
    ("Oil Name", StringType()),
    ("OilConsumptionRate", DoubleType()),
)

# One row per drop that the daily boiler job has taken.
BOILER_RUN = _schema(
    ("drop_date", DateType()),
    ("rows", LongType()),
    ("bad_rows", LongType()),
    ("boiler_rows", LongType()),
    ("vessels_ok", LongType()),
    ("vessels_missing", LongType()),
)

# Vessel-days that the watch over silent vessels keeps, and its alerts.
REPORT_DAY = _schema(("imono", LongType()), ("report_date", DateType()))
ANSWERED_DAY = _schema(("imono", LongType()), ("report_date", DateType()), ("drop_date", DateType()))
SILENCE_ALERT = _schema(("imono", LongType()), ("report_date", DateType()), ("alert_date", DateType()))

# Restated propelling-hours history.
HOURS_HISTORY = _schema(
    ("eventid", LongType()),
    ("imono", LongType()),
    ("reporttime", TimestampNTZType()),
    ("spantype", IntegerType()),
    ("spantime", TimestampNTZType()),
    ("LastSpanType", IntegerType()),
    ("PropHours", StringType()),
    ("NewPropHours", DoubleType()),
    ("CumuPropHours", DoubleType()),
)

# One extract row per control marker day (run_date).
MARKER_EXTRACT = _schema(
    ("run_date", DateType()),
    ("imono", LongType()),
    ("reporttime", TimestampNTZType()),
    ("eventid", LongType()),
    ("spantype", IntegerType()),
    ("spantime", TimestampNTZType()),
    ("aveoutput", DoubleType()),
    ("FeedRate", DoubleType()),
    ("vesselname", StringType()),
    ("VesselKind", StringType()),
)

# The cylinder-oil increment written by the daily extract.
CO_INCREMENT = _schema(
    ("imono", LongType()),
    ("vesselname", StringType()),
    ("VesselKind", StringType()),
    ("Shipyard", StringType()),
    ("OwnedChartered", StringType()),
    ("Charterer", StringType()),
    ("DeliveryDate", DateType()),
    ("ShipManagement", StringType()),
    ("ME_Name", StringType()),
    ("ME_Type", StringType()),
    ("reporttime", TimestampNTZType()),
    ("spantime", TimestampNTZType()),
    ("spantype", IntegerType()),
    ("eventid", LongType()),
    ("aveoutput", DoubleType()),
    ("FeedRate", DoubleType()),
)

# The enriched hours history the daily cylinder-oil run publishes.
ENRICHED_HOURS_HISTORY = StructType(CO_INCREMENT.fields + [
    StructField("LastSpanType", IntegerType(), True),
    StructField("PropHours", StringType(), True),
    StructField("NewPropHours", DoubleType(), True),
    StructField("CumuPropHours", DoubleType(), True),
])

SOURCE_SCHEMAS = {
    "noon_reports": NOON_REPORTS,
    "engine_info": ENGINE_INFO,
    "feed_rate": FEED_RATE,
    "vessel_info": VESSEL_INFO,
    "code_master": CODE_MASTER,
    "fleet": FLEET,
    "active_voyages": ACTIVE_VOYAGES,
    "consumption_events": CONSUMPTION_EVENTS,
    "machine_log": MACHINE_LOG,
    "inspected_days": INSPECTED_DAYS,
}
