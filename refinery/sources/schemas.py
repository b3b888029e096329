"""Fixed schemas of every stored table. Nothing is inferred from the data."""

from pyspark.sql import types as T

_S, _L, _D, _TS, _B, _I = (T.StringType(), T.LongType(), T.DateType(), T.TimestampNTZType(),
                           T.BooleanType(), T.IntegerType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


RAW_TEXT_FIELDS = ["first_name", "last_name", "email", "phone", "birth_date", "city"]

# Submitted records as landed: six untyped text fields plus id and load time.
RAW = _schema(("raw_id", _L), *[(c, _S) for c in RAW_TEXT_FIELDS], ("ingested_at", _TS))

# The landing-file form of a submission: the six text fields only.
LANDING = _schema(*[(c, _S) for c in RAW_TEXT_FIELDS])

STAGING = _schema(("raw_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
                  ("phone", _S), ("birth_date", _D), ("city", _S), ("reason", _S),
                  ("loaded_at", _TS), ("phone_padded", _B))

# Staging as stored by the cleansing run: the staging columns plus each row's original text
# (``src_`` prefix), so the reject layer is a filter of staging rather than a join with raw.
STAGING_STORED = T.StructType(STAGING.fields + [T.StructField(f"src_{c}", _S, True)
                                                for c in RAW_TEXT_FIELDS])

CLEAN = _schema(("customer_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
                ("phone", _S), ("birth_date", _D), ("city", _S), ("source_raw_id", _L),
                ("inserted_at", _TS))

CLEAN_COLUMNS = [f.name for f in CLEAN.fields]

REJECT = _schema(("reject_id", _L), ("raw_id", _L), *[(c, _S) for c in RAW_TEXT_FIELDS],
                 ("reason", _S), ("rejected_at", _TS))

# City values as typed, and the city that a clerk made of each.
CITY_CORRECTIONS = _schema(("correction_id", _L), ("entered", _S), ("corrected", _S), ("corrected_at", _TS))

ETL_LOG = _schema(("log_id", _L), ("step", _S), ("description", _S), ("row_count", _L),
                  ("logged_at", _TS))

BACKUP_LOG = _schema(("log_id", _L), ("dataset", _S), ("kind", _S), ("path", _S),
                     ("status", _S), ("message", _S), ("started_at", _TS),
                     ("finished_at", _TS))

BACKUP_LOG_COLUMNS = [f.name for f in BACKUP_LOG.fields]

RUN_EVENTS = _schema(("log_id", _L), ("seq", _I), ("dataset", _S), ("kind", _S), ("path", _S),
                     ("status", _S), ("message", _S), ("ts", _TS))

BACKUP_ALERT = _schema(("alert_id", _L), ("log_id", _L), ("dataset", _S), ("alert_type", _S),
                       ("description", _S), ("raised_at", _TS), ("status", _S))

ALERT_COLUMNS = [f.name for f in BACKUP_ALERT.fields]

BACKUP_CATALOG = _schema(("set_id", _L), ("dataset", _S), ("type_code", _S),
                         ("started_at", _TS), ("finished_at", _TS), ("size_bytes", _L),
                         ("path", _S), ("log_id", _L))

# Extra catalog detail written by this library's own snapshots: one row per copied table.
SNAPSHOT_TABLES = _schema(("log_id", _L), ("base_log_id", _L), ("dataset", _S),
                          ("table_name", _S), ("path", _S), ("row_count", _L), ("content", _S))

# What a check of a stored copy reports.
VERIFIED_COPIES = _schema(("table_name", _S), ("recorded_rows", _L), ("stored_rows", _L), ("state", _S))

TABLE_SCHEMAS = {
    "customer_raw": RAW,
    "customer_clean": CLEAN,
    "clean_at_full": CLEAN,
    "city_corrections": CITY_CORRECTIONS,
    "etl_log": ETL_LOG,
    "backup_log": BACKUP_LOG,
    "run_events": RUN_EVENTS,
    "backup_alert": BACKUP_ALERT,
    "backup_catalog": BACKUP_CATALOG,
}
