"""Named queries that look for patterns in the customer records nobody has asked about yet: where rejects
pile up, when their share shifted, and which fields decide others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions import digit_shape, email_domain
from refinery.operators import changes, dependencies, drivers
from refinery.operators.staging import build_staging, with_originals
from refinery.operators.validate import judge
from refinery.profiles import CUSTOMER_PROFILE
from refinery.sources.tables import ensure_parallelism, read_table

FIELDS = ["first_name", "last_name", "email", "phone", "birth_date", "city"]
#: What stands for a missing value in standardised records.
BLANKS = ["", "Bilinmiyor", "1900-01-01"]


def _judged(spark: SparkSession, root: str, keep: list[str]) -> DataFrame:
    raw = with_originals(ensure_parallelism(read_table(spark, root, "customer_raw")))
    return judge(build_staging(raw, CUSTOMER_PROFILE, keep), CUSTOMER_PROFILE)


def reject_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Combinations of e-mail domain, city, phone shape and day whose records are rejected far more often than usual."""
    rows = _judged(spark, root, ["src_phone", "ingested_at"]).select(
        email_domain(F.col("email")).alias("domain"), "city", digit_shape(F.col("src_phone")).alias("phone_shape"),
        F.to_date("ingested_at").alias("day"), "reason")
    return drivers.reject_drivers(rows, ["domain", "city", "phone_shape", "day"], F.col("reason").isNotNull())


def reject_rate_changes(spark: SparkSession, root: str) -> DataFrame:
    """The days on which the share of each reject reason shifted, and its share in each period between."""
    return changes.reject_rate_changes(_judged(spark, root, ["ingested_at"]))


def column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Which customer fields decide others in nine of ten records or more: candidates for new quality rules."""
    staged = build_staging(ensure_parallelism(read_table(spark, root, "customer_raw")), CUSTOMER_PROFILE)
    texts = [F.col(c).cast("string") for c in FIELDS]
    known = staged.select(*[F.when(~text.isin(BLANKS), text).alias(c) for c, text in zip(FIELDS, texts)])
    return dependencies.column_dependencies(known, FIELDS)
