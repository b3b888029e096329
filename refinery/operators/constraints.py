"""Declared table constraints, checked before a layer is published.

Parquet enforces no constraint, so writers count violations first and refuse to publish on any.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableContract:
    not_null: tuple = ()
    unique: tuple = ()
    widths: dict = field(default_factory=dict)
    # Order in which the constraints are reported.
    order: tuple = ()


CLEAN_CONTRACT = TableContract(
    not_null=("customer_id", "first_name", "last_name", "email", "phone", "source_raw_id"),
    unique=("customer_id", "email"),
    widths={"first_name": 50, "last_name": 50, "email": 100, "city": 50},
    order=("customer_id_not_null", "customer_id_unique", "first_name_not_null",
           "last_name_not_null", "email_not_null", "phone_not_null", "source_raw_id_not_null",
           "email_unique", "first_name_width_50", "last_name_width_50", "email_width_100",
           "city_width_50"),
)


def _keyed(key: str, widths: dict, *not_null: str) -> TableContract:
    return TableContract(not_null=(key, *not_null), unique=(key,), widths=widths)


_SUBMITTED = {"first_name": 50, "last_name": 50, "email": 100, "phone": 30, "birth_date": 30, "city": 50}

# Constraints of the other tables, which are reported but stop no run.
TABLE_CONTRACTS = {
    "raw": _keyed("raw_id", _SUBMITTED),
    "staging": _keyed("raw_id", {"first_name": 50, "last_name": 50, "email": 100, "phone": 20, "city": 50,
                                 "reason": 300}),
    "reject": _keyed("reject_id", _SUBMITTED | {"reason": 300}, "raw_id"),
    "etl_log": _keyed("log_id", {"step": 100, "description": 300}),
    "backup_log": _keyed("log_id", {"dataset": 100, "kind": 50, "path": 500, "status": 50, "message": 500},
                         "dataset", "kind", "path", "status", "started_at"),
    "backup_alert": _keyed("alert_id", {"dataset": 100, "alert_type": 50, "description": 500, "status": 50},
                           "dataset", "alert_type", "description", "raised_at", "status"),
}


class ConstraintViolation(RuntimeError):
    """Raised by a writer that refuses to publish a layer breaking its contract."""


def check_constraints(df: DataFrame, contract: TableContract = CLEAN_CONTRACT) -> DataFrame:
    """One row per constraint with its violation count (zeros listed).

    Not-null and width checks share one aggregate pass. Each unique check is a partial-
    aggregated count per value; every copy of a repeated non-NULL value counts.
    """
    simple = []
    for c in contract.not_null:
        simple.append((f"{c}_not_null", F.count_if(F.col(c).isNull())))
    for c, w in contract.widths.items():
        simple.append((f"{c}_width_{w}", F.count_if(F.length(c) > w)))
    one_row = df.agg(*[expr.alias(name) for name, expr in simple])
    stack = "stack({n}, {args}) as (constraint_name, violations)".format(
        n=len(simple), args=", ".join(f"'{name}', `{name}`" for name, _ in simple))
    out = one_row.selectExpr(stack)
    for c in contract.unique:
        repeated = (df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
                    .filter(F.col("n") > 1)
                    .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
                    .select(F.lit(f"{c}_unique").alias("constraint_name"), "violations"))
        out = out.unionByName(repeated)
    out = out.select("constraint_name", F.col("violations").cast("long"))
    if contract.order:
        rank = F.array_position(F.array(*[F.lit(n) for n in contract.order]),
                                F.col("constraint_name"))
        out = out.orderBy(rank)
    return out


def fits_widths(contract: TableContract = CLEAN_CONTRACT) -> Column:
    """True for a row whose texts all keep the declared widths; NULL has none."""
    fits = F.lit(True)
    for c, w in contract.widths.items():
        fits = fits & F.coalesce(F.length(c) <= w, F.lit(True))
    return fits


def violations_total(report: DataFrame) -> int:
    return int(report.agg(F.coalesce(F.sum("violations"), F.lit(0))).first()[0])


def check_append(existing: DataFrame, appended: DataFrame,
                 contract: TableContract = CLEAN_CONTRACT) -> DataFrame:
    """Violations the table would have after appending ``appended`` to ``existing``, assuming
    ``existing`` already meets the contract: the appended rows are checked on their own, and
    for each unique column the appended rows whose value already exists are added. The
    existing table is only read for those key columns (a semi join), never re-checked whole.
    """
    own = check_constraints(appended, contract)
    clashes = None
    for c in contract.unique:
        n = (appended.filter(F.col(c).isNotNull()).select(c)
             .join(existing.select(c).filter(F.col(c).isNotNull()), c, "left_semi")
             .agg(F.count(F.lit(1)).alias("extra"))
             .select(F.lit(f"{c}_unique").alias("constraint_name"), "extra"))
        clashes = n if clashes is None else clashes.unionByName(n)
    if clashes is None:
        return own
    merged = (own.join(clashes, "constraint_name", "left")
              .select("constraint_name", (F.col("violations") + F.coalesce("extra", F.lit(0)))
                      .cast("long").alias("violations")))
    if contract.order:
        rank = F.array_position(F.array(*[F.lit(n) for n in contract.order]),
                                F.col("constraint_name"))
        merged = merged.orderBy(rank)
    return merged
