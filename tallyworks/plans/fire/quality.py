"""Data quality checks for dispatch rows, and impact audits for correction batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    lower,
    min_by,
    struct,
    trim,
    when,
)

from tallyworks.functions.numbers import is_finite
from tallyworks.functions.places import is_location
from tallyworks.operators.aggregates import count_by
from tallyworks.operators.rules import summarize_rule_violations, count_violations
from tallyworks.plans.fire.calls import DISPATCH_KEY, RESPONSE_TIME_COLUMN
from tallyworks.plans.fire.corrections import get_latest_versions
from tallyworks.sources import schemas
from tallyworks.sources.scratch import materialize

LABEL_COLUMNS = ("call_type", "city", "battalion", "unit_type", "neighborhood")


def quality_report(calls: DataFrame) -> DataFrame:
    """Return one row per rule with the number of typed rows that violate it, using a single scan.

    Other reports silently skip these rows. Counting duplicates requires a shuffle, but only of
    the dispatch key and one flag per rule.
    """
    delay = col(RESPONSE_TIME_COLUMN)
    call_date = col("incident_date")
    available_at = col("available_dt_ts")
    pass_conditions = {
        "bad_call_date": call_date.isNotNull(),
        "bad_available_time": available_at.isNotNull(),
        "free_before_call": coalesce(available_at >= call_date, lit(True)),
        "bad_delay": is_finite(delay) & (delay >= 0),
        "no_call_type": trim("call_type") != "",
        "bad_location": is_location(col("geo_location")),
    }
    dispatches = count_by(
        calls.withColumns(pass_conditions), "copies", *DISPATCH_KEY, *pass_conditions
    )
    violation_counts = {rule: count_violations(col(rule)) for rule in pass_conditions}
    return summarize_rule_violations(
        dispatches, {**violation_counts, "repeated": F.sum(col("copies") - 1)}
    )


def find_spelling_variants(
    raw_calls: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Map labels that differ only in case or surrounding spaces to their most frequent spelling.

    Reports compare strings exactly, so variants split their groups. The result is a lookup table
    for normalizing ``spelling`` to ``usual``. Ties go to the spelling that sorts first.
    """
    labels = raw_calls.unpivot([], list(columns), "column_name", "spelling").dropna()
    counts = count_by(labels, "dispatches", "column_name", "spelling")
    counts = materialize(
        counts.withColumn("plain", lower(trim("spelling"))), "spellings"
    )
    most_frequent = min_by("spelling", struct(-col("dispatches"), "spelling")).alias(
        "usual"
    )
    canonical_spellings = counts.groupBy("column_name", "plain").agg(most_frequent)
    return (
        counts.join(canonical_spellings, ["column_name", "plain"])
        .filter(col("spelling") != col("usual"))
        .select("column_name", "spelling", "usual", "dispatches")
    )


def audit_corrections(raw_calls: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the values that the latest updates would change, clear and fill, per affected column.

    A correction replaces the whole row, so a bad batch can null out a column. Review this before
    merging. Duplicate dispatches are counted once, and new dispatches are excluded.
    """
    join_keys = list(DISPATCH_KEY)
    value_columns = [name for name in schemas.FIRE_CALL if name not in join_keys]
    latest_updates = materialize(get_latest_versions(updates), "corrections")
    matches = raw_calls.alias("old").join(latest_updates.alias("new"), join_keys)

    change_columns = []
    for name in value_columns:
        old = col(f"old.{name}")
        new = col(f"new.{name}")
        change = (
            when(old.isNull(), "filled")
            .when(new.isNull(), "cleared")
            .otherwise("changed")
        )
        change_columns.append(when(~old.eqNullSafe(new), change).alias(name))
    # Wrapping the key in a struct gives deduplication its own shuffle, so a skewed join can be split.
    dispatches = matches.select(
        struct(*join_keys).alias("dispatch"), *change_columns
    ).distinct()
    changes = dispatches.unpivot([], value_columns, "column_name", "effect").dropna()
    change_types = ("changed", "cleared", "filled")
    return changes.groupBy("column_name").agg(
        *(
            count_if(col("effect") == change_type).alias(change_type)
            for change_type in change_types
        )
    )
