"""End-to-end candy analysis, from untyped CSV files to totals per scope."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.candy import reports
from tallyworks.sources import schemas
from tallyworks.sources.delimited import infer_layout, read_records
from tallyworks.sources.scratch import materialize
from tallyworks.sources.views import register_view

log = logging.getLogger(__name__)

FORMS_VIEW = "candy_forms_view"
SCOPES = {"all": None, "ca": ("CA",), "ca_nv_co": ("CA", "NV", "CO")}


@dataclass(frozen=True)
class Analysis:
    """The inferred schema, the number of state and color groups, and their totals per scope."""

    inferred_columns: schemas.Columns
    groups: int
    totals: DataFrame


def run(spark: SparkSession, input_dir: str) -> Analysis:
    """Load the forms, register them as a temporary view, and count them by state and color.

    One malformed value makes schema inference fall back to string for the whole column, so the
    three columns the counts depend on are pinned to their known types. All scopes are derived from
    a single aggregation of the forms.
    """
    inferred_layout = infer_layout(spark, input_dir)
    log.info("candy columns as inferred: %s", schemas.to_ddl(inferred_layout.columns))
    forms_df = read_records(
        spark, input_dir, inferred_layout.pinned(schemas.CANDY_FORM)
    )
    totals_df = materialize(
        reports.count_answered_forms(register_view(forms_df, FORMS_VIEW)),
        "candy-totals",
    )
    analysis = Analysis(
        inferred_layout.columns,
        totals_df.count(),
        reports.expand_by_scope(totals_df, SCOPES),
    )
    log.info("%d groups of state and color", analysis.groups)
    return analysis
