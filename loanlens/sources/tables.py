"""Typed access to the input tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reads are
lazy, so Catalyst prunes columns and pushes filters into the scan. Dimension
tables are broadcast only after a bounded row count proves they are small;
beyond the bound the join falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Required columns per input table. Extra columns are allowed; a missing one
# is an error, because downstream formulas would silently turn it into null.
REQUIRED_COLUMNS = {
    "mortgage_loans": (
        "loan_id", "application_date", "status", "channel", "branch_id", "loan_officer_id",
        "processor_id", "underwriter_id", "closer_id", "amc_vendor_id", "geo_id",
        "property_type", "occupancy", "loan_purpose", "loan_type", "loan_amount",
        "appraised_value", "ltv", "cltv", "dti", "fico", "employment_type", "note_rate",
        "lock_date", "lock_term_days", "docs_received", "processing_start", "processing_end",
        "appraisal_ordered", "appraisal_received", "underwriting_start", "underwriting_end",
        "conditional_approval_date", "condition_rounds", "final_conditions_cleared",
        "ctc_date", "closing_scheduled", "funded_date", "fallout_reason", "fallout_stage",
        "title_policy_received_date", "recording_date", "final_docs_received_date",
        "investor_delivery_date", "purchase_advice_date", "suspense_flag", "suspense_reason",
        "days_in_suspense", "servicing_status"),
    "loan_conditions": ("condition_id", "loan_id", "round_number", "condition_type",
                        "issued_at", "cleared_at"),
    "servicing_events": ("loan_id", "as_of_month", "delinquency_status", "paid_off_this_month",
                         "pool_id", "reported_at"),
    "msr_trades": ("trade_id", "trade_date", "side", "counterparty", "upb"),
    "rate_quotes": ("week_start", "market_rate_30yr", "market_rate_15yr", "short_rate"),
    "counties": ("geo_id", "state", "county", "msa", "rural_flag", "appraiser_panel_depth"),
    "branches": ("branch_id", "branch_name", "state", "region", "branch_size", "opened_date"),
    "staff": ("employee_id", "role", "branch_id", "experience_tier", "tenure_years",
              "hire_date", "capacity_index"),
    "appraisal_vendors": ("vendor_id", "vendor_name", "vendor_type", "coverage_states",
                          "sla_days", "is_national"),
    "branch_staffing": ("branch_id", "month_start", "loan_officers", "processors",
                        "underwriters", "closers"),
}

TABLE_NAMES = tuple(REQUIRED_COLUMNS)

# Row bounds under which a dimension is broadcast to every executor.
DIMENSION_ROW_BOUND = {
    "counties": 10_000,
    "branches": 10_000,
    "staff": 200_000,
    "appraisal_vendors": 10_000,
    "branch_staffing": 1_000_000,
    "rate_quotes": 100_000,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table and check its required columns."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    missing = [c for c in REQUIRED_COLUMNS.get(name, ()) if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} at {path} lacks columns {missing}")
    return df


def bounded_broadcast(df: DataFrame, bound: int) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``bound`` rows.

    The check reads at most ``bound + 1`` rows, so it stays cheap even on a
    large table; when it fails the DataFrame is returned as is and Spark
    plans a shuffle join instead.
    """
    return F.broadcast(df) if df.limit(bound + 1).count() <= bound else df


class Tables:
    """Lazy handle on the input tables of one data folder, as one job reads them.

    Dimension sizes are checked once for each handle, so a table that has
    grown is measured again by the next job.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self._dimensions: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in REQUIRED_COLUMNS:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        bound = DIMENSION_ROW_BOUND.get(name)
        if bound is None:
            return read_table(self.spark, self.data_dir, name)
        if name not in self._dimensions:
            self._dimensions[name] = bounded_broadcast(read_table(self.spark, self.data_dir, name), bound)
        return self._dimensions[name]
