"""Business constants, as defaults the operators take as parameters.

The values describe the lender's operating model: period boundaries of the
2024 rate shock, program limits, pricing add-ons, prepayment, credit and
valuation curves. They are plain data so a user can pass other values.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Rate-shock periods by application date.
PRE_SHOCK_END = "2024-07-31"
POST_SHOCK_START = "2024-10-01"
PERIODS = ("Pre-Shock", "During Shock", "Post-Shock")

# Extract cut-off and analysis windows.
CUTOFF = "2025-12-31 00:00:00"
WINDOW_START = "2024-01-01"
WINDOW_END = "2025-12-31"
SERVICING_END = "2026-06-01"

# Loan statuses and delinquency states, mildest to most severe.
FUNDED, FALLOUT, IN_PROCESS = "Funded", "Fallout", "In Process"
DQ_STATES = ("Current", "30 DPD", "60 DPD", "90+ DPD", "Foreclosure", "REO", "Liquidated")
PAYING_STATES = ("Current", "30 DPD")
SERIOUS_STATES = ("90+ DPD", "Foreclosure", "REO")
ADVANCE_STATES = ("60 DPD", "90+ DPD", "Foreclosure", "REO")

# Stage durations: (column, start milestone, end milestone).
DURATIONS = (
    ("days_app_to_docs", "application_date", "docs_received"),
    ("days_processing", "processing_start", "processing_end"),
    ("days_appraisal_wait", "appraisal_ordered", "appraisal_received"),
    ("days_uw_queue_wait", "uw_ready_date", "underwriting_start"),
    ("days_uw_touch", "underwriting_start", "underwriting_end"),
    ("days_condition_clearing", "conditional_approval_date", "final_conditions_cleared"),
    ("days_ctc_to_funding", "ctc_date", "funded_date"),
    ("days_total_cycle", "application_date", "funded_date"),
)
DURATION_COLUMNS = tuple(name for name, _, _ in DURATIONS)

# Pipeline stages of the daily queue: (stage, entry milestone, exit milestone).
QUEUE_STAGES = (
    ("Document Collection", "application_date", "docs_received"),
    ("Processing", "processing_start", "processing_end"),
    ("Appraisal", "appraisal_ordered", "appraisal_received"),
    ("Underwriting", "underwriting_start", "underwriting_end"),
    ("Condition Clearing", "conditional_approval_date", "final_conditions_cleared"),
    ("Clear to Close", "ctc_date", "funded_date"),
)

# Milestones a fallout never reached, by the stage where it fell out; each
# stage also clears everything of the stages after it.
FALLOUT_TRUNCATION = (
    ("Condition Clearing", ("ctc_date", "closing_scheduled", "funded_date")),
    ("Underwriting", ("conditional_approval_date", "final_conditions_cleared")),
    ("Appraisal", ("underwriting_start", "underwriting_end")),
    ("Processing", ("appraisal_ordered", "appraisal_received")),
)

# Responsible party of each underwriting condition.
PROCESSOR_CONDITION_TYPES = (
    "Employment Verification - VOE",
    "Insurance - Flood Certificate",
    "Compliance - TRID Redisclosure",
)
THIRD_PARTY_CATEGORIES = ("Appraisal", "Title", "HOA")

# States where loans fund dry (after recording) rather than wet.
DRY_FUNDING_STATES = ("NM", "WY", "MT")


@dataclass(frozen=True)
class ProgramLimits:
    """Agency and jumbo program limits by product."""

    # Max LTV for (Purchase, Rate-Term Refi, Cash-Out Refi); None = not allowed.
    max_ltv: dict = field(default_factory=lambda: {
        "Conventional": (97.0, 95.0, 80.0),
        "FHA": (96.5, 97.75, 80.0),
        "VA": (100.0, 100.0, 90.0),
        "USDA": (100.0, 100.0, None),
        "Jumbo": (89.9, 80.0, 75.0),
    })
    unknown_max_ltv: float = 97.0
    occupancy_cap: dict = field(default_factory=lambda: {"INVESTMENT": 85.0, "SECOND HOME": 90.0})
    min_fico: dict = field(default_factory=lambda: {
        "Conventional": 620, "FHA": 580, "VA": 580, "USDA": 640, "Jumbo": 700})
    unknown_min_fico: int = 620
    conforming_limit: float = 806_500.0
    fha_limit: float = 524_225.0
    va_limit: float = 1_500_000.0
    usda_limit: float = 377_600.0
    government_products: tuple = ("FHA", "VA", "USDA")


@dataclass(frozen=True)
class PricingAddOns:
    """Risk-based pricing add-ons in rate percent."""

    fico_bands: tuple = ((660, 0.62), (700, 0.34), (740, 0.14))
    high_ltv: float = 90.0
    high_ltv_add: float = 0.22
    occupancy: dict = field(default_factory=lambda: {"Investment": 0.71, "Second Home": 0.34})
    product: dict = field(default_factory=lambda: {"VA": -0.28, "FHA": -0.18, "USDA": -0.22, "Jumbo": 0.12})
    cash_out_add: float = 0.28
    floor: float = 3.5
    ceiling: float = 10.5


@dataclass(frozen=True)
class FalloutModel:
    base: float = 0.058
    per_excess_day: float = 0.0062
    grace_days: float = 30.0
    purchase_factor: float = 0.68
    refi_factor: float = 1.30
    wholesale_factor: float = 1.16
    low_fico: int = 640
    low_fico_add: float = 0.10
    high_dti: float = 50.0
    high_dti_add: float = 0.075
    cap: float = 0.34
    timing_excess_days: float = 12.0


@dataclass(frozen=True)
class CongestionModel:
    """Queueing response of the three internal stages to demand."""

    # (target utilisation at pre-shock demand, surge elasticity, utilisation cap)
    stages: dict = field(default_factory=lambda: {
        "processing": (0.55, 0.45, 3.0),
        "appraisal": (0.68, 0.0, 3.5),
        "underwriting": (0.63, 0.55, 3.0),
    })
    knee: float = 0.80
    exponent: float = 1.75
    ceiling: float = 2.85
    surge_lag_days: int = 28
    arrivals_weight: float = 0.38
    backlog_halflife_days: float = 52.0


@dataclass(frozen=True)
class PrepaymentModel:
    base_cpr: float = 0.055
    refi_cpr: float = 0.365
    s_curve_slope: float = 2.2
    s_curve_center: float = 0.95
    ramp_months: float = 9.0
    ramp_floor: float = 0.12
    investor_factor: float = 0.82
    floor: float = 0.005
    ceiling: float = 0.90
    burnout_decay: float = 0.055
    burnout_floor: float = 0.30
    burnout_incentive: float = 0.5


@dataclass(frozen=True)
class ValuationModel:
    """Servicing-right multiple, cost and income curves."""

    multiple_base: float = 4.15
    multiple_floor: float = 2.05
    multiple_ceiling: float = 5.40
    haircut: dict = field(default_factory=lambda: {
        "Current": 1.0, "30 DPD": 0.88, "60 DPD": 0.68, "90+ DPD": 0.42,
        "Foreclosure": 0.20, "REO": 0.06, "Liquidated": 0.0})
    cost_base: float = 92.0
    cost_drift: float = 0.034
    cost_factor: dict = field(default_factory=lambda: {
        "Current": 1.0, "30 DPD": 3.4, "60 DPD": 5.1, "90+ DPD": 8.6,
        "Foreclosure": 11.5, "REO": 13.0, "Liquidated": 0.0})
    cost_epoch: str = "2024-01-01"
    float_base: float = 0.0022
    float_escrow: float = 0.0041
    float_spread: float = 0.72
    ancillary_annual: float = 21.0
    escrow_ltv: float = 80.0
    advance_share: float = 0.31
    term_months: int = 360


# Observed roll rates from each delinquency state (rows sum to 1), and the
# deterioration state whose probability scales with credit risk.
ROLL_RATES = {
    "Current": {"Current": 0.9955, "30 DPD": 0.0045},
    "30 DPD": {"Current": 0.71, "30 DPD": 0.11, "60 DPD": 0.18},
    "60 DPD": {"Current": 0.31, "30 DPD": 0.19, "60 DPD": 0.16, "90+ DPD": 0.34},
    "90+ DPD": {"Current": 0.14, "30 DPD": 0.06, "90+ DPD": 0.71, "Foreclosure": 0.09},
    "Foreclosure": {"Foreclosure": 0.88, "Current": 0.05, "REO": 0.07},
    "REO": {"REO": 0.78, "Liquidated": 0.22},
    "Liquidated": {"Liquidated": 1.0},
}
WORSE_STATE = {"Current": "30 DPD", "30 DPD": "60 DPD", "60 DPD": "90+ DPD",
               "90+ DPD": "Foreclosure", "Foreclosure": "REO"}

# Parallel rate shocks in basis points.
RATE_SHOCKS_BP = (-200, -150, -100, -50, 0, 50, 100, 150, 200)
SHORT_RATE_FLOOR = 0.05
