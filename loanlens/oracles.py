"""Reference SQL for the queries whose result plain SQL can state.

Each statement reads the input tables as views named after them (DuckDB
over the same Parquet files, for example) and restates one query's result
independently of the Spark code; tests compare the two. Shared pieces —
stage durations, shock periods and the enriched loan rows — are written
once as common table expressions.
"""

from __future__ import annotations


def _days(a: str, b: str) -> str:
    """Fractional days from a to b, rounded half-even to 2 decimals."""
    return (f"round_even(((epoch_us({b}) - epoch_us({a}))::DOUBLE / 86400000000.0::DOUBLE) * 100.0::DOUBLE, 0)"
            f" / 100.0::DOUBLE")


def _raw_days(a: str, b: str) -> str:
    return f"((epoch_us({b}) - epoch_us({a}))::DOUBLE / 86400000000.0::DOUBLE)"


PERIOD = ("CASE WHEN CAST(application_date AS DATE) <= DATE '2024-07-31' THEN 'Pre-Shock' "
          "WHEN CAST(application_date AS DATE) < DATE '2024-10-01' THEN 'During Shock' ELSE 'Post-Shock' END")

UW_READY = ("CASE WHEN processing_end IS NULL THEN appraisal_received WHEN appraisal_received IS NULL "
            "THEN processing_end ELSE greatest(processing_end, appraisal_received) END")

DURATION_PAIRS = (
    ("days_app_to_docs", "application_date", "docs_received"),
    ("days_processing", "processing_start", "processing_end"),
    ("days_appraisal_wait", "appraisal_ordered", "appraisal_received"),
    ("days_uw_queue_wait", "uw_ready_date", "underwriting_start"),
    ("days_uw_touch", "underwriting_start", "underwriting_end"),
    ("days_condition_clearing", "conditional_approval_date", "final_conditions_cleared"),
    ("days_ctc_to_funding", "ctc_date", "funded_date"),
    ("days_total_cycle", "application_date", "funded_date"),
)

ANOMALY = "(" + " OR ".join(f"coalesce({b} < {a}, false)" for _, a, b in DURATION_PAIRS) + ")"

# Loans with durations, period, county and branch attributes and dashboard flags.
LOAN_ROWS_CTE = f"""
ready AS (SELECT *, {UW_READY} AS uw_ready_date FROM mortgage_loans),
dur AS (
  SELECT r.*, {", ".join(f"{_days(a, b)} AS {n}" for n, a, b in DURATION_PAIRS)},
         {PERIOD} AS shock_period,
         c.state AS property_state, c.county AS property_county, c.rural_flag, c.appraiser_panel_depth,
         CASE WHEN c.rural_flag IS NULL THEN NULL WHEN c.rural_flag = 1 THEN 'Rural' ELSE 'Metro' END
           AS market_tier,
         b.region, b.branch_name,
         r.status = 'Funded' AS completed_loan,
         {ANOMALY} AS has_timestamp_anomaly
  FROM ready r LEFT JOIN counties c ON r.geo_id = c.geo_id LEFT JOIN branches b ON r.branch_id = b.branch_id
),
fact AS (SELECT *, completed_loan AND NOT has_timestamp_anomaly AS valid_duration_loan FROM dur)
"""

POST_CLOSING = """
CASE WHEN status = 'Funded' THEN CASE WHEN property_state IN ('NM', 'WY', 'MT') THEN 'Dry' ELSE 'Wet' END END
  AS funding_type,
CASE WHEN status = 'Funded' THEN CASE
  WHEN suspense_flag = 1 THEN 'Exception'
  WHEN title_policy_received_date IS NULL OR title_policy_received_date > TIMESTAMP '2025-12-31 00:00:00'
    THEN 'Pending Title Policy'
  WHEN final_docs_received_date IS NULL OR final_docs_received_date > TIMESTAMP '2025-12-31 00:00:00'
    THEN 'Pending Final Docs'
  WHEN loan_type = 'Conventional' AND ltv > 80 THEN 'Pending MI Certificate'
  ELSE 'Complete' END END AS trailing_docs_status
"""

AGE = (f"CASE WHEN trailing_docs_status <> 'Complete' THEN "
       f"CAST(floor({_raw_days('funded_date', 'TIMESTAMP ' + chr(39) + '2025-12-31 00:00:00' + chr(39))}) AS INTEGER)"
       f" END")

CONDITIONS_CTE = f"""
conds AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY condition_id ORDER BY loan_id) AS rn
                         FROM loan_conditions) WHERE rn = 1),
approved AS (SELECT loan_id, final_conditions_cleared AS loan_cleared, application_date, channel, employment_type
             FROM mortgage_loans WHERE conditional_approval_date IS NOT NULL AND condition_rounds > 0),
cf AS (
  SELECT c.condition_id, c.loan_id, c.round_number, c.condition_type,
         CASE WHEN strpos(c.condition_type, ' - ') > 0 THEN split_part(c.condition_type, ' - ', 1)
              ELSE c.condition_type END AS condition_category,
         c.issued_at AS issued_date,
         CASE WHEN c.cleared_at IS NOT NULL AND a.loan_cleared IS NOT NULL THEN least(c.cleared_at, a.loan_cleared)
              ELSE c.cleared_at END AS cleared_date,
         a.application_date, a.channel, a.employment_type
  FROM conds c JOIN approved a ON c.loan_id = a.loan_id
),
condition_fact AS (
  SELECT *,
    CASE WHEN condition_type IN ('Employment Verification - VOE', 'Insurance - Flood Certificate',
                                 'Compliance - TRID Redisclosure') THEN 'Processor'
         WHEN condition_category IN ('Appraisal', 'Title', 'HOA') THEN 'Third Party' ELSE 'Borrower' END
      AS responsible_party,
    {_days('issued_date', 'cleared_date')} AS days_to_clear,
    CASE WHEN round_number = 1 THEN 1 ELSE 0 END AS is_prior_to_doc
  FROM cf
)
"""

STAGE_DURATIONS_SQL = f"""
WITH {LOAN_ROWS_CTE}
SELECT loan_id, uw_ready_date, {", ".join(n for n, _, _ in DURATION_PAIRS)} FROM fact
"""

PERIOD_AND_TIER_SQL = f"""
WITH {LOAN_ROWS_CTE}
SELECT loan_id, shock_period, market_tier FROM fact
"""

DASHBOARD_FIELDS_SQL = f"""
WITH {LOAN_ROWS_CTE}
SELECT loan_id, completed_loan, has_timestamp_anomaly, valid_duration_loan,
       CASE WHEN status = 'Fallout' THEN loan_amount END AS fallout_dollars,
       CAST(date_trunc('month', application_date) AS DATE) AS application_month
FROM fact
"""

BOTTLENECK_SHIFT_SQL = f"""
WITH {LOAN_ROWS_CTE},
rows AS (SELECT * FROM fact WHERE status = 'Funded' AND days_total_cycle > 0 AND days_uw_queue_wait >= 0),
m AS (
  SELECT 'appraisal_wait' AS metric, shock_period, days_appraisal_wait::DOUBLE AS v FROM rows UNION ALL
  SELECT 'uw_touch', shock_period, days_uw_touch FROM rows UNION ALL
  SELECT 'uw_queue_wait', shock_period, days_uw_queue_wait FROM rows UNION ALL
  SELECT 'condition_days', shock_period, days_condition_clearing FROM rows UNION ALL
  SELECT 'condition_rounds', shock_period, condition_rounds::DOUBLE FROM rows UNION ALL
  SELECT 'total_cycle', shock_period, days_total_cycle FROM rows
),
names AS (SELECT unnest(['appraisal_wait', 'uw_touch', 'uw_queue_wait', 'condition_days', 'condition_rounds',
                         'total_cycle']) AS metric),
agg AS (
  SELECT n.metric,
         avg(CASE WHEN m.shock_period = 'Pre-Shock' THEN m.v END) AS pre,
         avg(CASE WHEN m.shock_period = 'Post-Shock' THEN m.v END) AS post
  FROM names n LEFT JOIN m ON n.metric = m.metric GROUP BY n.metric
)
SELECT metric, pre, post, CASE WHEN pre <> 0 THEN (post - pre) / pre * 100.0 END AS pct_change FROM agg
"""

KPI_MEDIAN_CYCLE_SQL = f"""
WITH {LOAN_ROWS_CTE}
SELECT median(days_total_cycle)::DOUBLE AS median_cycle_days, count(*)::BIGINT AS valid_loans
FROM fact WHERE valid_duration_loan
"""

KPI_MEDIAN_APPRAISAL_WAIT_SQL = f"""
WITH {LOAN_ROWS_CTE}
SELECT median(days_appraisal_wait)::DOUBLE AS median_appraisal_wait FROM fact WHERE valid_duration_loan
"""

KPI_FALLOUT_DOLLARS_SQL = """
SELECT sum(CASE WHEN status = 'Fallout' THEN loan_amount END) AS fallout_dollars FROM mortgage_loans
"""

KPI_RURAL_DELAY_SHARE_SQL = f"""
WITH {LOAN_ROWS_CTE}
SELECT CASE WHEN sum(days_appraisal_wait) = 0 THEN NULL
            ELSE sum(CASE WHEN market_tier = 'Rural' THEN days_appraisal_wait END) / sum(days_appraisal_wait)
       END AS rural_delay_share
FROM fact WHERE valid_duration_loan
"""


def _period_means(stages, valid_only: bool, with_order: bool) -> str:
    rows = " UNION ALL ".join(
        f"SELECT '{stage}' AS stage, {i + 1} AS stage_order, shock_period, {col}::DOUBLE AS v FROM base"
        for i, (stage, col) in enumerate(stages))
    grid = " UNION ALL ".join(
        f"SELECT '{stage}' AS stage, {i + 1} AS stage_order, '{p}' AS shock_period"
        for i, (stage, _) in enumerate(stages) for p in ("Pre-Shock", "Post-Shock"))
    where = "WHERE valid_duration_loan" if valid_only else ""
    order = "g.stage_order, " if with_order else ""
    return f"""
WITH {LOAN_ROWS_CTE},
base AS (SELECT * FROM fact {where}),
vals AS ({rows}),
grid AS ({grid})
SELECT g.stage, {order}g.shock_period, avg(v.v) AS avg_days
FROM grid g LEFT JOIN vals v ON g.stage = v.stage AND g.shock_period = v.shock_period
GROUP BY g.stage, g.stage_order, g.shock_period
"""


STAGE_DECOMPOSITION_SQL = _period_means(
    (("Appraisal Wait", "days_appraisal_wait"), ("Condition Clearing", "days_condition_clearing"),
     ("UW Touch", "days_uw_touch"), ("CTC to Funding", "days_ctc_to_funding"),
     ("App to Docs", "days_app_to_docs"), ("Processing", "days_processing"),
     ("UW Queue Wait", "days_uw_queue_wait")), valid_only=False, with_order=True)

WAIT_VS_TOUCH_SQL = _period_means(
    (("Appraisal Wait", "days_appraisal_wait"), ("UW Queue Wait", "days_uw_queue_wait"),
     ("UW Touch", "days_uw_touch"), ("Condition Clearing", "days_condition_clearing")),
    valid_only=True, with_order=False)

APPRAISAL_DELAY_MAP_SQL = f"""
WITH {LOAN_ROWS_CTE},
rows AS (SELECT * FROM fact WHERE valid_duration_loan AND shock_period = 'Post-Shock'
         AND days_appraisal_wait IS NOT NULL)
SELECT property_state, property_county, avg(days_appraisal_wait) AS avg_wait, count(DISTINCT loan_id) AS loans,
       avg(appraiser_panel_depth) AS avg_panel_depth
FROM rows WHERE property_county IS NOT NULL GROUP BY property_state, property_county
UNION ALL
SELECT property_state, NULL, avg(days_appraisal_wait), count(DISTINCT loan_id), avg(appraiser_panel_depth)
FROM rows GROUP BY property_state
"""

DELAY_CONCENTRATION_SQL = f"""
WITH {LOAN_ROWS_CTE},
t AS (SELECT market_tier, count(*) AS loans, sum(days_appraisal_wait) AS total_wait,
             avg(days_appraisal_wait) AS avg_wait
      FROM fact WHERE shock_period = 'Post-Shock' AND days_appraisal_wait IS NOT NULL GROUP BY market_tier)
SELECT market_tier, loans, total_wait, avg_wait, loans / sum(loans) OVER () AS share_of_loans,
       CASE WHEN sum(total_wait) OVER () = 0 THEN NULL ELSE total_wait / sum(total_wait) OVER () END
         AS share_of_delay_days
FROM t
"""

FALLOUT_BY_PERIOD_SQL = f"""
WITH {LOAN_ROWS_CTE}
SELECT shock_period, count(*) AS applications,
       100.0 * count(*) FILTER (WHERE status = 'Fallout') / count(*) AS fallout_pct,
       coalesce(sum(CASE WHEN status = 'Fallout' THEN loan_amount END), 0) / 1000000.0 AS lost_volume_m
FROM fact GROUP BY shock_period
"""

FALLOUT_TREND_SQL = f"""
WITH {LOAN_ROWS_CTE},
m AS (SELECT CAST(date_trunc('month', application_date) AS DATE) AS application_month, shock_period,
             sum(loan_amount) AS fallout_dollars
      FROM fact WHERE status = 'Fallout' GROUP BY 1, 2)
SELECT application_month, shock_period, fallout_dollars, fallout_dollars = max(fallout_dollars) OVER () AS is_peak,
       sum(fallout_dollars) OVER (PARTITION BY shock_period) AS period_total
FROM m
"""

PRODUCT_PRICING_GAP_SQL = """
SELECT avg(CASE WHEN loan_type = 'VA' THEN note_rate END) AS va_rate,
       avg(CASE WHEN loan_type = 'Conventional' THEN note_rate END) AS conventional_rate,
       avg(CASE WHEN loan_type = 'Conventional' THEN note_rate END)
         - avg(CASE WHEN loan_type = 'VA' THEN note_rate END) AS gap
FROM mortgage_loans WHERE fico BETWEEN 700 AND 760
"""

PANEL_CAPACITY_SQL = """
SELECT geo_id,
       round_even(appraiser_panel_depth::DOUBLE / (SELECT median(appraiser_panel_depth) FROM counties), 3)
         AS panel_capacity_index,
       1 - avg(rural_flag) OVER (PARTITION BY state) AS state_metro_share,
       CASE WHEN rural_flag = 1 THEN 'Rural' ELSE 'Metro' END AS market_tier
FROM counties
"""

QUARTERLY_VOLUME_SHARE_SQL = """
SELECT CAST(date_trunc('quarter', funded_date) AS DATE) AS quarter_start, sum(loan_amount) AS closed_volume,
       coalesce(sum(CASE WHEN loan_type = 'VA' THEN loan_amount END), 0) AS product_volume,
       coalesce(sum(CASE WHEN loan_type = 'VA' THEN loan_amount END), 0) / sum(loan_amount) AS product_share
FROM mortgage_loans WHERE status = 'Funded' AND funded_date IS NOT NULL GROUP BY 1
"""

MSR_NET_ACTIVITY_SQL = """
WITH t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_id) AS rn FROM msr_trades) WHERE rn = 1),
m AS (SELECT CAST(date_trunc('month', trade_date) AS DATE) AS month,
             coalesce(sum(CASE WHEN side = 'Acquired' THEN upb END), 0) AS acquired_upb,
             coalesce(sum(CASE WHEN side = 'Sold' THEN upb END), 0) AS sold_upb
      FROM t GROUP BY 1)
SELECT month, acquired_upb, sold_upb, acquired_upb - sold_upb AS net_upb,
       sum(acquired_upb - sold_upb) OVER (PARTITION BY year(month) ORDER BY month
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_net_upb
FROM m
"""

STAR_ENRICH_SQL = """
SELECT l.loan_id, b.branch_name, b.region, b.branch_size, c.state AS property_state, c.county AS property_county,
       c.msa AS property_msa, c.rural_flag, c.appraiser_panel_depth, s.experience_tier AS underwriter_tier,
       coalesce(s.capacity_index, 1.0) AS underwriter_capacity
FROM mortgage_loans l LEFT JOIN branches b ON l.branch_id = b.branch_id LEFT JOIN counties c ON l.geo_id = c.geo_id
LEFT JOIN staff s ON l.underwriter_id = s.employee_id
"""

RATE_ASOF_SQL = """
WITH q AS (SELECT *, lead(week_start) OVER (ORDER BY week_start) AS next_week FROM rate_quotes),
first_q AS (SELECT * FROM rate_quotes ORDER BY week_start LIMIT 1),
d AS (SELECT loan_id, CAST(application_date AS DATE) AS day FROM mortgage_loans)
SELECT d.loan_id, coalesce(q.week_start, f.week_start) AS quote_week,
       coalesce(q.market_rate_30yr, f.market_rate_30yr) AS market_rate_30yr,
       coalesce(q.short_rate, f.short_rate) AS short_rate
FROM d LEFT JOIN q ON d.day >= q.week_start AND (q.next_week IS NULL OR d.day < q.next_week)
CROSS JOIN first_q f
"""

FOCUS_FILTER_SQL = f"""
SELECT l.loan_id, {PERIOD} AS shock_period, c.state AS property_state
FROM mortgage_loans l LEFT JOIN counties c ON l.geo_id = c.geo_id
"""

FALLOUT_TRUNCATE_SQL = """
WITH s AS (SELECT *, status = 'Fallout' AS fo,
                  CASE fallout_stage WHEN 'Condition Clearing' THEN 1 WHEN 'Underwriting' THEN 2
                       WHEN 'Appraisal' THEN 3 WHEN 'Processing' THEN 4 ELSE 0 END AS depth
           FROM mortgage_loans),
t AS (
  SELECT loan_id,
    CASE WHEN fo AND depth >= 4 THEN NULL ELSE appraisal_ordered END AS appraisal_ordered,
    CASE WHEN fo AND depth >= 4 THEN NULL ELSE appraisal_received END AS appraisal_received,
    CASE WHEN fo AND depth >= 3 THEN NULL ELSE underwriting_start END AS underwriting_start,
    CASE WHEN fo AND depth >= 3 THEN NULL ELSE underwriting_end END AS underwriting_end,
    CASE WHEN fo AND depth >= 2 THEN NULL ELSE conditional_approval_date END AS conditional_approval_date,
    condition_rounds, fo,
    CASE WHEN fo AND depth >= 2 THEN NULL ELSE final_conditions_cleared END AS final_conditions_cleared,
    CASE WHEN fo AND depth >= 1 THEN NULL ELSE ctc_date END AS ctc_date,
    CASE WHEN fo AND depth >= 1 THEN NULL ELSE closing_scheduled END AS closing_scheduled,
    CASE WHEN fo AND depth >= 1 THEN NULL ELSE funded_date END AS funded_date
  FROM s)
SELECT loan_id, appraisal_ordered, appraisal_received, underwriting_start, underwriting_end,
       conditional_approval_date,
       CASE WHEN fo AND conditional_approval_date IS NULL THEN 0 ELSE condition_rounds END AS condition_rounds,
       final_conditions_cleared, ctc_date, closing_scheduled, funded_date
FROM t
"""

CUTOFF_CENSOR_SQL = """
WITH s AS (SELECT *, coalesce(status = 'Funded' AND funded_date > TIMESTAMP '2025-12-31 00:00:00', false) AS late
           FROM mortgage_loans)
SELECT loan_id, CASE WHEN late THEN 'In Process' ELSE status END AS status,
       CASE WHEN late AND final_conditions_cleared > TIMESTAMP '2025-12-31 00:00:00' THEN NULL
            ELSE final_conditions_cleared END AS final_conditions_cleared,
       CASE WHEN late AND ctc_date > TIMESTAMP '2025-12-31 00:00:00' THEN NULL ELSE ctc_date END AS ctc_date,
       CASE WHEN late THEN NULL ELSE closing_scheduled END AS closing_scheduled,
       CASE WHEN late THEN NULL ELSE funded_date END AS funded_date
FROM s
"""

POST_CLOSING_STATUS_SQL = f"""
WITH s AS (SELECT l.*, c.state AS property_state FROM mortgage_loans l LEFT JOIN counties c ON l.geo_id = c.geo_id),
p AS (SELECT *, {POST_CLOSING} FROM s)
SELECT loan_id, funding_type, trailing_docs_status,
       CASE WHEN status = 'Funded' THEN {AGE} END AS trailing_docs_age_days,
       CASE WHEN status = 'Funded' THEN CAST(date_trunc('month', funded_date) + INTERVAL 2 MONTH AS DATE) END
         AS first_payment_date,
       CASE WHEN status = 'Funded' THEN CASE WHEN ltv > 80 THEN 1 ELSE 0 END END AS escrow_flag
FROM p
"""

LOCK_EXTENSIONS_SQL = f"""
WITH s AS (SELECT loan_id, CAST(lock_date + lock_term_days AS DATE) AS lock_expiration,
                  coalesce(funded_date, ctc_date, underwriting_end) AS end_point FROM mortgage_loans)
SELECT loan_id, lock_expiration,
       coalesce(CAST(ceil(greatest({_raw_days('CAST(lock_expiration AS TIMESTAMP)', 'end_point')}, 0) / 15.0)
                     AS INTEGER), 0) AS lock_extensions
FROM s
"""

FALLOUT_RISK_SQL = f"""
WITH s AS (
  SELECT *, greatest(coalesce({_raw_days('application_date', 'funded_date')},
                              {_raw_days('application_date', "TIMESTAMP '2025-12-31 00:00:00'")}) - 30, 0) AS excess,
         coalesce(fico < 640, false) AS low_fico, coalesce(dti > 50, false) AS high_dti
  FROM mortgage_loans),
p AS (
  SELECT *, least(greatest((0.058 + 0.0062 * excess) * (CASE WHEN loan_purpose = 'Purchase' THEN 0.68 ELSE 1.30 END)
                           * (CASE WHEN channel = 'Wholesale' THEN 1.16 ELSE 1 END)
                           + CASE WHEN low_fico THEN 0.10 ELSE 0 END + CASE WHEN high_dti THEN 0.075 ELSE 0 END,
                           0), 0.34) AS p
  FROM s)
SELECT loan_id, p::DOUBLE AS fallout_probability,
       CASE WHEN low_fico OR high_dti THEN 'Credit' WHEN excess > 12 THEN 'Timing' ELSE 'None' END AS driver,
       (p * loan_amount)::DOUBLE AS dollars_at_risk
FROM p
"""

MISSINGNESS_PROFILE_SQL = """
WITH cols AS (
  SELECT channel, 'processor_id' AS column_name, processor_id IS NULL AS n FROM mortgage_loans UNION ALL
  SELECT channel, 'closer_id', closer_id IS NULL FROM mortgage_loans UNION ALL
  SELECT channel, 'property_type', property_type IS NULL FROM mortgage_loans UNION ALL
  SELECT channel, 'occupancy', occupancy IS NULL FROM mortgage_loans UNION ALL
  SELECT channel, 'appraised_value', appraised_value IS NULL FROM mortgage_loans UNION ALL
  SELECT channel, 'cltv', cltv IS NULL FROM mortgage_loans UNION ALL
  SELECT channel, 'dti', dti IS NULL FROM mortgage_loans UNION ALL
  SELECT channel, 'fico', fico IS NULL FROM mortgage_loans UNION ALL
  SELECT channel, 'employment_type', employment_type IS NULL FROM mortgage_loans UNION ALL
  SELECT channel, 'lock_date', lock_date IS NULL FROM mortgage_loans UNION ALL
  SELECT channel, 'lock_term_days', lock_term_days IS NULL FROM mortgage_loans UNION ALL
  SELECT channel, 'amc_vendor_id', amc_vendor_id IS NULL FROM mortgage_loans)
SELECT channel, column_name, count(*) AS rows, count(*) FILTER (WHERE n) AS null_count,
       100.0 * count(*) FILTER (WHERE n) / count(*) AS pct_null
FROM cols GROUP BY channel, column_name
"""

UNIT_DRIFT_PROFILE_SQL = """
SELECT branch_id, min(dti) AS min_dti, max(dti) AS max_dti, count(*) FILTER (WHERE dti < 1) AS fraction_values
FROM mortgage_loans GROUP BY branch_id
"""

UNIT_REPAIR_SQL = """
SELECT loan_id, CASE WHEN dti < 1 THEN dti * 100 ELSE dti END AS dti_repaired, coalesce(dti < 1 AND dti <> 0, false) AS was_repaired
FROM mortgage_loans
"""

SEQUENCE_ANOMALIES_SQL = f"""
WITH {LOAN_ROWS_CTE},
long AS ({" UNION ALL ".join(f"SELECT loan_id, '{n}' AS duration, {n} AS v FROM fact" for n, _, _ in DURATION_PAIRS)}),
anyneg AS (SELECT count(DISTINCT loan_id) AS any_negative_loans FROM long WHERE v < 0)
SELECT duration, count(*) FILTER (WHERE v < 0) AS negative_loans, (SELECT any_negative_loans FROM anyneg)
  AS any_negative_loans
FROM long GROUP BY duration
"""

ELIGIBILITY_AUDIT_SQL = """
WITH l AS (SELECT *, trim(upper(occupancy)) AS occ FROM mortgage_loans),
r AS (
  SELECT 1 AS rule_id, count(*) FILTER (WHERE loan_type = 'Jumbo' AND ltv > 90) AS violations FROM l UNION ALL
  SELECT 2, count(*) FILTER (WHERE loan_type = 'Jumbo' AND loan_amount <= 806500) FROM l UNION ALL
  SELECT 3, count(*) FILTER (WHERE loan_type = 'Conventional' AND loan_amount > 806500) FROM l UNION ALL
  SELECT 4, count(*) FILTER (WHERE loan_type = 'FHA' AND loan_amount > 524225) FROM l UNION ALL
  SELECT 5, count(*) FILTER (WHERE loan_type = 'USDA' AND loan_amount > 377600) FROM l UNION ALL
  SELECT 6, count(*) FILTER (WHERE loan_type IN ('FHA', 'VA', 'USDA') AND occ <> 'PRIMARY RESIDENCE') FROM l UNION ALL
  SELECT 7, count(*) FILTER (WHERE occ = 'INVESTMENT' AND ltv > 85) FROM l UNION ALL
  SELECT 8, count(*) FILTER (WHERE loan_type = 'USDA' AND loan_purpose = 'Cash-Out Refi') FROM l UNION ALL
  SELECT 9, count(*) FILTER (WHERE loan_type = 'Conventional' AND loan_purpose = 'Cash-Out Refi' AND ltv > 80)
    FROM l UNION ALL
  SELECT 10, count(*) FILTER (WHERE (loan_type = 'Conventional' AND fico < 620) OR (loan_type = 'Jumbo' AND fico < 700)
                               OR (loan_type = 'USDA' AND fico < 640)) FROM l UNION ALL
  SELECT 11, count(*) FILTER (WHERE cltv < ltv) FROM l)
SELECT rule_id, violations FROM r
"""

CONDITION_FACT_BUILD_SQL = f"""
WITH {CONDITIONS_CTE}
SELECT condition_id, loan_id, round_number, condition_type, condition_category, responsible_party, issued_date,
       cleared_date, days_to_clear, is_prior_to_doc
FROM condition_fact
"""

VW_CONDITION_REWORK_SQL = f"""
WITH {CONDITIONS_CTE}
SELECT condition_category, condition_type, responsible_party, {PERIOD} AS shock_period, channel, employment_type,
       count(*) AS condition_count, avg(days_to_clear) AS avg_days_to_clear, avg(round_number) AS avg_round,
       count(DISTINCT loan_id) AS loans_affected
FROM condition_fact GROUP BY ALL
"""

REWORK_BY_PARTY_SQL = f"""
WITH {CONDITIONS_CTE}
SELECT condition_category, responsible_party, avg(days_to_clear) AS avg_days_to_clear,
       count(DISTINCT loan_id) AS loans_affected, avg(round_number) AS avg_round
FROM condition_fact WHERE {PERIOD} = 'Post-Shock' GROUP BY ALL
"""

REWORK_TREND_SQL = f"""
WITH {CONDITIONS_CTE},
per_loan AS (SELECT loan_id, count(*) AS n FROM condition_fact GROUP BY loan_id)
SELECT CAST(date_trunc('month', l.application_date) AS DATE) AS application_month, count(*) AS loans,
       avg(l.condition_rounds) AS avg_condition_rounds, coalesce(sum(p.n), 0) / count(*) AS conditions_per_loan
FROM mortgage_loans l LEFT JOIN per_loan p ON l.loan_id = p.loan_id GROUP BY 1
"""

ORPHAN_ROWS_SQL = """
SELECT 'loan_conditions' AS source_table, loan_id, count(*) AS orphan_rows FROM loan_conditions
WHERE loan_id NOT IN (SELECT loan_id FROM mortgage_loans) GROUP BY loan_id
UNION ALL
SELECT 'servicing_events', loan_id, count(*) FROM servicing_events
WHERE loan_id NOT IN (SELECT loan_id FROM mortgage_loans) GROUP BY loan_id
"""

VW_STAGE_CYCLE_TIME_SQL = f"""
WITH {LOAN_ROWS_CTE}
SELECT shock_period, market_tier, property_state, channel, region, branch_name, loan_purpose, count(*) AS loans,
       avg(days_app_to_docs) AS avg_doc_days, avg(days_processing) AS avg_processing_days,
       avg(days_appraisal_wait) AS avg_appraisal_wait, avg(days_uw_queue_wait) AS avg_uw_wait,
       avg(days_uw_touch) AS avg_uw_touch, avg(days_condition_clearing) AS avg_condition_days,
       avg(days_ctc_to_funding) AS avg_ctc_days, avg(days_total_cycle) AS avg_total_cycle,
       avg(condition_rounds) AS avg_condition_rounds
FROM fact WHERE status = 'Funded' AND days_total_cycle > 0 GROUP BY ALL
"""

VW_APPRAISAL_DELAY_BY_COUNTY_SQL = f"""
WITH {LOAN_ROWS_CTE}
SELECT property_state, property_county, market_tier, appraiser_panel_depth, shock_period, count(*) AS loans,
       avg(days_appraisal_wait) AS avg_wait, sum(days_appraisal_wait) AS total_wait_days,
       avg(days_appraisal_wait) - 8.0 AS excess_over_baseline
FROM fact WHERE days_appraisal_wait IS NOT NULL GROUP BY ALL
"""

VW_FUNNEL_BY_MONTH_SQL = f"""
WITH {LOAN_ROWS_CTE}
SELECT strftime(application_date, '%Y-%m') AS app_month, channel, region, market_tier, count(*) AS applications,
       count(*) FILTER (WHERE status = 'Funded') AS funded, count(*) FILTER (WHERE status = 'Fallout') AS fallout,
       count(*) FILTER (WHERE status = 'In Process') AS in_process,
       sum(CASE WHEN status = 'Funded' THEN loan_amount ELSE 0 END) AS funded_volume,
       sum(CASE WHEN status = 'Fallout' THEN loan_amount ELSE 0 END) AS lost_volume
FROM fact GROUP BY ALL
"""

VW_POST_CLOSING_AGING_SQL = f"""
WITH {LOAN_ROWS_CTE},
p AS (SELECT *, {POST_CLOSING} FROM fact),
a AS (SELECT *, {AGE} AS age FROM p)
SELECT trailing_docs_status, funding_type, channel, region, branch_name, market_tier, count(*) AS loans,
       avg(age) AS avg_age_days, count(*) FILTER (WHERE suspense_flag = 1) AS suspense_count,
       avg(days_in_suspense) AS avg_days_in_suspense
FROM a WHERE status = 'Funded' GROUP BY ALL
"""

TRAILING_DOC_AGING_SQL = f"""
WITH {LOAN_ROWS_CTE},
p AS (SELECT *, {POST_CLOSING} FROM fact),
a AS (SELECT *, {AGE} AS age FROM p)
SELECT trailing_docs_status,
       CASE WHEN age IS NULL THEN 'Unknown' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
            WHEN age <= 90 THEN '61-90' ELSE '90+' END AS age_bucket,
       count(*) AS items
FROM a WHERE trailing_docs_status IS NOT NULL AND trailing_docs_status <> 'Complete' GROUP BY ALL
"""

BRANCH_EXCEPTION_RATE_SQL = f"""
WITH {LOAN_ROWS_CTE},
p AS (SELECT *, {POST_CLOSING} FROM fact)
SELECT branch_id, count(*) AS funded, count(*) FILTER (WHERE trailing_docs_status = 'Exception') AS exceptions,
       count(*) FILTER (WHERE trailing_docs_status = 'Exception') / count(*) AS exception_rate
FROM p WHERE status = 'Funded' GROUP BY branch_id
"""

FUNDING_MIX_SQL = f"""
WITH {LOAN_ROWS_CTE},
p AS (SELECT *, {POST_CLOSING} FROM fact WHERE status = 'Funded'),
g AS (SELECT funding_type, count(*) AS loans, sum(loan_amount) AS volume FROM p GROUP BY funding_type)
SELECT funding_type, loans, volume, loans / sum(loans) OVER () AS loan_share, volume / sum(volume) OVER () AS volume_share
FROM g
"""

SUSPENSE_RANKING_SQL = """
WITH c AS (SELECT suspense_reason, count(*) AS suspense_count FROM mortgage_loans
           WHERE suspense_flag = 1 AND suspense_reason IS NOT NULL GROUP BY suspense_reason),
r AS (SELECT row_number() OVER (ORDER BY suspense_count DESC, suspense_reason ASC) AS rank, suspense_reason,
             suspense_count FROM c)
SELECT CAST(rank AS INTEGER) AS rank, suspense_reason, suspense_count FROM r WHERE rank <= 5
"""

DELIVERY_TIMELINESS_SQL = f"""
WITH d AS (SELECT channel, {_raw_days('funded_date', 'investor_delivery_date')} AS days FROM mortgage_loans
           WHERE status = 'Funded' AND funded_date IS NOT NULL AND investor_delivery_date IS NOT NULL)
SELECT channel, count(*) AS delivered, avg(days) AS avg_days, count(*) FILTER (WHERE days <= 15) / count(*)
  AS on_time_share
FROM d GROUP BY channel
"""

TITLE_TURNAROUND_SQL = f"""
WITH d AS (SELECT CAST(date_trunc('month', funded_date) AS DATE) AS funding_month,
                  {_raw_days('funded_date', 'title_policy_received_date')} AS days
           FROM mortgage_loans WHERE status = 'Funded' AND funded_date IS NOT NULL
           AND title_policy_received_date IS NOT NULL)
SELECT funding_month, count(*) AS loans, avg(days) AS mean_days, quantile_cont(days, 0.5) AS p50_days,
       quantile_cont(days, 0.9) AS p90_days
FROM d GROUP BY funding_month
"""

STAGE_MEDIANS_SQL = f"""
WITH {LOAN_ROWS_CTE},
long AS ({" UNION ALL ".join(f"SELECT branch_id, '{n}' AS stage, {n} AS v FROM fact" for n, _, _ in DURATION_PAIRS[:7])}),
o AS (SELECT stage, median(v) AS overall_median_days FROM long GROUP BY stage)
SELECT l.stage, l.branch_id, median(l.v)::DOUBLE AS median_days, any_value(o.overall_median_days)::DOUBLE
  AS overall_median_days
FROM long l JOIN o ON l.stage = o.stage WHERE l.v IS NOT NULL GROUP BY l.stage, l.branch_id
"""

PRODUCT_PROFILE_SQL = """
SELECT loan_type, count(*) AS loans, avg(loan_amount) AS avg_amount, max(ltv) AS max_ltv, min(fico) AS min_fico,
       avg(note_rate) AS avg_note_rate
FROM mortgage_loans GROUP BY loan_type
"""

RATE_TREND_SQL = """
SELECT week_start, market_rate_30yr,
       coalesce(round_even(market_rate_30yr - lag(market_rate_30yr, 4) OVER (ORDER BY week_start), 3), 0.0)
         AS rate_4wk_change,
       avg(market_rate_30yr) OVER (ORDER BY week_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rate_3wk_mean
FROM rate_quotes
"""

MONTHLY_RESAMPLE_SQL = """
WITH months AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS DATE)
                AS month),
means AS (SELECT CAST(date_trunc('month', week_start) AS DATE) AS month, avg(market_rate_30yr) AS r30,
                 avg(market_rate_15yr) AS r15, avg(short_rate) AS rs FROM rate_quotes GROUP BY 1),
j AS (SELECT m.month, r30, r15, rs FROM months m LEFT JOIN means USING (month))
SELECT month,
  coalesce(last_value(r30 IGNORE NULLS) OVER w1, first_value(r30 IGNORE NULLS) OVER w2) AS market_rate_30yr,
  coalesce(last_value(r15 IGNORE NULLS) OVER w1, first_value(r15 IGNORE NULLS) OVER w2) AS market_rate_15yr,
  coalesce(last_value(rs IGNORE NULLS) OVER w1, first_value(rs IGNORE NULLS) OVER w2) AS short_rate
FROM j
WINDOW w1 AS (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       w2 AS (ORDER BY month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""

REFI_INCENTIVE_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series((SELECT min(week_start) FROM rate_quotes),
                                                 (SELECT max(week_start) FROM rate_quotes), INTERVAL 1 DAY)) AS DATE)
              AS day),
q AS (SELECT *, lead(week_start) OVER (ORDER BY week_start) AS next_week FROM rate_quotes),
d AS (SELECT day, market_rate_30yr AS rate FROM days JOIN q ON day >= week_start
      AND (next_week IS NULL OR day < next_week))
SELECT day, rate, max(rate) OVER (ORDER BY day ROWS BETWEEN 364 PRECEDING AND CURRENT ROW) AS trailing_high,
       greatest(max(rate) OVER (ORDER BY day ROWS BETWEEN 364 PRECEDING AND CURRENT ROW) - rate, 0) AS incentive
FROM d
"""

DAILY_ARRIVALS_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE)
              AS day),
c AS (SELECT CAST(application_date AS DATE) AS day, count(*) AS n FROM mortgage_loans GROUP BY 1)
SELECT day, coalesce(n, 0) AS applications,
       avg(coalesce(n, 0)) OVER (ORDER BY day ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS mean_14d
FROM days LEFT JOIN c USING (day)
"""

VENDOR_SPIKES_SQL = f"""
WITH {LOAN_ROWS_CTE},
m AS (SELECT amc_vendor_id AS vendor_id, CAST(date_trunc('month', appraisal_ordered) AS DATE) AS order_month,
             avg(days_appraisal_wait) AS avg_wait
      FROM fact WHERE amc_vendor_id IS NOT NULL AND days_appraisal_wait IS NOT NULL GROUP BY 1, 2)
SELECT a.vendor_id, a.order_month, a.avg_wait, b.avg_wait AS prev_avg_wait,
       coalesce(a.avg_wait > 1.25 * b.avg_wait, false) AS is_spike
FROM m a LEFT JOIN m b ON a.vendor_id = b.vendor_id AND b.order_month = a.order_month - INTERVAL 1 MONTH
"""

SERVICING_TAPE_INGEST_SQL = """
WITH known AS (SELECT DISTINCT * FROM servicing_events WHERE loan_id IN (SELECT loan_id FROM mortgage_loans)),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY loan_id, as_of_month) AS versions,
         row_number() OVER (PARTITION BY loan_id, as_of_month ORDER BY reported_at DESC,
           (delinquency_status IS NOT NULL) DESC, coalesce(paid_off_this_month, 0) DESC,
           coalesce(list_position(['Current', '30 DPD', '60 DPD', '90+ DPD', 'Foreclosure', 'REO', 'Liquidated'],
                                  delinquency_status), 0) DESC) AS rn
  FROM known)
SELECT loan_id, as_of_month, delinquency_status, paid_off_this_month, pool_id, reported_at, versions
FROM ranked WHERE rn = 1
"""

SERVICING_LATE_ARRIVALS_STREAM_SQL = """
SELECT as_of_month, count(*) AS rows_received,
       count(*) FILTER (WHERE reported_at > CAST(last_day(as_of_month) + INTERVAL 46 DAY AS TIMESTAMP)) AS late_rows,
       count(DISTINCT loan_id) AS loans_reported
FROM servicing_events GROUP BY as_of_month
"""


# ---------------------------------------------------------------- servicing book
def _r(expr: str, digits: int) -> str:
    """Round half-even to ``digits`` decimals on the scaled value."""
    scale = f"1{'0' * digits}.0::DOUBLE"
    return f"(round_even(({expr}) * {scale}, 0) / {scale} + 0.0::DOUBLE)"


def _clip(expr: str, lo: float, hi: float) -> str:
    return f"least(greatest({expr}, {lo}::DOUBLE), {hi}::DOUBLE)"


_PER_LOAN = "PARTITION BY loan_id ORDER BY as_of_month"
_SO_FAR = f"({_PER_LOAN} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_EARLIER = f"({_PER_LOAN} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

# The resolved tapes of known loans, the monthly rates and every servicing
# column, unrounded (suffix _u) and rounded, one row per loan and month.
SERVICING_BOOK_CTE = f"""
known AS (SELECT DISTINCT * FROM servicing_events WHERE loan_id IN (SELECT loan_id FROM mortgage_loans)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY loan_id, as_of_month ORDER BY reported_at DESC,
           (delinquency_status IS NOT NULL) DESC, coalesce(paid_off_this_month, 0) DESC,
           coalesce(list_position(['Current', '30 DPD', '60 DPD', '90+ DPD', 'Foreclosure', 'REO', 'Liquidated'],
                                  delinquency_status), 0) DESC) AS rn
  FROM known),
tapes AS (SELECT loan_id, as_of_month, delinquency_status AS tape_status, paid_off_this_month AS tape_paid
          FROM ranked WHERE rn = 1),
rmeans AS (SELECT CAST(date_trunc('month', week_start) AS DATE) AS as_of_month,
                  avg(market_rate_30yr) AS r30, avg(short_rate) AS rs FROM rate_quotes GROUP BY 1),
rspine AS (SELECT CAST(unnest(generate_series(DATE '2000-01-01', DATE '2040-12-01', INTERVAL 1 MONTH)) AS DATE)
           AS as_of_month),
rates AS (
  SELECT as_of_month,
    coalesce(last_value(r30 IGNORE NULLS) OVER w1, first_value(r30 IGNORE NULLS) OVER w2) AS market_rate_30yr,
    coalesce(last_value(rs IGNORE NULLS) OVER w1, first_value(rs IGNORE NULLS) OVER w2) AS short_rate
  FROM rspine LEFT JOIN rmeans USING (as_of_month)
  WINDOW w1 AS (ORDER BY as_of_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w2 AS (ORDER BY as_of_month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
ret AS (SELECT loan_id, CAST(date_trunc('month', funded_date) AS DATE) AS funding_month, note_rate, loan_amount,
               ltv, fico, loan_type, occupancy
        FROM mortgage_loans WHERE status = 'Funded' AND servicing_status = 'Retained' AND funded_date IS NOT NULL),
spine AS (SELECT ret.*, CAST(unnest(generate_series(funding_month, DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE)
            AS as_of_month
          FROM ret WHERE funding_month <= DATE '2026-06-01'),
st AS (
  SELECT s.*, t.tape_status, t.tape_paid,
         coalesce(t.tape_paid = 1 OR t.tape_status = 'Liquidated', false) AS exit_now,
         coalesce(last_value(t.tape_status IGNORE NULLS) OVER {_SO_FAR}, 'Current') AS delinquency_status
  FROM spine s LEFT JOIN tapes t USING (loan_id, as_of_month)),
alive AS (SELECT * FROM (SELECT *, coalesce(sum(CAST(exit_now AS INT)) OVER {_EARLIER}, 0) AS exits_before FROM st)
          WHERE exits_before = 0),
sm AS (
  SELECT a.loan_id, a.as_of_month, a.funding_month, a.note_rate, a.loan_amount, a.ltv, a.fico, a.loan_type,
         a.occupancy, a.delinquency_status,
         coalesce(lag(a.delinquency_status) OVER ({_PER_LOAN}), 'Current') AS bom_status,
         {_r("CAST(date_diff('day', a.funding_month, a.as_of_month) AS DOUBLE) / 30.44::DOUBLE", 1)}
           AS seasoning_months,
         r.market_rate_30yr, r.short_rate,
         {_r("a.note_rate - r.market_rate_30yr", 3)} AS rate_incentive,
         CAST(a.as_of_month = a.funding_month AS INT) AS is_new_addition,
         CAST(a.exit_now AND coalesce(a.tape_paid = 1, false) AS INT) AS paid_off_this_month,
         CAST(a.exit_now AND coalesce(a.tape_status = 'Liquidated', false) AS INT) AS liquidated_this_month,
         row_number() OVER ({_PER_LOAN}) AS idx
  FROM alive a LEFT JOIN rates r USING (as_of_month)),
am0 AS (
  SELECT *, note_rate / 1200.0::DOUBLE AS r,
         CASE WHEN note_rate / 1200.0::DOUBLE <= 0 THEN 1e-6::DOUBLE ELSE note_rate / 1200.0::DOUBLE END AS rp,
         bom_status IN ('Current', '30 DPD') AS paying,
         CAST(coalesce(sum(CAST(bom_status IN ('Current', '30 DPD') AS INT)) OVER {_EARLIER}, 0) AS DOUBLE) AS k,
         CAST(coalesce(sum(CAST(rate_incentive > 0.5 AS INT)) OVER {_EARLIER}, 0) AS DOUBLE) AS j
  FROM sm),
am1 AS (SELECT *, loan_amount * rp / (1.0::DOUBLE - pow(1.0::DOUBLE + rp, -360.0::DOUBLE)) AS payment_u FROM am0),
am2 AS (SELECT *, greatest(CASE WHEN r = 0 THEN loan_amount - k * payment_u
                               ELSE loan_amount * pow(1.0::DOUBLE + r, k)
                                    - payment_u * (pow(1.0::DOUBLE + r, k) - 1.0::DOUBLE) / r END, 0.0::DOUBLE)
                   AS upb_beginning_u FROM am1),
am3 AS (SELECT *, CASE WHEN paying THEN least(greatest(payment_u - upb_beginning_u * r, 0.0::DOUBLE),
                                              upb_beginning_u) ELSE 0.0::DOUBLE END AS scheduled_u FROM am2),
am4 AS (SELECT *, CASE WHEN paid_off_this_month = 1 THEN upb_beginning_u - scheduled_u ELSE 0.0::DOUBLE END
                  AS unscheduled_u FROM am3),
book AS (
  SELECT *,
    CASE WHEN liquidated_this_month = 1 THEN 0.0::DOUBLE ELSE upb_beginning_u - scheduled_u - unscheduled_u END
      AS upb_ending_u,
    greatest(pow(0.945::DOUBLE, j), 0.30::DOUBLE) AS burnout,
    ltv > 80 AS escrowed,
    delinquency_status IN ('60 DPD', '90+ DPD', 'Foreclosure', 'REO') AS advancing
  FROM am4),
speeds AS (
  SELECT *, {_clip("(0.055::DOUBLE + 0.365::DOUBLE * (1.0::DOUBLE / (1.0::DOUBLE + exp(-2.2::DOUBLE * "
                   "(rate_incentive - 0.95::DOUBLE)))) * " + _clip("seasoning_months / 9.0::DOUBLE", 0.12, 1.0)
                   + " * burnout) * CASE WHEN occupancy = 'Investment' THEN 0.82::DOUBLE ELSE 1.0::DOUBLE END",
                   0.005, 0.90)} AS cpr_u
  FROM book),
panel AS (
  SELECT *,
    {_r("payment_u", 2)} AS monthly_payment, {_r("upb_beginning_u", 2)} AS upb_beginning,
    {_r("scheduled_u", 2)} AS scheduled_principal, {_r("unscheduled_u", 2)} AS unscheduled_principal,
    {_r("upb_ending_u", 2)} AS upb_ending,
    {_r("cpr_u", 4)} AS annualized_cpr,
    {_r("1.0::DOUBLE - pow(1.0::DOUBLE - cpr_u, 1.0::DOUBLE / 12.0::DOUBLE)", 5)} AS smm,
    CAST(idx - coalesce(max(CASE WHEN delinquency_status = 'Current' THEN idx END) OVER {_SO_FAR}, 0) AS INT)
      AS months_delinquent,
    CASE WHEN escrowed THEN {_r("CAST(idx - coalesce(max(CASE WHEN NOT advancing THEN idx END) OVER " + _SO_FAR
                                 + ", 0) AS DOUBLE) * 0.31::DOUBLE * payment_u", 2)}
         ELSE 0.0::DOUBLE END AS escrow_advance_balance
  FROM speeds)
"""

SERVICING_MONTHS_SQL = f"""
WITH {SERVICING_BOOK_CTE}
SELECT loan_id, as_of_month, seasoning_months, market_rate_30yr, rate_incentive, bom_status, delinquency_status,
       is_new_addition, paid_off_this_month, liquidated_this_month
FROM panel
"""

AMORTIZATION_SQL = f"""
WITH {SERVICING_BOOK_CTE}
SELECT loan_id, as_of_month, monthly_payment, upb_beginning, scheduled_principal, unscheduled_principal, upb_ending
FROM panel
"""

PREPAY_BURNOUT_SQL = f"WITH {SERVICING_BOOK_CTE} SELECT loan_id, as_of_month, burnout FROM panel"

PREPAY_SPEEDS_SQL = f"WITH {SERVICING_BOOK_CTE} SELECT loan_id, as_of_month, annualized_cpr, smm FROM panel"

CREDIT_RISK_SCORES_SQL = f"""
WITH {SERVICING_BOOK_CTE}
SELECT loan_id, as_of_month,
  {_clip("(CASE WHEN fico IS NULL THEN 1.0 WHEN fico < 620 THEN 3.30 WHEN fico < 660 THEN 2.35 WHEN fico < 700 "
         "THEN 1.62 WHEN fico < 740 THEN 1.10 WHEN fico < 780 THEN 0.78 ELSE 0.55 END)::DOUBLE"
         " * (CASE WHEN ltv > 95 THEN 1.55 WHEN ltv > 90 THEN 1.32 WHEN ltv > 80 THEN 1.12 ELSE 0.92 END)::DOUBLE"
         " * (CASE loan_type WHEN 'FHA' THEN 1.85 WHEN 'USDA' THEN 1.55 WHEN 'VA' THEN 1.25 WHEN 'Jumbo' THEN 0.62"
         " ELSE 1.0 END)::DOUBLE"
         " * (CASE occupancy WHEN 'Investment' THEN 1.28 WHEN 'Second Home' THEN 1.12 ELSE 1.0 END)::DOUBLE * "
         + _clip("1.65::DOUBLE * exp(-pow(seasoning_months - 24.0::DOUBLE, 2.0::DOUBLE) / 392.0::DOUBLE)",
                 0.06, 1.75), 0.03, 4.5)} AS risk_multiplier
FROM panel
"""

DELINQUENCY_STREAKS_SQL = f"WITH {SERVICING_BOOK_CTE} SELECT loan_id, as_of_month, months_delinquent FROM panel"

ESCROW_ADVANCES_SQL = f"WITH {SERVICING_BOOK_CTE} SELECT loan_id, as_of_month, escrow_advance_balance FROM panel"

SERVICING_ECONOMICS_SQL = f"""
WITH {SERVICING_BOOK_CTE}
SELECT loan_id, as_of_month,
  {_r("92.0::DOUBLE * pow(1.034::DOUBLE, CAST(date_diff('day', DATE '2024-01-01', as_of_month) AS DOUBLE)"
      " / 365.25::DOUBLE) * (CASE delinquency_status WHEN 'Current' THEN 1 WHEN '30 DPD' THEN 3.4"
      " WHEN '60 DPD' THEN 5.1 WHEN '90+ DPD' THEN 8.6 WHEN 'Foreclosure' THEN 11.5 WHEN 'REO' THEN 13"
      " WHEN 'Liquidated' THEN 0 ELSE 1 END)::DOUBLE", 2)} AS servicing_cost_annual,
  {_r("upb_ending_u * (0.0022::DOUBLE + 0.0041::DOUBLE * CAST(escrowed AS INT)) * short_rate / 100.0::DOUBLE"
      " * 0.72::DOUBLE", 2)} AS float_income,
  {_r("21.0::DOUBLE / 12.0::DOUBLE", 2)} AS ancillary_income
FROM panel
"""

LATEST_SNAPSHOT_SQL = f"""
WITH {SERVICING_BOOK_CTE}
SELECT loan_id, as_of_month, upb_ending, CAST(ltv > 80 AS INT) AS escrow_flag, occupancy, loan_type, fico
FROM panel WHERE as_of_month = (SELECT max(as_of_month) FROM panel) AND upb_ending > 0
"""

DELINQUENCY_MIX_SQL = f"""
WITH {SERVICING_BOOK_CTE},
snap AS (SELECT * FROM panel WHERE as_of_month = (SELECT max(as_of_month) FROM panel) AND upb_ending > 0)
SELECT delinquency_status, count(*) AS loans,
       100.0::DOUBLE * count(*) / (SELECT count(*) FROM snap) AS pct_of_loans,
       100.0::DOUBLE * (SELECT count(*) FROM snap WHERE delinquency_status = 'Current') / (SELECT count(*) FROM snap)
         AS pct_current,
       100.0::DOUBLE * (SELECT count(*) FROM snap WHERE delinquency_status IN ('90+ DPD', 'Foreclosure', 'REO'))
         / (SELECT count(*) FROM snap) AS pct_serious
FROM snap GROUP BY delinquency_status
"""

SERVICING_PORTFOLIO_SHARE_SQL = f"""
WITH {SERVICING_BOOK_CTE},
live AS (SELECT *, CAST(date_trunc('quarter', as_of_month) AS DATE) AS quarter_start FROM panel
         WHERE upb_ending > 0),
last_month AS (SELECT quarter_start, max(as_of_month) AS month_used FROM live GROUP BY 1)
SELECT l.quarter_start, m.month_used, sum(upb_ending) AS total_upb,
       sum(CASE WHEN loan_type = 'VA' THEN upb_ending ELSE 0 END) / sum(upb_ending) AS product_share,
       avg(annualized_cpr) AS avg_cpr
FROM live l JOIN last_month m ON l.quarter_start = m.quarter_start AND l.as_of_month = m.month_used
GROUP BY 1, 2
"""

PREPAY_S_CURVE_SQL = f"""
WITH {SERVICING_BOOK_CTE},
b AS (SELECT *, floor(rate_incentive / 0.25::DOUBLE) * 0.25::DOUBLE + 0.0::DOUBLE AS incentive_bin FROM panel),
g AS (SELECT incentive_bin, count(*) AS loan_months, sum(unscheduled_principal) AS prepaid,
             sum(upb_beginning - scheduled_principal) AS exposed, avg(annualized_cpr) AS modelled_cpr
      FROM b GROUP BY 1)
SELECT incentive_bin, loan_months,
       CASE WHEN exposed = 0 THEN NULL ELSE prepaid / exposed END AS realised_smm,
       CASE WHEN exposed = 0 THEN NULL ELSE 1.0::DOUBLE - pow(1.0::DOUBLE - prepaid / exposed, 12.0::DOUBLE) END
         AS realised_cpr,
       modelled_cpr
FROM g
"""

ROLL_RATE_MATRIX_SQL = f"""
WITH {SERVICING_BOOK_CTE},
t AS (SELECT bom_status AS from_status, delinquency_status AS to_status FROM panel WHERE idx > 1)
SELECT from_status, to_status, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM t GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = f"""
WITH {SERVICING_BOOK_CTE},
a AS (SELECT funding_month AS vintage_month, CAST(date_diff('month', funding_month, as_of_month) AS INT)
             AS age_months, loan_id, upb_ending FROM panel),
base AS (SELECT vintage_month, count(*) AS loans0 FROM a WHERE age_months = 0 GROUP BY 1),
amt AS (SELECT funding_month AS vintage_month, sum(loan_amount) AS amount
        FROM (SELECT DISTINCT loan_id, funding_month, loan_amount FROM panel) GROUP BY 1),
g AS (SELECT vintage_month, age_months, count(*) FILTER (WHERE upb_ending > 0) AS loans,
             coalesce(sum(upb_ending) FILTER (WHERE upb_ending > 0), 0) AS upb
      FROM a GROUP BY 1, 2)
SELECT g.vintage_month, g.age_months, g.loans, g.loans / base.loans0 AS loan_share, g.upb / amt.amount AS upb_share
FROM g LEFT JOIN base USING (vintage_month) LEFT JOIN amt USING (vintage_month)
"""



# ---------------------------------------------------------------- servicing-right value
_HAIRCUT = ("CASE {s} WHEN 'Current' THEN 1.0 WHEN '30 DPD' THEN 0.88 WHEN '60 DPD' THEN 0.68 WHEN '90+ DPD' THEN 0.42 "
            "WHEN 'Foreclosure' THEN 0.20 WHEN 'REO' THEN 0.06 WHEN 'Liquidated' THEN 0.0 ELSE 1.0 END::DOUBLE")
_COST_FACTOR = ("CASE {s} WHEN 'Current' THEN 1 WHEN '30 DPD' THEN 3.4 WHEN '60 DPD' THEN 5.1 WHEN '90+ DPD' THEN 8.6 "
                "WHEN 'Foreclosure' THEN 11.5 WHEN 'REO' THEN 13 WHEN 'Liquidated' THEN 0 ELSE 1 END::DOUBLE")


def _cpr(incentive: str, seasoning: str, burnout: str, occupancy: str) -> str:
    s_curve = f"(1.0::DOUBLE / (1.0::DOUBLE + exp(-2.2::DOUBLE * ({incentive} - 0.95::DOUBLE))))"
    ramp = _clip(f"{seasoning} / 9.0::DOUBLE", 0.12, 1.0)
    return _clip(f"(0.055::DOUBLE + 0.365::DOUBLE * {s_curve} * {ramp} * {burnout}) * CASE WHEN {occupancy} = "
                 f"'Investment' THEN 0.82::DOUBLE ELSE 1.0::DOUBLE END", 0.005, 0.90)


def _multiple(cpr: str, status: str, cost: str, short_rate: str, escrow: str) -> str:
    """Servicing-right multiple: life, delinquency haircut, cost drag and float lift, bounded."""
    life = _clip(f"sqrt({_clip(f'1.0::DOUBLE / greatest({cpr}, 0.02::DOUBLE)', 1.2, 14.0)} / 7.0::DOUBLE)", 0.42, 1.32)
    drag = _clip(f"1.18::DOUBLE - 0.18::DOUBLE * {_clip(f'{cost} / 92.0::DOUBLE', 0.5, 6.0)}", 0.35, 1.12)
    lift = f"(1.0::DOUBLE + 0.055::DOUBLE * {short_rate} * CASE WHEN {escrow} THEN 1.0::DOUBLE ELSE 0.35::DOUBLE END)"
    return _clip(f"4.15::DOUBLE * {life} * {_HAIRCUT.format(s=status)} * {drag} * {lift}", 2.05, 5.40)


VALUED_CTE = f"""
{SERVICING_BOOK_CTE},
costed AS (
  SELECT *,
    92.0::DOUBLE * pow(1.034::DOUBLE, CAST(date_diff('day', DATE '2024-01-01', as_of_month) AS DOUBLE)
      / 365.25::DOUBLE) * {_COST_FACTOR.format(s="delinquency_status")} AS cost_u,
    upb_ending_u * (0.0022::DOUBLE + 0.0041::DOUBLE * CAST(escrowed AS INT)) * short_rate / 100.0::DOUBLE
      * 0.72::DOUBLE AS float_u,
    paid_off_this_month = 1 OR liquidated_this_month = 1 AS exited
  FROM panel),
multiples AS (
  SELECT *, {_multiple("cpr_u", "bom_status", "cost_u", "short_rate", "escrowed")} AS mult_bom_u,
            {_multiple("cpr_u", "delinquency_status", "cost_u", "short_rate", "escrowed")} AS mult_eom_u
  FROM costed),
valued AS (
  SELECT *, upb_beginning_u * mult_bom_u / 100.0::DOUBLE AS value_bom_u,
         CASE WHEN exited THEN 0.0::DOUBLE ELSE upb_ending_u * mult_eom_u / 100.0::DOUBLE END AS value_eom_u,
         -scheduled_u * mult_bom_u / 100.0::DOUBLE AS runoff_u,
         -unscheduled_u * mult_bom_u / 100.0::DOUBLE AS prepay_u,
         CASE WHEN exited THEN 0.0::DOUBLE ELSE upb_ending_u * (mult_eom_u - mult_bom_u) / 100.0::DOUBLE END
           AS credit_u
  FROM multiples),
published AS (
  SELECT loan_id, as_of_month, seasoning_months, upb_beginning, upb_ending, scheduled_principal,
    unscheduled_principal, note_rate, {_r("market_rate_30yr", 3)} AS market_rate_30yr,
    {_r("short_rate", 3)} AS short_rate, rate_incentive, annualized_cpr, smm, delinquency_status,
    months_delinquent, {_r("cost_u", 2)} AS servicing_cost_annual, escrow_advance_balance,
    {_r("float_u", 2)} AS float_income, {_r("21.0::DOUBLE / 12.0::DOUBLE", 2)} AS ancillary_income,
    {_r("mult_eom_u", 4)} AS msr_multiple, {_r("value_bom_u", 2)} AS msr_value_bom,
    {_r("value_eom_u", 2)} AS msr_value_eom, {_r("runoff_u", 2)} AS rf_runoff, {_r("prepay_u", 2)} AS rf_prepay,
    {_r("credit_u", 2)} AS rf_credit_and_rate,
    {_r("value_eom_u - value_bom_u - runoff_u - prepay_u - credit_u", 2)} AS rf_residual,
    is_new_addition, paid_off_this_month, liquidated_this_month,
    {_r("mult_bom_u", 4)} AS msr_multiple_bom
  FROM valued)
"""

MSR_VALUATION_SQL = f"""
WITH {VALUED_CTE}
SELECT loan_id, as_of_month, upb_beginning, upb_ending, msr_multiple_bom, msr_multiple, msr_value_bom, msr_value_eom
FROM published
"""

MSR_ROLL_FORWARD_SQL = f"""
WITH {VALUED_CTE}
SELECT loan_id, as_of_month, msr_value_bom, msr_value_eom, rf_runoff, rf_prepay, rf_credit_and_rate, rf_residual
FROM published
"""

MSR_PANEL_BUILD_SQL = f"""
WITH {VALUED_CTE}
SELECT * EXCLUDE (msr_multiple_bom) FROM published
"""

VW_MSR_PORTFOLIO_MONTHLY_SQL = f"""
WITH {VALUED_CTE}
SELECT as_of_month, count(*) AS loan_count, sum(upb_ending) AS total_upb, sum(msr_value_eom) AS total_msr_value,
       avg(msr_multiple) AS avg_multiple, avg(annualized_cpr) AS avg_cpr, avg(market_rate_30yr) AS market_rate,
       sum(rf_runoff) AS rf_runoff, sum(rf_prepay) AS rf_prepay, sum(rf_credit_and_rate) AS rf_credit_and_rate,
       sum(servicing_cost_annual) / 12.0::DOUBLE AS monthly_servicing_cost, sum(float_income) AS float_income,
       sum(CASE WHEN delinquency_status <> 'Current' THEN upb_ending ELSE 0.0 END) AS delinquent_upb
FROM published WHERE upb_ending > 0 GROUP BY as_of_month
"""

VW_MSR_VINTAGE_PERFORMANCE_SQL = f"""
WITH {VALUED_CTE}
SELECT strftime(l.funded_date, '%Y-%m') AS vintage_month, p.seasoning_months, count(*) AS loans,
       avg(p.annualized_cpr) AS avg_cpr, avg(p.msr_multiple) AS avg_multiple,
       count(*) FILTER (WHERE p.delinquency_status <> 'Current') / count(*) AS dq_rate
FROM published p JOIN mortgage_loans l ON p.loan_id = l.loan_id
WHERE p.upb_ending > 0 GROUP BY 1, 2
"""

RATE_SHOCK_CTE = f"""
{VALUED_CTE},
snap AS (SELECT p.*, CAST(l.ltv > 80 AS INT) AS escrow_flag, l.occupancy
         FROM published p LEFT JOIN mortgage_loans l ON p.loan_id = l.loan_id
         WHERE p.as_of_month = (SELECT max(as_of_month) FROM published) AND p.upb_ending > 0),
shocked AS (SELECT *, market_rate_30yr + rate_shock_bp / 100.0::DOUBLE AS market_s,
                   greatest(short_rate + rate_shock_bp / 100.0::DOUBLE, 0.05::DOUBLE) AS short_s
            FROM snap, (SELECT unnest([-200, -150, -100, -50, 0, 50, 100, 150, 200]) AS rate_shock_bp)),
scored AS (SELECT *, {_cpr("(note_rate - market_s)", "seasoning_months", "1.0::DOUBLE", "occupancy")} AS cpr_s
           FROM shocked),
priced AS (SELECT *, {_multiple("cpr_s", "delinquency_status", "servicing_cost_annual", "short_s", "escrow_flag > 0")}
             AS mult_s FROM scored),
grid AS (
  SELECT loan_id, as_of_month, CAST(rate_shock_bp AS INT) AS rate_shock_bp, {_r("market_s", 3)} AS shocked_market_rate,
         {_r("cpr_s", 4)} AS scenario_cpr, {_r("mult_s", 4)} AS scenario_multiple,
         {_r("upb_ending * mult_s / 100.0::DOUBLE", 2)} AS scenario_msr_value
  FROM priced)
"""

RATE_SHOCK_BUILD_SQL = f"WITH {RATE_SHOCK_CTE} SELECT * FROM grid"

SHOCK_SENSITIVITY_SQL = f"""
WITH {RATE_SHOCK_CTE},
per AS (SELECT rate_shock_bp, sum(scenario_msr_value) / 1e6::DOUBLE AS msr_value_m, avg(scenario_cpr) AS avg_cpr
        FROM grid GROUP BY 1),
pct AS (SELECT *, (msr_value_m - (SELECT msr_value_m FROM per WHERE rate_shock_bp = 0))
                  / (SELECT msr_value_m FROM per WHERE rate_shock_bp = 0) * 100.0::DOUBLE AS pct_change_from_base
        FROM per),
steps AS (SELECT *, coalesce(msr_value_m >= lag(msr_value_m) OVER (ORDER BY rate_shock_bp), true) AS value_up,
                    coalesce(avg_cpr <= lag(avg_cpr) OVER (ORDER BY rate_shock_bp), true) AS cpr_down
          FROM pct)
SELECT rate_shock_bp, msr_value_m, avg_cpr, pct_change_from_base,
       bool_and(value_up) OVER () AS value_rises_with_rates, bool_and(cpr_down) OVER () AS cpr_falls_with_rates,
       abs((SELECT pct_change_from_base FROM pct WHERE rate_shock_bp = 100))
         < abs((SELECT pct_change_from_base FROM pct WHERE rate_shock_bp = -100)) AS upside_smaller_than_downside
FROM steps
"""

PREPAY_HISTORY_SQL = f"""
WITH {VALUED_CTE},
m AS (SELECT as_of_month, avg(annualized_cpr) AS avg_cpr, avg(msr_multiple) AS avg_multiple,
             avg(market_rate_30yr) AS market_rate
      FROM published WHERE upb_ending > 0 GROUP BY 1)
SELECT *, as_of_month IN (DATE '2024-08-01', DATE '2024-11-01') AS is_compared_month,
       (SELECT avg_cpr FROM m WHERE as_of_month = DATE '2024-11-01')
         / (SELECT avg_cpr FROM m WHERE as_of_month = DATE '2024-08-01') AS cpr_ratio_after_before,
       (SELECT avg_multiple FROM m WHERE as_of_month = DATE '2024-11-01')
         / (SELECT avg_multiple FROM m WHERE as_of_month = DATE '2024-08-01') AS multiple_ratio_after_before
FROM m
"""

PORTFOLIO_ROLL_FORWARD_SQL = f"""
WITH {VALUED_CTE},
per AS (
  SELECT as_of_month, CASE WHEN is_new_addition = 1 THEN value_bom_u ELSE 0.0::DOUBLE END AS addition,
         CASE WHEN is_new_addition = 1 THEN 0.0::DOUBLE
              ELSE value_bom_u - coalesce(lag(value_eom_u) OVER ({_PER_LOAN}), 0.0::DOUBLE) END AS revaluation,
         runoff_u, prepay_u, credit_u, value_eom_u - value_bom_u - runoff_u - prepay_u - credit_u AS residual,
         value_eom_u
  FROM valued),
mo AS (SELECT as_of_month, sum(addition) AS additions, sum(revaluation) AS revaluation, sum(runoff_u) AS runoff,
              sum(prepay_u) AS prepayment, sum(credit_u) AS credit_and_rate, sum(residual) AS residual,
              sum(value_eom_u) AS closing_value
       FROM per GROUP BY 1),
o AS (SELECT *, coalesce(lag(closing_value) OVER (ORDER BY as_of_month), 0.0::DOUBLE) AS opening_value FROM mo)
SELECT as_of_month, round(opening_value, 2) AS opening_value, round(additions, 2) AS additions,
       round(revaluation, 2) AS revaluation, round(runoff, 2) AS runoff, round(prepayment, 2) AS prepayment,
       round(credit_and_rate, 2) AS credit_and_rate, round(residual, 2) AS residual,
       round(closing_value, 2) AS closing_value,
       round(closing_value - (opening_value + additions + revaluation + runoff + prepayment + credit_and_rate
                              + residual), 2) AS tie_out_gap
FROM o
"""


# Observed roll rates (from state, to state, probability, whether it is the deterioration step).
ROLL_RATES_SQL = """
(VALUES ('Current', 'Current', 0.9955, false), ('Current', '30 DPD', 0.0045, true),
        ('30 DPD', 'Current', 0.71, false), ('30 DPD', '30 DPD', 0.11, false), ('30 DPD', '60 DPD', 0.18, true),
        ('60 DPD', 'Current', 0.31, false), ('60 DPD', '30 DPD', 0.19, false), ('60 DPD', '60 DPD', 0.16, false),
        ('60 DPD', '90+ DPD', 0.34, true),
        ('90+ DPD', 'Current', 0.14, false), ('90+ DPD', '30 DPD', 0.06, false), ('90+ DPD', '90+ DPD', 0.71, false),
        ('90+ DPD', 'Foreclosure', 0.09, true),
        ('Foreclosure', 'Foreclosure', 0.88, false), ('Foreclosure', 'Current', 0.05, false),
        ('Foreclosure', 'REO', 0.07, true),
        ('REO', 'REO', 0.78, false), ('REO', 'Liquidated', 0.22, false),
        ('Liquidated', 'Liquidated', 1.0, false)) AS rr(from_status, to_status, p, is_worse)
"""

EXPECTED_MIGRATION_SQL = f"""
WITH {SERVICING_BOOK_CTE},
risk AS (
  SELECT as_of_month, bom_status AS from_status, upb_beginning,
    {_clip("(CASE WHEN fico IS NULL THEN 1.0 WHEN fico < 620 THEN 3.30 WHEN fico < 660 THEN 2.35 WHEN fico < 700 "
           "THEN 1.62 WHEN fico < 740 THEN 1.10 WHEN fico < 780 THEN 0.78 ELSE 0.55 END)::DOUBLE"
           " * (CASE WHEN ltv > 95 THEN 1.55 WHEN ltv > 90 THEN 1.32 WHEN ltv > 80 THEN 1.12 ELSE 0.92 END)::DOUBLE"
           " * (CASE loan_type WHEN 'FHA' THEN 1.85 WHEN 'USDA' THEN 1.55 WHEN 'VA' THEN 1.25 WHEN 'Jumbo' THEN 0.62"
           " ELSE 1.0 END)::DOUBLE"
           " * (CASE occupancy WHEN 'Investment' THEN 1.28 WHEN 'Second Home' THEN 1.12 ELSE 1.0 END)::DOUBLE * "
           + _clip("1.65::DOUBLE * exp(-pow(seasoning_months - 24.0::DOUBLE, 2.0::DOUBLE) / 392.0::DOUBLE)",
                   0.06, 1.75), 0.03, 4.5)} AS risk
  FROM panel),
rr AS (SELECT * FROM {ROLL_RATES_SQL}),
rows AS (SELECT from_status, coalesce(max(p) FILTER (WHERE is_worse), 0.0) AS worse_base,
                sum(p) FILTER (WHERE NOT is_worse) AS others FROM rr GROUP BY 1),
probs AS (
  SELECT r.as_of_month, r.from_status, m.to_status, r.upb_beginning,
         least(w.worse_base * r.risk, 0.95::DOUBLE) AS worse_p,
         CASE WHEN m.is_worse THEN least(w.worse_base * r.risk, 0.95::DOUBLE)
              ELSE greatest(1.0::DOUBLE - least(w.worse_base * r.risk, 0.95::DOUBLE), 0.001::DOUBLE)
                   * m.p / greatest(w.others, 1e-9::DOUBLE) END AS raw_p
  FROM risk r JOIN rr m ON r.from_status = m.from_status JOIN rows w ON r.from_status = w.from_status)
SELECT as_of_month, from_status, to_status, count(*) AS loans_from,
       sum(raw_p / (worse_p + greatest(1.0::DOUBLE - worse_p, 0.001::DOUBLE))) AS expected_loans,
       sum(raw_p / (worse_p + greatest(1.0::DOUBLE - worse_p, 0.001::DOUBLE)) * upb_beginning) AS expected_upb
FROM probs GROUP BY 1, 2, 3
"""

# ---------------------------------------------------------------- loans, calendar and pipeline
RATE_VS_MARKET_SQL = """
WITH lender AS (SELECT CAST(date_trunc('month', funded_date) AS DATE) AS month, avg(note_rate) AS lender_rate
                FROM mortgage_loans WHERE status = 'Funded' AND funded_date IS NOT NULL GROUP BY 1),
means AS (SELECT CAST(date_trunc('month', week_start) AS DATE) AS month, avg(market_rate_30yr) AS r
          FROM rate_quotes GROUP BY 1),
picked AS (
  SELECT l.month, l.lender_rate,
         coalesce((SELECT r FROM means m WHERE m.month <= l.month ORDER BY m.month DESC LIMIT 1),
                  (SELECT r FROM means m WHERE m.month > l.month ORDER BY m.month LIMIT 1)) AS market_rate
  FROM lender l)
SELECT month, lender_rate, market_rate, market_rate - lender_rate AS advantage FROM picked
"""

# Stage name with its entry and exit milestones, in pipeline order.
QUEUE_STAGES = (
    ("Document Collection", "application_date", "docs_received"),
    ("Processing", "processing_start", "processing_end"),
    ("Appraisal", "appraisal_ordered", "appraisal_received"),
    ("Underwriting", "underwriting_start", "underwriting_end"),
    ("Condition Clearing", "conditional_approval_date", "final_conditions_cleared"),
    ("Clear to Close", "ctc_date", "funded_date"),
)

DAILY_QUEUE_CTE = "stays AS (" + " UNION ALL ".join(
    f"SELECT branch_id, '{name}' AS stage, CAST({a} AS DATE) AS entry_day, CAST({b} AS DATE) AS exit_day "
    f"FROM mortgage_loans" for name, a, b in QUEUE_STAGES) + """),
deltas AS (SELECT branch_id, stage, entry_day AS day, 1 AS delta FROM stays WHERE entry_day IS NOT NULL
           UNION ALL
           SELECT branch_id, stage, coalesce(exit_day, DATE '2025-12-31'), -1 FROM stays WHERE entry_day IS NOT NULL),
net AS (SELECT branch_id, stage, day, sum(delta) AS delta FROM deltas
        WHERE day BETWEEN DATE '2024-01-01' AND DATE '2025-12-31' GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
grid AS (SELECT k.branch_id, k.stage, days.day FROM (SELECT DISTINCT branch_id, stage FROM net) k CROSS JOIN days),
depth AS (SELECT g.day AS snapshot_date, g.branch_id, g.stage,
                 sum(coalesce(n.delta, 0)) OVER (PARTITION BY g.branch_id, g.stage ORDER BY g.day) AS depth
          FROM grid g LEFT JOIN net n USING (branch_id, stage, day)),
queue AS (SELECT snapshot_date, branch_id, stage, CAST(depth AS INT) AS loans_in_stage FROM depth WHERE depth > 0)
"""

DAILY_QUEUE_BUILD_SQL = f"WITH {DAILY_QUEUE_CTE} SELECT * FROM queue"

QUEUE_SUMMARY_SQL = f"""
WITH {DAILY_QUEUE_CTE},
daily AS (SELECT stage, snapshot_date, sum(loans_in_stage) AS depth FROM queue GROUP BY 1, 2)
SELECT stage, avg(depth) FILTER (WHERE depth > 0) AS avg_depth_stored, sum(depth) / 731.0::DOUBLE AS avg_depth_all
FROM daily GROUP BY stage
"""

# Observed US federal holidays, 2024 to 2026 (the business calendar's list).
HOLIDAYS_SQL = ", ".join(f"DATE '{d}'" for d in (
    "2024-01-01", "2024-01-15", "2024-02-19", "2024-05-27", "2024-06-19", "2024-07-04", "2024-09-02",
    "2024-10-14", "2024-11-11", "2024-11-28", "2024-12-25",
    "2025-01-01", "2025-01-20", "2025-02-17", "2025-05-26", "2025-06-19", "2025-07-04", "2025-09-01",
    "2025-10-13", "2025-11-11", "2025-11-27", "2025-12-25",
    "2026-01-01", "2026-01-19", "2026-02-16", "2026-05-25", "2026-06-19", "2026-07-03", "2026-09-07",
    "2026-10-12", "2026-11-11", "2026-11-26", "2026-12-25"))

CALENDAR_CTE = f"""
cal AS (
  SELECT day, day IN ({HOLIDAYS_SQL}) AS is_holiday, dayofweek(day) IN (0, 6) AS is_weekend,
         date_diff('day', day, last_day(day)) <= 4 AS is_month_end_rush
  FROM (SELECT CAST(unnest(generate_series(DATE '2023-12-01', DATE '2027-01-31', INTERVAL 1 DAY)) AS DATE) AS day))
"""

BUSINESS_DAY_ROLL_SQL = f"""
WITH {CALENDAR_CTE},
nxt AS (SELECT c.day, (SELECT min(b.day) FROM cal b WHERE b.day >= c.day AND NOT b.is_holiday AND NOT b.is_weekend)
               AS business_day FROM cal c)
SELECT l.loan_id,
       CASE WHEN l.funded_date IS NULL THEN NULL
            ELSE l.funded_date + INTERVAL (date_diff('day', CAST(l.funded_date AS DATE), n.business_day)) DAY END
         AS rolled_funded_date
FROM mortgage_loans l LEFT JOIN nxt n ON n.day = CAST(l.funded_date AS DATE)
"""

CALENDAR_EFFECTS_SQL = f"""
WITH {CALENDAR_CTE},
typed AS (SELECT day, CASE WHEN is_holiday THEN 'Holiday' WHEN is_weekend THEN 'Weekend'
                           WHEN is_month_end_rush THEN 'Month End Rush' ELSE 'Weekday' END AS day_type
          FROM cal WHERE day BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'),
apps AS (SELECT CAST(application_date AS DATE) AS day, count(*) AS n FROM mortgage_loans GROUP BY 1),
funds AS (SELECT CAST(funded_date AS DATE) AS day, count(*) AS n FROM mortgage_loans
          WHERE funded_date IS NOT NULL GROUP BY 1)
SELECT day_type, count(*) AS days, coalesce(sum(a.n), 0) / count(*) AS applications_per_day,
       coalesce(sum(f.n), 0) / count(*) AS fundings_per_day
FROM typed t LEFT JOIN apps a USING (day) LEFT JOIN funds f USING (day)
GROUP BY day_type
"""

BACKLOG_CTE = """
days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE)
              AS day),
c AS (SELECT CAST(application_date AS DATE) AS day, count(*) AS n FROM mortgage_loans GROUP BY 1),
x AS (SELECT day, coalesce(n, 0) AS applications,
             avg(coalesce(n, 0)) OVER (ORDER BY day ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS x,
             row_number() OVER (ORDER BY day) - 1 AS i
      FROM days LEFT JOIN c USING (day)),
b AS (SELECT day, applications, x,
             sum(x * pow(2.0::DOUBLE, i / 52.0::DOUBLE)) OVER (ORDER BY day) /
             sum(pow(2.0::DOUBLE, i / 52.0::DOUBLE)) OVER (ORDER BY day) AS backlog
      FROM x),
bd AS (SELECT *, 0.38::DOUBLE * x + 0.62::DOUBLE * backlog AS demand FROM b)
"""

BACKLOG_EWMA_SQL = f"WITH {BACKLOG_CTE} SELECT day, backlog, demand FROM bd"

# Stage: (target utilisation at pre-shock demand, surge elasticity, utilisation cap).
CONGESTION_STAGES = (("processing", 0.55, 0.45, 3.0), ("appraisal", 0.68, 0.0, 3.5), ("underwriting", 0.63, 0.55, 3.0))


def _stage_columns(stage: str, target: float, elasticity: float, cap: float) -> str:
    capacity = (f"(base_demand / {target}::DOUBLE * (1.0::DOUBLE + {elasticity}::DOUBLE "
                f"* (lagged_surge - 1.0::DOUBLE)))")
    util = _clip(f"demand / {capacity}", 0.0, cap)
    mult = _clip(f"1.0::DOUBLE + pow(greatest({util} - 0.8::DOUBLE, 0.0::DOUBLE) / 0.2::DOUBLE, 1.75::DOUBLE)",
                 1.0, 2.85)
    return f"{capacity} AS {stage}_capacity, {util} AS {stage}_utilization, {mult} AS {stage}_multiplier"


CAPACITY_CTE = f"""
{BACKLOG_CTE},
base AS (SELECT *, greatest((SELECT avg(demand) FROM bd WHERE day <= DATE '2024-07-31'), 1e-9::DOUBLE)
                   AS base_demand FROM bd),
surged AS (SELECT *, greatest(demand / base_demand, 1.0::DOUBLE) AS surge FROM base),
lagged AS (SELECT *, coalesce(lag(surge, 28) OVER (ORDER BY day), 1.0::DOUBLE) AS lagged_surge FROM surged),
capacity AS (
  SELECT day, applications, x AS mean_14d, backlog, demand, base_demand, surge, lagged_surge,
         {", ".join(_stage_columns(*stage) for stage in CONGESTION_STAGES)}
  FROM lagged)
"""

CAPACITY_UTILIZATION_SQL = f"WITH {CAPACITY_CTE} SELECT * FROM capacity"

STAGE_CONGESTION_SQL = f"""
WITH {CAPACITY_CTE},
l AS (SELECT loan_id,
             CASE WHEN docs_received IS NOT NULL THEN least(greatest(CAST(docs_received AS DATE), DATE '2024-01-01'), DATE '2025-12-31') END AS p_day,
             CASE WHEN appraisal_ordered IS NOT NULL THEN least(greatest(CAST(appraisal_ordered AS DATE), DATE '2024-01-01'), DATE '2025-12-31') END AS a_day,
             CASE WHEN {UW_READY} IS NOT NULL THEN least(greatest(CAST({UW_READY} AS DATE), DATE '2024-01-01'), DATE '2025-12-31') END AS u_day
      FROM mortgage_loans)
SELECT l.loan_id, coalesce(p.processing_multiplier, 1.0) AS mult_processing,
       coalesce(a.appraisal_multiplier, 1.0) AS mult_appraisal,
       coalesce(u.underwriting_multiplier, 1.0) AS mult_underwriting
FROM l LEFT JOIN capacity p ON p.day = l.p_day LEFT JOIN capacity a ON a.day = l.a_day
       LEFT JOIN capacity u ON u.day = l.u_day
"""


# Loans with durations, dimension attributes, county panel capacity and the congestion they met.
BENCHMARK_CTE = f"""
{LOAN_ROWS_CTE},
{CAPACITY_CTE},
pc AS (SELECT geo_id, round_even(appraiser_panel_depth::DOUBLE
                                 / (SELECT median(appraiser_panel_depth) FROM counties), 3) AS panel_capacity_index
       FROM counties),
bench AS (
  SELECT f.*, pc.panel_capacity_index, s.experience_tier AS underwriter_tier,
         coalesce(s.capacity_index, 1.0) AS underwriter_capacity,
         coalesce(p.processing_multiplier, 1.0) AS mp, coalesce(a.appraisal_multiplier, 1.0) AS ma,
         coalesce(u.underwriting_multiplier, 1.0) AS mu
  FROM fact f
  LEFT JOIN pc ON f.geo_id = pc.geo_id
  LEFT JOIN staff s ON f.underwriter_id = s.employee_id
  LEFT JOIN capacity p ON p.day = CASE WHEN f.docs_received IS NOT NULL THEN least(greatest(CAST(f.docs_received AS DATE), DATE '2024-01-01'), DATE '2025-12-31') END
  LEFT JOIN capacity a
    ON a.day = CASE WHEN f.appraisal_ordered IS NOT NULL THEN least(greatest(CAST(f.appraisal_ordered AS DATE), DATE '2024-01-01'), DATE '2025-12-31') END
  LEFT JOIN capacity u
    ON u.day = CASE WHEN f.uw_ready_date IS NOT NULL THEN least(greatest(CAST(f.uw_ready_date AS DATE), DATE '2024-01-01'), DATE '2025-12-31') END)
"""


def _excess(m: str) -> str:
    return f"(greatest({m} - 1.0::DOUBLE, 0.0::DOUBLE) / 1.85::DOUBLE)"


_THIN = _clip("1.0::DOUBLE / greatest(coalesce(panel_capacity_index, 1.0::DOUBLE), 0.25::DOUBLE)", 1.0, 3.0)

STAGE_BENCHMARKS_SQL = f"""
WITH {BENCHMARK_CTE},
e AS (
  SELECT *,
    3.5::DOUBLE * CASE employment_type WHEN 'Self-Employed' THEN 1.62 WHEN 'Mixed' THEN 1.31 ELSE 1.0 END::DOUBLE
      * CASE WHEN channel = 'Wholesale' THEN 1.24 ELSE 1.0 END::DOUBLE AS expected_docs_days,
    0.9::DOUBLE * mp AS expected_processing_wait_days,
    4.0::DOUBLE * (1.0::DOUBLE + 0.30::DOUBLE * (mp - 1.0::DOUBLE)) AS expected_processing_days,
    CASE WHEN rural_flag = 1
         THEN 9.0::DOUBLE * pow(ma, 0.62::DOUBLE) * (1.0::DOUBLE + (0.78::DOUBLE + 0.32::DOUBLE * ({_THIN} - 1.0::DOUBLE))
              * {_excess("ma")})
         ELSE 8.0::DOUBLE * pow(ma, 0.58::DOUBLE) END AS expected_appraisal_days,
    1.1::DOUBLE * mu AS expected_uw_queue_days,
    4.2::DOUBLE * (1.0::DOUBLE + 0.78::DOUBLE * (mu - 1.0::DOUBLE)) / underwriter_capacity
      * CASE WHEN employment_type = 'Self-Employed' THEN 1.28 ELSE 1.0 END::DOUBLE
      * CASE WHEN loan_type = 'Jumbo' THEN 1.22 ELSE 1.0 END::DOUBLE AS expected_uw_touch_days,
    0.8::DOUBLE AS expected_clear_to_ctc_days,
    4.5::DOUBLE * (1.0::DOUBLE + 0.12::DOUBLE * (mu - 1.0::DOUBLE)) AS expected_ctc_to_funding_days
  FROM bench)
SELECT loan_id, expected_docs_days, expected_processing_wait_days, expected_processing_days,
       expected_appraisal_days, expected_uw_queue_days, expected_uw_touch_days, expected_clear_to_ctc_days,
       expected_ctc_to_funding_days,
       days_app_to_docs - expected_docs_days AS gap_docs_days,
       {_raw_days("docs_received", "processing_start")} - expected_processing_wait_days AS gap_processing_wait_days,
       days_processing - expected_processing_days AS gap_processing_days,
       days_appraisal_wait - expected_appraisal_days AS gap_appraisal_days,
       days_uw_queue_wait - expected_uw_queue_days AS gap_uw_queue_days,
       days_uw_touch - expected_uw_touch_days AS gap_uw_touch_days,
       {_raw_days("final_conditions_cleared", "ctc_date")} - expected_clear_to_ctc_days AS gap_clear_to_ctc_days,
       days_ctc_to_funding - expected_ctc_to_funding_days AS gap_ctc_to_funding_days
FROM e
"""

REWORK_BENCHMARKS_SQL = f"""
WITH {BENCHMARK_CTE},
r AS (
  SELECT *, least(1.0::DOUBLE + 0.40::DOUBLE + 3.60::DOUBLE * {_excess("greatest(mp, mu)")}
                  + 0.70::DOUBLE * {_excess("mp")}
                  + CASE underwriter_tier WHEN 'Junior' THEN 0.55 WHEN 'Mid' THEN 0.16 WHEN 'Senior' THEN 0.0
                                          ELSE 0.2 END::DOUBLE
                  + CASE employment_type WHEN 'Self-Employed' THEN 0.48 WHEN 'Mixed' THEN 0.26 ELSE 0 END::DOUBLE
                  + CASE WHEN channel = 'Wholesale' THEN 0.34 ELSE 0 END::DOUBLE
                  + CASE WHEN fico < 680 THEN 0.29 ELSE 0 END::DOUBLE
                  + CASE WHEN ltv > 90 THEN 0.14 ELSE 0 END::DOUBLE, 9.0::DOUBLE) AS expected_rounds
  FROM bench)
SELECT loan_id, condition_rounds, expected_rounds, condition_rounds - expected_rounds AS gap_rounds,
       days_condition_clearing,
       expected_rounds * 4.0::DOUBLE * (1.0::DOUBLE + 0.18::DOUBLE * (mu - 1.0::DOUBLE)) AS expected_condition_days,
       days_condition_clearing
         - expected_rounds * 4.0::DOUBLE * (1.0::DOUBLE + 0.18::DOUBLE * (mu - 1.0::DOUBLE)) AS gap_condition_days
FROM r
"""


DEMAND_VS_EXPECTED_SQL = f"""
WITH rdays AS (SELECT CAST(unnest(generate_series((SELECT min(week_start) FROM rate_quotes),
                                                  (SELECT max(week_start) FROM rate_quotes), INTERVAL 1 DAY)) AS DATE)
               AS day),
q AS (SELECT *, lead(week_start) OVER (ORDER BY week_start) AS next_week FROM rate_quotes),
d AS (SELECT day, market_rate_30yr AS rate FROM rdays JOIN q ON day >= week_start
      AND (next_week IS NULL OR day < next_week)),
inc AS (SELECT day, greatest(max(rate) OVER (ORDER BY day ROWS BETWEEN 364 PRECEDING AND CURRENT ROW) - rate,
                             0.0::DOUBLE) AS incentive FROM d),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
p AS (SELECT CAST(application_date AS DATE) AS day, count(*) AS n,
             count(*) FILTER (WHERE loan_purpose = 'Purchase') AS pu,
             count(*) FILTER (WHERE loan_purpose = 'Rate-Term Refi') AS rt,
             count(*) FILTER (WHERE loan_purpose = 'Cash-Out Refi') AS co
      FROM mortgage_loans GROUP BY 1),
j AS (SELECT days.day, coalesce(p.n, 0) AS applications, coalesce(p.pu, 0) AS pu, coalesce(p.rt, 0) AS rt,
             coalesce(p.co, 0) AS co, coalesce(inc.incentive, 0.0::DOUBLE) AS incentive
      FROM days LEFT JOIN p ON days.day = p.day LEFT JOIN inc ON days.day = inc.day),
idx AS (
  SELECT *,
    (0.10::DOUBLE + 2.55::DOUBLE * pow(incentive, 1.55::DOUBLE)
     + 0.92::DOUBLE * (1.0::DOUBLE + 0.30::DOUBLE * sin(2.0::DOUBLE * pi() * (dayofyear(day) - 78) / 365.0::DOUBLE))
       * (1.0::DOUBLE + 0.22::DOUBLE * incentive))
    * CASE WHEN isodow(day) BETWEEN 1 AND 4 THEN 1.13 WHEN isodow(day) = 5 THEN 0.94 WHEN isodow(day) = 6 THEN 0.24
           ELSE 0.14 END::DOUBLE
    * CASE WHEN day IN ({HOLIDAYS_SQL}) THEN 0.18 ELSE 1.0 END::DOUBLE AS demand_index,
    {_clip("incentive / 1.10::DOUBLE", 0.0, 1.0)} AS t
  FROM j)
SELECT day, incentive, demand_index, applications,
       demand_index / sum(demand_index) OVER () * sum(applications) OVER () AS expected_applications,
       CASE WHEN applications = 0 THEN NULL ELSE pu / applications END AS purchase_share,
       0.78::DOUBLE + (0.41::DOUBLE - 0.78::DOUBLE) * t AS expected_purchase_share,
       CASE WHEN applications = 0 THEN NULL ELSE rt / applications END AS rate_term_share,
       0.08::DOUBLE + (0.42::DOUBLE - 0.08::DOUBLE) * t AS expected_rate_term_share,
       CASE WHEN applications = 0 THEN NULL ELSE co / applications END AS cash_out_share,
       0.14::DOUBLE + (0.17::DOUBLE - 0.14::DOUBLE) * t AS expected_cash_out_share
FROM idx
"""


def _title_case(col: str) -> str:
    """Trim, then upper-case each space-separated word's first character and lower-case the rest."""
    return (f"array_to_string(list_transform(string_split(trim({col}), ' '), "
            f"lambda w: upper(w[1:1]) || lower(w[2:])), ' ')")


CATEGORY_NORMALIZE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_before, "
    f"count(DISTINCT {_title_case(c)}) AS distinct_after FROM mortgage_loans"
    for c in ("property_type", "occupancy"))


CALENDAR_ENRICH_SQL = f"""
WITH cal AS (
  SELECT d AS day, year(d) AS year, 'Q' || quarter(d) AS quarter, month(d) AS month_num, strftime(d, '%b') AS month_name,
         CAST(date_trunc('month', d) AS DATE) AS month_start, CAST(date_trunc('week', d) AS DATE) AS week_start,
         strftime(d, '%A') AS day_of_week, CAST(isodow(d) IN (6, 7) AS INT) AS is_weekend,
         CAST(d IN ({HOLIDAYS_SQL}) AS INT) AS is_holiday,
         CAST(isodow(d) NOT IN (6, 7) AND d NOT IN ({HOLIDAYS_SQL}) AS INT) AS is_business_day,
         CAST(d = last_day(d) AS INT) AS is_month_end, CAST(date_diff('day', d, last_day(d)) AS INT) AS days_to_month_end,
         CAST(date_diff('day', d, last_day(d)) <= 4 AS INT) AS is_month_end_rush, strftime(d, '%Y-%m') AS fiscal_period
  FROM (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS d))
SELECT l.loan_id, l.application_date, c.* EXCLUDE (day)
FROM mortgage_loans l LEFT JOIN cal c ON c.day = CAST(l.application_date AS DATE)
"""

RISK_BASED_PRICING_SQL = """
WITH q AS (SELECT week_start, market_rate_30yr FROM rate_quotes),
priced AS (
  SELECT l.loan_id, l.note_rate,
         coalesce((SELECT market_rate_30yr FROM q WHERE q.week_start <= CAST(l.application_date AS DATE)
                   ORDER BY week_start DESC LIMIT 1),
                  (SELECT market_rate_30yr FROM q ORDER BY week_start LIMIT 1)) AS market_rate,
         (CASE WHEN fico < 660 THEN 0.62 WHEN fico < 700 THEN 0.34 WHEN fico < 740 THEN 0.14 ELSE 0 END
          + CASE WHEN ltv > 90 THEN 0.22 ELSE 0 END
          + CASE occupancy WHEN 'Investment' THEN 0.71 WHEN 'Second Home' THEN 0.34 ELSE 0 END
          + CASE loan_type WHEN 'VA' THEN -0.28 WHEN 'FHA' THEN -0.18 WHEN 'USDA' THEN -0.22
                           WHEN 'Jumbo' THEN 0.12 ELSE 0 END
          + CASE WHEN loan_purpose = 'Cash-Out Refi' THEN 0.28 ELSE 0 END)::DOUBLE AS addons
  FROM mortgage_loans l),
m AS (SELECT *, round_even(least(greatest(market_rate + addons, 3.5::DOUBLE), 10.5::DOUBLE) * 1000.0::DOUBLE, 0)
               / 1000.0::DOUBLE AS model_rate FROM priced)
SELECT loan_id, market_rate, model_rate,
       round_even((note_rate - model_rate) * 1000.0::DOUBLE, 0) / 1000.0::DOUBLE + 0.0::DOUBLE AS rate_gap
FROM m
"""

ELIGIBILITY_LIMITS_SQL = """
WITH b AS (
  SELECT loan_id, ltv, fico, loan_amount, loan_type, loan_purpose, upper(trim(occupancy)) AS occ,
    CASE loan_type
      WHEN 'Conventional' THEN CASE loan_purpose WHEN 'Purchase' THEN 97 WHEN 'Rate-Term Refi' THEN 95
                                                 WHEN 'Cash-Out Refi' THEN 80 END
      WHEN 'FHA' THEN CASE loan_purpose WHEN 'Purchase' THEN 96.5 WHEN 'Rate-Term Refi' THEN 97.75
                                        WHEN 'Cash-Out Refi' THEN 80 END
      WHEN 'VA' THEN CASE loan_purpose WHEN 'Purchase' THEN 100 WHEN 'Rate-Term Refi' THEN 100
                                       WHEN 'Cash-Out Refi' THEN 90 END
      WHEN 'USDA' THEN CASE loan_purpose WHEN 'Purchase' THEN 100 WHEN 'Rate-Term Refi' THEN 100 END
      WHEN 'Jumbo' THEN CASE loan_purpose WHEN 'Purchase' THEN 89.9 WHEN 'Rate-Term Refi' THEN 80
                                          WHEN 'Cash-Out Refi' THEN 75 END
      ELSE 97 END::DOUBLE AS program_cap,
    CASE loan_type WHEN 'Conventional' THEN 620 WHEN 'FHA' THEN 580 WHEN 'VA' THEN 580 WHEN 'USDA' THEN 640
                   WHEN 'Jumbo' THEN 700 ELSE 620 END AS min_fico
  FROM mortgage_loans),
c AS (SELECT *, CASE WHEN program_cap IS NOT NULL THEN
                  least(program_cap, CASE occ WHEN 'INVESTMENT' THEN 85 WHEN 'SECOND HOME' THEN 90
                                              ELSE 100 END::DOUBLE) END AS max_ltv FROM b)
SELECT loan_id, max_ltv, CAST(min_fico AS INT) AS min_fico, max_ltv - ltv AS ltv_headroom,
  list_filter([
    CASE WHEN coalesce(ltv > max_ltv, false) THEN 'ltv' END,
    CASE WHEN coalesce(CASE loan_type WHEN 'Conventional' THEN loan_amount > 806500 WHEN 'FHA' THEN loan_amount > 524225
                                      WHEN 'VA' THEN loan_amount > 1500000 WHEN 'USDA' THEN loan_amount > 377600
                                      WHEN 'Jumbo' THEN loan_amount <= 806500 END, false) THEN 'amount' END,
    CASE WHEN coalesce(fico < min_fico, false) THEN 'fico' END,
    CASE WHEN coalesce(loan_type IN ('FHA', 'VA', 'USDA') AND occ <> 'PRIMARY RESIDENCE', false) THEN 'occupancy' END,
    CASE WHEN loan_type = 'USDA' AND loan_purpose = 'Cash-Out Refi' THEN 'purpose' END], lambda x: x IS NOT NULL)
    AS rules_broken
FROM c
"""

VENDOR_COVERAGE_SQL = """
WITH tokens AS (SELECT vendor_id, is_national, trim(unnest(string_split(coverage_states, ','))) AS token
                FROM appraisal_vendors),
loans AS (SELECT l.loan_id, l.amc_vendor_id, c.state FROM mortgage_loans l LEFT JOIN counties c ON l.geo_id = c.geo_id),
cov AS (SELECT DISTINCT s.state, t.vendor_id, t.is_national
        FROM (SELECT DISTINCT state FROM counties) s JOIN tokens t ON t.token = s.state OR t.token = 'ALL'),
per_state AS (SELECT state, list_sort(list(DISTINCT vendor_id)) AS eligible_vendors,
                     coalesce(min(vendor_id) FILTER (WHERE is_national = 0),
                              min(vendor_id) FILTER (WHERE is_national <> 0)) AS preferred_vendor
              FROM cov GROUP BY state)
SELECT l.loan_id, coalesce(p.eligible_vendors, []::VARCHAR[]) AS eligible_vendors, p.preferred_vendor,
       CASE WHEN l.amc_vendor_id IS NULL THEN NULL
            ELSE list_contains(coalesce(p.eligible_vendors, []::VARCHAR[]), l.amc_vendor_id) END AS assigned_eligible
FROM loans l LEFT JOIN per_state p ON l.state = p.state
"""

REAPPLICATION_CTE = """
r AS (SELECT loan_id, status, fallout_reason, CAST(application_date AS DATE) AS app_day, geo_id, branch_id,
             loan_type, loan_purpose, loan_amount, fico, CASE WHEN dti < 1 THEN dti * 100 ELSE dti END AS dti
      FROM mortgage_loans),
pairs AS (
  SELECT b.loan_id, a.loan_id AS original_loan_id, CAST(date_diff('day', a.app_day, b.app_day) AS INT) AS days_between
  FROM r a JOIN r b
    ON a.geo_id = b.geo_id AND a.branch_id = b.branch_id AND a.loan_type = b.loan_type
   AND a.loan_purpose = b.loan_purpose AND a.loan_amount = b.loan_amount
   AND date_diff('day', a.app_day, b.app_day) BETWEEN 20 AND 75
  WHERE a.status = 'Fallout' AND starts_with(a.fallout_reason, 'Denied')
    AND (a.fico IS NULL OR b.fico IS NULL OR b.fico - a.fico BETWEEN 2 AND 25)
    AND (a.dti IS NULL OR b.dti IS NULL OR a.dti - b.dti BETWEEN 0.5 AND 4.5)),
matches AS (SELECT loan_id, original_loan_id, days_between FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY days_between, original_loan_id) AS rn FROM pairs)
  WHERE rn = 1)
"""

REAPPLICATION_MATCH_SQL = f"WITH {REAPPLICATION_CTE} SELECT * FROM matches"

COHORT_COMPARE_SQL = f"""
WITH {REAPPLICATION_CTE},
t AS (SELECT l.*, CASE WHEN l.loan_id IN (SELECT loan_id FROM matches) THEN 'member' ELSE 'other' END AS cohort,
             {_days("application_date", "funded_date")} AS days_total_cycle
      FROM mortgage_loans l)
SELECT cohort, count(*) AS loans, avg(CASE WHEN status = 'Funded' THEN 1.0 ELSE 0.0 END)::DOUBLE AS funded_share,
       avg(days_total_cycle) AS avg_total_cycle, avg(loan_amount) AS avg_amount
FROM t GROUP BY cohort
"""

CSV_EXPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in (
        "mortgage_loans", "loan_conditions", "servicing_events", "msr_trades", "rate_quotes", "counties",
        "branches", "staff", "appraisal_vendors", "branch_staffing"))

# Milestones as a fallout really reached them.
TRUNCATED = {
    "appraisal_ordered": 1, "appraisal_received": 1, "underwriting_start": 2, "underwriting_end": 2,
    "conditional_approval_date": 3, "final_conditions_cleared": 3, "ctc_date": 4, "closing_scheduled": 4, "funded_date": 4,
}
FALLOUT_STAGES = ("Processing", "Appraisal", "Underwriting", "Condition Clearing")
REACHED_CTE = "reached AS (SELECT * REPLACE (" + ", ".join(
    f"CASE WHEN status = 'Fallout' AND fallout_stage IN ({', '.join(repr(one) for one in FALLOUT_STAGES[:last])}) "
    f"THEN NULL ELSE {column} END AS {column}" for column, last in TRUNCATED.items()) + ") FROM mortgage_loans)"

WAITS = (("Document Collection", "application_date", "docs_received"), ("Processing", "processing_start", "processing_end"),
         ("Appraisal", "appraisal_ordered", "appraisal_received"), ("Underwriting", "underwriting_start", "underwriting_end"),
         ("Condition Clearing", "conditional_approval_date", "final_conditions_cleared"),
         ("Clear to Close", "ctc_date", "funded_date"), ("Total", "application_date", "funded_date"))

STAGE_WAIT_CURVES_SQL = f"""
WITH {REACHED_CTE},
waits AS ({" UNION ALL ".join(f"SELECT '{stage}' AS stage, {PERIOD} AS shock_period, status, {a} AS a, {b} AS b FROM reached"
                              for stage, a, b in WAITS)}),
files AS (
  SELECT stage, shock_period, b IS NOT NULL AND b <= TIMESTAMP '2025-12-31' AS done,
         floor((epoch_us(least(coalesce(b, TIMESTAMP '2025-12-31'), TIMESTAMP '2025-12-31')) - epoch_us(a)) / 86400000000)::INT AS days
  FROM waits WHERE a <= TIMESTAMP '2025-12-31' AND (b >= a OR (b IS NULL AND status = 'In Process'))
),
ends AS (SELECT stage, shock_period, days, count(*) AS finished FROM files WHERE done GROUP BY ALL),
risks AS (SELECT e.*, count(*) AS at_risk FROM ends e JOIN files f ON f.stage = e.stage AND f.shock_period = e.shock_period
          AND f.days >= e.days GROUP BY ALL)
SELECT r.stage, r.shock_period, r.days, r.at_risk, r.finished, product(1 - q.finished / q.at_risk) AS still_open_share
FROM risks r JOIN risks q ON q.stage = r.stage AND q.shock_period = r.shock_period AND q.days <= r.days GROUP BY ALL
"""

PATH_MILESTONES = ("application_date", "docs_received", "processing_start", "processing_end", "appraisal_ordered",
                   "appraisal_received", "underwriting_start", "underwriting_end", "conditional_approval_date",
                   "final_conditions_cleared", "ctc_date", "funded_date")

MILESTONE_PATHS_SQL = f"""
WITH {REACHED_CTE},
steps AS ({" UNION ALL ".join(f"SELECT loan_id, status, {name} AS reached_at, {i} AS place, '{name}' AS name FROM reached WHERE {name} IS NOT NULL"
                              for i, name in enumerate(PATH_MILESTONES))}),
paths AS (SELECT loan_id, status, string_agg(name, ' > ' ORDER BY reached_at, place) AS path,
                 (epoch_us(max(reached_at)) - epoch_us(min(reached_at))) / 86400000000 AS days FROM steps GROUP BY loan_id, status)
SELECT path, count(*) AS loans, count(*) / (SELECT count(*) FROM paths) AS loan_share,
       avg((status = 'Funded')::INT) AS funded_share, avg((status = 'Fallout')::INT) AS fallout_share, avg(days) AS avg_days
FROM paths GROUP BY path
"""

CAUSE_SEGMENTS = ("market_tier", "property_state", "channel", "region", "branch_id", "loan_purpose")

CYCLE_CHANGE_CAUSES_SQL = f"""
WITH {LOAN_ROWS_CTE},
rows AS (SELECT * FROM fact WHERE status = 'Funded' AND days_total_cycle > 0 AND days_uw_queue_wait >= 0
         AND shock_period <> 'During Shock'),
means AS (SELECT count(*) FILTER (shock_period = 'Pre-Shock') AS n_pre, count(*) FILTER (shock_period = 'Post-Shock') AS n_post,
                 avg(days_total_cycle) FILTER (shock_period = 'Pre-Shock') AS pre,
                 avg(days_total_cycle) FILTER (shock_period = 'Post-Shock') AS post FROM rows),
each AS ({" UNION ALL ".join(f"SELECT '{name}' AS segment, {name} AS segment_value, shock_period, days_total_cycle AS v FROM rows"
                             for name in CAUSE_SEGMENTS)}),
parts AS (
  SELECT segment, segment_value, count(*) FILTER (shock_period = 'Pre-Shock') / any_value(n_pre) AS share_pre,
         count(*) FILTER (shock_period = 'Post-Shock') / any_value(n_post) AS share_post,
         avg(v) FILTER (shock_period = 'Pre-Shock') AS avg_pre, avg(v) FILTER (shock_period = 'Post-Shock') AS avg_post,
         any_value((pre + post) / 2) AS middle
  FROM each CROSS JOIN means WHERE n_pre > 0 AND n_post > 0 GROUP BY segment, segment_value
)
SELECT segment, segment_value, share_pre, share_post, avg_pre, avg_post,
       (share_post - share_pre) * ((coalesce(avg_pre, avg_post) + coalesce(avg_post, avg_pre)) / 2 - middle) AS mix_days,
       (share_pre + share_post) / 2 * (coalesce(avg_post, avg_pre) - coalesce(avg_pre, avg_post)) AS speed_days
FROM parts
"""

BOTTLENECK_WHAT_IF_SQL = f"""
WITH {LOAN_ROWS_CTE},
used AS (SELECT * FROM fact WHERE status = 'Funded' AND days_total_cycle > 0 AND days_uw_queue_wait >= 0),
spent AS (
  {" UNION ALL ".join(f"SELECT '{n}' AS scenario, {n} AS days, * FROM used" for n, _, _ in DURATION_PAIRS[:-1])}
),
limits AS (SELECT scenario, quantile_cont(days, 0.5) AS limit_days FROM spent WHERE shock_period = 'Pre-Shock' GROUP BY scenario),
cut AS (
  SELECT s.*, limit_days, coalesce(greatest(days - limit_days, 0), 0) AS excess
  FROM spent s LEFT JOIN limits USING (scenario) WHERE shock_period = 'Post-Shock'
),
moved AS (
  SELECT *, CASE
    WHEN excess = 0 THEN 0
    WHEN scenario = 'days_processing' THEN {_raw_days("greatest(processing_end - to_microseconds(CAST(round(excess * 86400000000) AS BIGINT)), appraisal_received)", "uw_ready_date")}
    WHEN scenario = 'days_appraisal_wait' THEN {_raw_days("greatest(appraisal_received - to_microseconds(CAST(round(excess * 86400000000) AS BIGINT)), processing_end)", "uw_ready_date")}
    ELSE excess END AS saved
  FROM cut
)
SELECT scenario, market_tier, count(*) AS loans, any_value(limit_days) AS limit_days,
       avg(days_total_cycle) AS avg_cycle_days, avg(saved) AS avg_days_saved
FROM moved GROUP BY scenario, market_tier
"""

ORACLE_SQL: dict[str, str] = {
    "bottleneck_what_if": BOTTLENECK_WHAT_IF_SQL,
    "stage_wait_curves": STAGE_WAIT_CURVES_SQL,
    "milestone_paths": MILESTONE_PATHS_SQL,
    "cycle_change_causes": CYCLE_CHANGE_CAUSES_SQL,
    "stage_durations": STAGE_DURATIONS_SQL,
    "period_and_tier": PERIOD_AND_TIER_SQL,
    "dashboard_fields": DASHBOARD_FIELDS_SQL,
    "bottleneck_shift": BOTTLENECK_SHIFT_SQL,
    "kpi_median_cycle": KPI_MEDIAN_CYCLE_SQL,
    "kpi_median_appraisal_wait": KPI_MEDIAN_APPRAISAL_WAIT_SQL,
    "kpi_fallout_dollars": KPI_FALLOUT_DOLLARS_SQL,
    "kpi_rural_delay_share": KPI_RURAL_DELAY_SHARE_SQL,
    "stage_decomposition": STAGE_DECOMPOSITION_SQL,
    "wait_vs_touch": WAIT_VS_TOUCH_SQL,
    "appraisal_delay_map": APPRAISAL_DELAY_MAP_SQL,
    "delay_concentration": DELAY_CONCENTRATION_SQL,
    "fallout_by_period": FALLOUT_BY_PERIOD_SQL,
    "fallout_trend": FALLOUT_TREND_SQL,
    "product_pricing_gap": PRODUCT_PRICING_GAP_SQL,
    "panel_capacity": PANEL_CAPACITY_SQL,
    "quarterly_volume_share": QUARTERLY_VOLUME_SHARE_SQL,
    "msr_net_activity": MSR_NET_ACTIVITY_SQL,
    "star_enrich": STAR_ENRICH_SQL,
    "rate_asof": RATE_ASOF_SQL,
    "focus_filter": FOCUS_FILTER_SQL,
    "fallout_truncate": FALLOUT_TRUNCATE_SQL,
    "cutoff_censor": CUTOFF_CENSOR_SQL,
    "post_closing_status": POST_CLOSING_STATUS_SQL,
    "lock_extensions": LOCK_EXTENSIONS_SQL,
    "fallout_risk": FALLOUT_RISK_SQL,
    "missingness_profile": MISSINGNESS_PROFILE_SQL,
    "unit_drift_profile": UNIT_DRIFT_PROFILE_SQL,
    "unit_repair": UNIT_REPAIR_SQL,
    "sequence_anomalies": SEQUENCE_ANOMALIES_SQL,
    "eligibility_audit": ELIGIBILITY_AUDIT_SQL,
    "condition_fact_build": CONDITION_FACT_BUILD_SQL,
    "vw_condition_rework": VW_CONDITION_REWORK_SQL,
    "rework_by_party": REWORK_BY_PARTY_SQL,
    "rework_trend": REWORK_TREND_SQL,
    "orphan_rows": ORPHAN_ROWS_SQL,
    "vw_stage_cycle_time": VW_STAGE_CYCLE_TIME_SQL,
    "vw_appraisal_delay_by_county": VW_APPRAISAL_DELAY_BY_COUNTY_SQL,
    "vw_funnel_by_month": VW_FUNNEL_BY_MONTH_SQL,
    "vw_post_closing_aging": VW_POST_CLOSING_AGING_SQL,
    "trailing_doc_aging": TRAILING_DOC_AGING_SQL,
    "branch_exception_rate": BRANCH_EXCEPTION_RATE_SQL,
    "funding_mix": FUNDING_MIX_SQL,
    "suspense_ranking": SUSPENSE_RANKING_SQL,
    "delivery_timeliness": DELIVERY_TIMELINESS_SQL,
    "title_turnaround": TITLE_TURNAROUND_SQL,
    "stage_medians": STAGE_MEDIANS_SQL,
    "product_profile": PRODUCT_PROFILE_SQL,
    "rate_trend": RATE_TREND_SQL,
    "monthly_resample": MONTHLY_RESAMPLE_SQL,
    "refi_incentive": REFI_INCENTIVE_SQL,
    "daily_arrivals": DAILY_ARRIVALS_SQL,
    "vendor_spikes": VENDOR_SPIKES_SQL,
    "servicing_tape_ingest": SERVICING_TAPE_INGEST_SQL,
    "servicing_late_arrivals_stream": SERVICING_LATE_ARRIVALS_STREAM_SQL,
    "servicing_months": SERVICING_MONTHS_SQL,
    "amortization": AMORTIZATION_SQL,
    "prepay_burnout": PREPAY_BURNOUT_SQL,
    "prepay_speeds": PREPAY_SPEEDS_SQL,
    "credit_risk_scores": CREDIT_RISK_SCORES_SQL,
    "delinquency_streaks": DELINQUENCY_STREAKS_SQL,
    "escrow_advances": ESCROW_ADVANCES_SQL,
    "servicing_economics": SERVICING_ECONOMICS_SQL,
    "latest_snapshot": LATEST_SNAPSHOT_SQL,
    "delinquency_mix": DELINQUENCY_MIX_SQL,
    "servicing_portfolio_share": SERVICING_PORTFOLIO_SHARE_SQL,
    "prepay_s_curve": PREPAY_S_CURVE_SQL,
    "roll_rate_matrix": ROLL_RATE_MATRIX_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "rate_vs_market": RATE_VS_MARKET_SQL,
    "daily_queue_build": DAILY_QUEUE_BUILD_SQL,
    "queue_summary": QUEUE_SUMMARY_SQL,
    "business_day_roll": BUSINESS_DAY_ROLL_SQL,
    "calendar_effects": CALENDAR_EFFECTS_SQL,
    "backlog_ewma": BACKLOG_EWMA_SQL,
    "risk_based_pricing": RISK_BASED_PRICING_SQL,
    "eligibility_limits": ELIGIBILITY_LIMITS_SQL,
    "vendor_coverage": VENDOR_COVERAGE_SQL,
    "reapplication_match": REAPPLICATION_MATCH_SQL,
    "cohort_compare": COHORT_COMPARE_SQL,
    "csv_export": CSV_EXPORT_SQL,
    "msr_valuation": MSR_VALUATION_SQL,
    "msr_roll_forward": MSR_ROLL_FORWARD_SQL,
    "msr_panel_build": MSR_PANEL_BUILD_SQL,
    "vw_msr_portfolio_monthly": VW_MSR_PORTFOLIO_MONTHLY_SQL,
    "vw_msr_vintage_performance": VW_MSR_VINTAGE_PERFORMANCE_SQL,
    "rate_shock_build": RATE_SHOCK_BUILD_SQL,
    "shock_sensitivity": SHOCK_SENSITIVITY_SQL,
    "prepay_history": PREPAY_HISTORY_SQL,
    "portfolio_roll_forward": PORTFOLIO_ROLL_FORWARD_SQL,
    "expected_migration": EXPECTED_MIGRATION_SQL,
    "capacity_utilization": CAPACITY_UTILIZATION_SQL,
    "stage_congestion": STAGE_CONGESTION_SQL,
    "stage_benchmarks": STAGE_BENCHMARKS_SQL,
    "rework_benchmarks": REWORK_BENCHMARKS_SQL,
    "demand_vs_expected": DEMAND_VS_EXPECTED_SQL,
    "category_normalize": CATEGORY_NORMALIZE_SQL,
    "calendar_enrich": CALENDAR_ENRICH_SQL,
}

# Columns that identify a row of each query's result (empty: a single row).
RESULT_KEYS: dict[str, tuple[str, ...]] = {
    "stage_wait_curves": ("stage", "shock_period", "days"), "milestone_paths": ("path",),
    "cycle_change_causes": ("segment", "segment_value"), "bottleneck_what_if": ("scenario", "market_tier"),
    "stage_durations": ("loan_id",), "period_and_tier": ("loan_id",), "dashboard_fields": ("loan_id",),
    "bottleneck_shift": ("metric",), "kpi_median_cycle": (), "kpi_median_appraisal_wait": (),
    "kpi_fallout_dollars": (), "kpi_rural_delay_share": (), "stage_decomposition": ("stage", "shock_period"),
    "wait_vs_touch": ("stage", "shock_period"), "appraisal_delay_map": ("property_state", "property_county"),
    "delay_concentration": ("market_tier",), "fallout_by_period": ("shock_period",),
    "fallout_trend": ("application_month", "shock_period"), "product_pricing_gap": (), "panel_capacity": ("geo_id",),
    "quarterly_volume_share": ("quarter_start",), "msr_net_activity": ("month",), "star_enrich": ("loan_id",),
    "rate_asof": ("loan_id",), "focus_filter": ("loan_id",), "fallout_truncate": ("loan_id",),
    "cutoff_censor": ("loan_id",), "post_closing_status": ("loan_id",), "lock_extensions": ("loan_id",),
    "fallout_risk": ("loan_id",), "missingness_profile": ("channel", "column_name"),
    "unit_drift_profile": ("branch_id",), "unit_repair": ("loan_id",), "sequence_anomalies": ("duration",),
    "eligibility_audit": ("rule_id",), "condition_fact_build": ("condition_id",),
    "vw_condition_rework": ("condition_category", "condition_type", "responsible_party", "shock_period", "channel",
                            "employment_type"),
    "rework_by_party": ("condition_category", "responsible_party"), "rework_trend": ("application_month",),
    "orphan_rows": ("source_table", "loan_id"),
    "vw_stage_cycle_time": ("shock_period", "market_tier", "property_state", "channel", "region", "branch_name",
                            "loan_purpose"),
    "vw_appraisal_delay_by_county": ("property_state", "property_county", "market_tier", "appraiser_panel_depth",
                                     "shock_period"),
    "vw_funnel_by_month": ("app_month", "channel", "region", "market_tier"),
    "vw_post_closing_aging": ("trailing_docs_status", "funding_type", "channel", "region", "branch_name",
                              "market_tier"),
    "trailing_doc_aging": ("trailing_docs_status", "age_bucket"), "branch_exception_rate": ("branch_id",),
    "funding_mix": ("funding_type",), "suspense_ranking": ("rank",), "delivery_timeliness": ("channel",),
    "title_turnaround": ("funding_month",), "stage_medians": ("stage", "branch_id"), "product_profile": ("loan_type",),
    "rate_trend": ("week_start",), "monthly_resample": ("month",), "refi_incentive": ("day",),
    "daily_arrivals": ("day",), "vendor_spikes": ("vendor_id", "order_month"),
    "servicing_tape_ingest": ("loan_id", "as_of_month"), "servicing_late_arrivals_stream": ("as_of_month",),
    "servicing_months": ("loan_id", "as_of_month"), "amortization": ("loan_id", "as_of_month"),
    "prepay_burnout": ("loan_id", "as_of_month"), "prepay_speeds": ("loan_id", "as_of_month"),
    "credit_risk_scores": ("loan_id", "as_of_month"), "delinquency_streaks": ("loan_id", "as_of_month"),
    "escrow_advances": ("loan_id", "as_of_month"), "servicing_economics": ("loan_id", "as_of_month"),
    "latest_snapshot": ("loan_id",), "delinquency_mix": ("delinquency_status",),
    "servicing_portfolio_share": ("quarter_start",), "prepay_s_curve": ("incentive_bin",),
    "roll_rate_matrix": ("from_status", "to_status"), "cohort_retention": ("vintage_month", "age_months"),
    "rate_vs_market": ("month",), "daily_queue_build": ("snapshot_date", "branch_id", "stage"),
    "queue_summary": ("stage",), "business_day_roll": ("loan_id",), "calendar_effects": ("day_type",),
    "backlog_ewma": ("day",), "risk_based_pricing": ("loan_id",), "eligibility_limits": ("loan_id",),
    "vendor_coverage": ("loan_id",), "reapplication_match": ("loan_id",), "cohort_compare": ("cohort",),
    "csv_export": ("table_name",),
    "msr_valuation": ("loan_id", "as_of_month"), "msr_roll_forward": ("loan_id", "as_of_month"),
    "msr_panel_build": ("loan_id", "as_of_month"), "vw_msr_portfolio_monthly": ("as_of_month",),
    "vw_msr_vintage_performance": ("vintage_month", "seasoning_months"),
    "rate_shock_build": ("loan_id", "rate_shock_bp"), "shock_sensitivity": ("rate_shock_bp",),
    "prepay_history": ("as_of_month",), "portfolio_roll_forward": ("as_of_month",),
    "expected_migration": ("as_of_month", "from_status", "to_status"),
    "capacity_utilization": ("day",), "stage_congestion": ("loan_id",),
    "stage_benchmarks": ("loan_id",), "rework_benchmarks": ("loan_id",), "demand_vs_expected": ("day",),
    "category_normalize": ("column_name",), "calendar_enrich": ("loan_id",),
}
