"""Names and types shared by every job: tables, keys and the 15 model features."""

from __future__ import annotations

KEY = "customer_id"
ORDER = "row_seq"

# The nine behaviour measures of the viewing export, in table order.
BEHAVIOUR_FEATURES = [
    "hours_month",
    "spend_month",
    "titles_viewed",
    "sessions_week",
    "completion_pct",
    "avg_session_min",
    "genres_count",
    "promo_share",
    "tenure_months",
]

# The six profile attributes, in table order.
PROFILE_FEATURES = [
    "age",
    "devices",
    "mobile_share",
    "profiles_created",
    "support_contacts",
    "network_km",
]

# Model input order: behaviour measures first, then profile attributes.
FEATURES = BEHAVIOUR_FEATURES + PROFILE_FEATURES

# Columns of the raw behaviour export, in table order.
BEHAVIOUR_COLUMNS = [KEY, ORDER, "exported_at", "source_file"] + BEHAVIOUR_FEATURES

BEHAVIOUR_DDL = (
    "customer_id bigint, row_seq bigint, exported_at timestamp, source_file string, "
    "hours_month double, spend_month string, titles_viewed bigint, sessions_week bigint, "
    "completion_pct bigint, avg_session_min bigint, genres_count bigint, promo_share double, "
    "tenure_months bigint"
)

PROFILE_DDL = (
    "customer_id bigint, age int, devices int, mobile_share decimal(12,4), "
    "profiles_created int, support_contacts int, network_km decimal(12,4)"
)

STAGING_DDL = (
    "line_no bigint, customer_id string, age string, devices string, mobile_share string, "
    "profiles_created string, support_contacts string, network_km string"
)

REQUEST_DDL = (
    "request_id bigint, received_at timestamp, customer_id bigint, channel string, payload string"
)

MODEL_DDL = (
    "run_id bigint, trained_at timestamp, status string, k int, cluster int, feature string, "
    "position int, mean double, scale double, centre double"
)

# Business measures used by the segment rules and the KPI report.
SPEND = "spend_month"
USAGE = "hours_month"
KPIS = ["spend_month", "titles_viewed", "hours_month"]

FEATURES_DDL = ", ".join([f"{KEY} bigint"] + [f"{f} double" for f in FEATURES])
