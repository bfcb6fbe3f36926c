"""Default typed tables and columns for the built-in jobs."""

FACT_TABLE = "moves"
FACT_TABLE_SCHEMA = """
    move_id bigint, shipper_id bigint, branch_id bigint, booking_ref string, svc_dt date,
    move_status string, billing_stage string, svc_tier string, cust_segment string,
    origin_state string, origin_city string, origin_zip string, dest_state string,
    crew_size int, weight_lbs int, labor_hrs double, distance_miles double,
    hourly_rate decimal(8, 2), revenue_amt decimal(12, 2), claim_cost decimal(12, 2),
    is_insured boolean, crew_notes string, currency_cd string, legacy_cd string,
    updated_at timestamp_ntz, loaded_at timestamp_ntz"""

MEASURES = (
    "crew_size",
    "weight_lbs",
    "labor_hrs",
    "distance_miles",
    "hourly_rate",
    "revenue_amt",
    "claim_cost",
)
CATEGORICAL_COLUMNS = (
    "move_status",
    "billing_stage",
    "svc_tier",
    "cust_segment",
    "origin_state",
    "origin_city",
    "dest_state",
)
LOCATION_COLUMNS = ("origin_state", "dest_state", "origin_city")
HIGH_CARDINALITY_COLUMNS = (
    "move_id",
    "shipper_id",
    "booking_ref",
    "origin_zip",
    "crew_notes",
)

MOVING_TABLES = ("moves", "shippers", "branches")
SALES_TABLES = ("customer", "supplier", "part", "orders", "lineitem", "events")
FILE_TABLES = (*MOVING_TABLES, "customer", "orders", "lineitem", "events")

# Expected foreign keys as (child column, parent column) pairs.
FOREIGN_KEY_LINKS = (
    ("moves.shipper_id", "shippers.shipper_id"),
    ("shippers.referrer_id", "shippers.shipper_id"),
    ("moves.branch_id", "branches.branch_id"),
    ("shippers.home_branch_id", "branches.branch_id"),
    ("branches.parent_branch_id", "branches.branch_id"),
    ("lineitem.l_orderkey", "orders.o_orderkey"),
    ("orders.o_custkey", "customer.c_custkey"),
)
