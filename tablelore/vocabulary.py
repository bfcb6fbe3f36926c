"""The business vocabulary: abbreviations, column name keywords and semantic types."""

# Default database for unqualified table names.
DEFAULT_DATABASE = "haul_core"

# Abbreviations used in technical column names, mapped to their expansions.
ABBREVIATIONS = {
    "id": "ID",
    "num": "Number",
    "qty": "Quantity",
    "amt": "Amount",
    "dt": "Date",
    "tm": "Time",
    "addr": "Address",
    "st": "State",
    "zip": "ZIP Code",
    "cd": "Code",
    "desc": "Description",
    "cat": "Category",
    "typ": "Type",
    "stat": "Status",
    "emp": "Employee",
    "cust": "Customer",
    "svc": "Service",
    "rev": "Revenue",
    "hrs": "Hours",
    "mins": "Minutes",
    "loc": "Location",
    "br": "Branch",
    "reg": "Region",
}

# Column name keywords for each business domain. The first matching domain takes precedence.
CONTEXT_KEYWORDS = {
    "crew_operations": ("crew", "team", "worker"),
    "financial_metrics": ("rate", "cost", "price", "revenue"),
    "geographic_operations": ("location", "branch", "city", "state"),
    "workflow_tracking": ("status", "stage", "step"),
}

# Standard semantic types for column descriptions, and the fallback for unclassified columns.
SEMANTIC_TYPES = (
    "operational_metric",
    "financial_amount",
    "geographic_identifier",
    "workflow_status",
    "service_classification",
    "customer_attribute",
)
GENERAL_TYPE = "general"

# Column name keywords for each semantic type. The first matching type takes precedence.
SEMANTIC_KEYWORDS = {
    "operational_metric": CONTEXT_KEYWORDS["crew_operations"],
    "financial_amount": CONTEXT_KEYWORDS["financial_metrics"],
    "geographic_identifier": CONTEXT_KEYWORDS["geographic_operations"],
    "workflow_status": CONTEXT_KEYWORDS["workflow_tracking"],
    "customer_attribute": ("cust",),
}

# Query engine type names, mapped to their catalog equivalents.
TYPE_ALIASES = {"varchar": "string", "integer": "int"}
