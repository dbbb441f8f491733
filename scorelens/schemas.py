"""Declared schemas of the inputs and of the typed comparison table.

Reading with a declared schema avoids a scan for inference and pins key types, so the loan key on both
sides of the join has the same type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the loan snapshot table, in delivery (glossary) order, then the two delivery columns.
LOAN_FIELDS: list[tuple[str, T.DataType]] = [
    ("loan_identifier", T.LongType()),
    ("reporting_period", T.DateType()),
    ("seller_name", T.StringType()),
    ("servicer_name", T.StringType()),
    ("original_interest_rate", T.DecimalType(6, 3)),
    ("current_interest_rate", T.DecimalType(6, 3)),
    ("original_upb", T.DecimalType(12, 2)),
    ("current_upb", T.DecimalType(12, 2)),
    ("original_loan_term", T.IntegerType()),
    ("origination_date", T.DateType()),
    ("first_payment_date", T.DateType()),
    ("loan_age", T.IntegerType()),
    ("original_ltv", T.DecimalType(5, 2)),
    ("original_cltv", T.DecimalType(5, 2)),
    ("number_of_borrowers", T.IntegerType()),
    ("original_dti", T.DecimalType(5, 2)),
    ("borrower_credit_score", T.IntegerType()),
    ("coborrower_credit_score", T.IntegerType()),
    ("first_time_homebuyer_flag", T.StringType()),
    ("loan_purpose", T.StringType()),
    ("property_type", T.StringType()),
    ("number_of_units", T.IntegerType()),
    ("occupancy_status", T.StringType()),
    ("property_state", T.StringType()),
    ("zip3", T.StringType()),
    ("mortgage_insurance_pct", T.DecimalType(5, 2)),
    ("channel", T.StringType()),
    ("delinquency_status", T.StringType()),
    ("modification_flag", T.StringType()),
]
DELIVERY_FIELDS: list[tuple[str, T.DataType]] = [
    ("source_file", T.StringType()),
    ("delivered_at", T.TimestampType()),
]

LOAN_SNAPSHOTS = T.StructType([T.StructField(n, t) for n, t in LOAN_FIELDS + DELIVERY_FIELDS])
LOAN_COLUMNS = [n for n, _ in LOAN_FIELDS + DELIVERY_FIELDS]

VANTAGE_SCORES = T.StructType(
    [
        T.StructField("loan_identifier", T.LongType()),
        T.StructField("acquisition_quarter", T.StringType()),
        T.StructField("vs4_current_method", T.IntegerType()),
        T.StructField("vs4_trimerge", T.IntegerType()),
        T.StructField("vs4_bimerge_lowest", T.IntegerType()),
        T.StructField("vs4_bimerge_median", T.IntegerType()),
        T.StructField("vs4_bimerge_highest", T.IntegerType()),
    ]
)
SCORE_COLUMNS = [f.name for f in VANTAGE_SCORES.fields]
VS4_VARIANTS = [
    "vs4_current_method",
    "vs4_trimerge",
    "vs4_bimerge_lowest",
    "vs4_bimerge_median",
    "vs4_bimerge_highest",
]

FIELD_GLOSSARY = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("field_name", T.StringType()),
        T.StructField("field_description", T.StringType()),
    ]
)

LOAN_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

LOAN_PERFORMANCE = T.StructType(
    [
        T.StructField("loan_identifier", T.LongType()),
        T.StructField("reporting_period", T.DateType()),
        T.StructField("delinquency_status", T.StringType()),
        T.StructField("zero_balance_code", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "loan_snapshots": LOAN_SNAPSHOTS,
    "vantage_scores": VANTAGE_SCORES,
    "field_glossary": FIELD_GLOSSARY,
    "loan_lines": LOAN_LINES,
    "loan_performance": LOAN_PERFORMANCE,
}

# The typed comparison table: identifiers, five VS4 variants, FICO, loan attributes, derived score
# features, risk flags and audit times.
COMPARISON_FIELDS: list[tuple[str, T.DataType]] = [
    ("loan_identifier", T.StringType()),
    ("acquisition_quarter", T.StringType()),
    ("vs4_current_method", T.IntegerType()),
    ("vs4_trimerge", T.IntegerType()),
    ("vs4_bimerge_lowest", T.IntegerType()),
    ("vs4_bimerge_median", T.IntegerType()),
    ("vs4_bimerge_highest", T.IntegerType()),
    ("fico_score", T.IntegerType()),
    ("original_ltv", T.DecimalType(5, 2)),
    ("original_dti", T.DecimalType(5, 2)),
    ("original_upb", T.DecimalType(12, 2)),
    ("original_interest_rate", T.DecimalType(6, 3)),
    ("loan_purpose", T.StringType()),
    ("property_type", T.StringType()),
    ("number_of_units", T.IntegerType()),
    ("occupancy_status", T.StringType()),
    ("first_time_homebuyer_flag", T.StringType()),
    ("score_difference", T.IntegerType()),
    ("score_ratio", T.DecimalType(5, 3)),
    ("score_abs_diff", T.IntegerType()),
    ("high_ltv_flag", T.BooleanType()),
    ("high_dti_flag", T.BooleanType()),
    ("created_at", T.TimestampType()),
    ("updated_at", T.TimestampType()),
]
COMPARISON_COLUMNS = [n for n, _ in COMPARISON_FIELDS]
COMPARISON_TABLE = T.StructType([T.StructField(n, t) for n, t in COMPARISON_FIELDS])
# The candidate columns, before features, flags and audit times are added.
CANDIDATE_COLUMNS = COMPARISON_COLUMNS[:17]

# Comments published with the comparison table, one per column.
COMPARISON_COMMENTS = {
    "loan_identifier": "Loan key as decimal text; unique",
    "acquisition_quarter": "Acquisition quarter as YYYYQn",
    "vs4_current_method": "VantageScore 4.0 by the lender's current method",
    "vs4_trimerge": "VantageScore 4.0 from three bureau files",
    "vs4_bimerge_lowest": "VantageScore 4.0 from two bureau files, lowest",
    "vs4_bimerge_median": "VantageScore 4.0 from two bureau files, median",
    "vs4_bimerge_highest": "VantageScore 4.0 from two bureau files, highest",
    "fico_score": "Borrower FICO score at origination",
    "original_ltv": "Original loan-to-value ratio, percent",
    "original_dti": "Debt-to-income ratio, percent",
    "original_upb": "Original unpaid principal balance",
    "original_interest_rate": "Original interest rate, percent",
    "loan_purpose": "Loan purpose code",
    "property_type": "Property type code",
    "number_of_units": "Number of units",
    "occupancy_status": "Occupancy status code",
    "first_time_homebuyer_flag": "First-time homebuyer flag",
    "score_difference": "vs4_trimerge - fico_score",
    "score_ratio": "vs4_trimerge / fico_score, rounded half up to 3 places",
    "score_abs_diff": "Absolute value of score_difference",
    "high_ltv_flag": "original_ltv > 80",
    "high_dti_flag": "original_dti > 43",
    "created_at": "Time the row was first loaded",
    "updated_at": "Time the row was last loaded",
}
