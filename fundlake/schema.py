"""Fixed schemas and labels shared by the jobs."""

from pyspark.sql import types as T

MONEY = T.DecimalType(25, 10)
WIDE_MONEY = T.DecimalType(38, 10)

# Statement columns 1-8, in the order a statement file lists them.
STATEMENT_COLUMNS = [
    "financial_type",
    "symbol",
    "security_name",
    "sedol_isin",
    "price",
    "quantity",
    "realised_p_l",
    "market_value",
]
NUMERIC_COLUMNS = ["price", "quantity", "realised_p_l", "market_value"]
# Columns the load adds from the file name.
LINEAGE_COLUMNS = ["fund_nm", "file_nm", "file_dt"]
HOLDINGS_COLUMNS = STATEMENT_COLUMNS + LINEAGE_COLUMNS

HOLDINGS_SCHEMA = T.StructType(
    [
        T.StructField(name, MONEY if name in NUMERIC_COLUMNS else T.StringType(), True)
        for name in STATEMENT_COLUMNS
    ]
    + [
        T.StructField("fund_nm", T.StringType(), True),
        T.StructField("file_nm", T.StringType(), True),
        T.StructField("file_dt", T.DateType(), True),
    ]
)

HOLDINGS_DDL = ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in HOLDINGS_SCHEMA.fields
)

# Asset-class labels the reports select on; they must match exactly.
EQUITIES = "Equities"
GOVERNMENT_BOND = "Government Bond"
# Every asset class a statement may carry under its standard spelling.
STANDARD_ASSET_CLASSES = ["Equities", "Government Bond", "CASH", "Corporate Bond", "Futures"]

# Field texts a statement uses for a missing value.
NULL_TOKENS = ["", "NA", "N/A", "#N/A", "NULL", "null", "NaN", "n/a", "None"]

# Names under which the two reports are published.
RECON_VIEW = "v_equities_bond_price_recon"
BEST_FUND_VIEW = "v_best_perf_equities_report"

# Column order of the two reports.
RECON_REPORT_COLUMNS = [
    "financial_type",
    "fund_nm",
    "file_dt",
    "instrument_price",
    "reference_price",
    "price_diff",
]
BEST_FUND_REPORT_COLUMNS = [
    "financial_type",
    "file_dt",
    "fund_nm",
    "best_fund_of_month",
    "cumulative_p_l",
]
