"""Declared input schemas.

Every leaf of a dossier is a nullable string: dates, money, counts, flags and
years are free text and are copied as received. The misspelt names
(``branchs``, ``punishs``, ``debut_type``, ``telphone``) are part of the input
format and must not be corrected.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def _array_of(element: T.DataType) -> T.ArrayType:
    return T.ArrayType(element, containsNull=True)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Field lists of the repeating groups, in the order the input declares them.
ABNORMAL_FIELDS = ("add_at", "add_cause", "dec_org", "remove_at", "remove_cause")
BASE_FIELDS = (
    "address", "check_at", "credit_no", "end_at", "formation", "leg_rep", "name", "reg_capi",
    "reg_no", "reg_org", "revoked_at", "scope", "start_at", "state", "term_end_at",
    "term_start_at", "type",
)
BRANCH_FIELDS = ("name", "reg_no", "reg_org")
CHANGE_FIELDS = ("after", "before", "change_at", "item")
EQUITY_PLEDGE_FIELDS = (
    "equity_no", "name", "pledge_at", "pledgee", "pledgee_no", "pledgor", "pledgor_no",
    "pledgor_strand", "state",
)
INVESTMENT_FIELDS = (
    "act_amount", "act_at", "act_type", "name", "sub_amount", "sub_at", "sub_type",
    "total_act_amount", "total_sub_amount",
)
MEMBER_FIELDS = ("name", "position")
COLLATERAL_FIELDS = ("name", "ownership", "remark", "status")
DEBT_SECURED_FIELDS = ("amount", "debt_term", "kind", "remark", "scope")
MORTGAGE_REG_FIELDS = (
    "debt_amount", "debt_term", "debut_type", "no", "reg_at", "reg_org", "remark",
    "secure_scope", "state",
)
MORTGAGEE_FIELDS = ("cert_no", "cert_type", "name")
PUNISH_FIELDS = (
    "content", "dec_at", "detail", "leg_rep", "name", "org_name", "paper_no", "reg_no",
    "remark", "type",
)
SPOT_CHECK_FIELDS = ("check_at", "check_org", "result", "type")
STOCKHOLDER_FIELDS = ("cert_no", "cert_type", "name", "type")
INTELLECTUAL_FIELDS = ("kind", "name", "no", "pledgee", "pledgor", "state", "term")
LICENSE_FIELDS = ("content", "end_at", "name", "no", "org", "start_at", "state")
STOCK_CHANGE_FIELDS = ("after", "before", "change_at", "stockholder")

# Annual report parts.
ENT_BASE_FIELDS = (
    "address", "amount", "credit_no", "email", "employ_num", "is_guarantee", "is_invest",
    "is_stock", "is_website", "leg_rep", "name", "postcode", "reg_no", "relationship",
    "state", "telphone", "type",
)
GUARANTEE_FIELDS = (
    "creditor", "debt_amount", "debt_kind", "debt_term", "debtor", "guar_range", "guar_term",
    "guar_type",
)
INV_ENT_FIELDS = ("name", "reg_no")
REPORT_INVESTMENT_FIELDS = (
    "act_amount", "act_at", "act_type", "name", "sub_amount", "sub_at", "sub_type",
)
REPORT_LICENSE_FIELDS = ("end_at", "name")
OPERATION_FIELDS = (
    "financial_loan", "fund_subsidy", "main_income", "net_profit", "profit", "total_asset",
    "total_debt", "total_equity", "total_tax", "total_turnover",
)
WEBSITE_FIELDS = ("name", "type", "url")

MORTGAGE = _struct(
    ("collateral", _array_of(_strings(*COLLATERAL_FIELDS))),
    ("debt_secured", _strings(*DEBT_SECURED_FIELDS)),
    ("mortgage_reg", _strings(*MORTGAGE_REG_FIELDS)),
    ("mortgagee", _array_of(_strings(*MORTGAGEE_FIELDS))),
)

# The thirteen fields of one annual report, in declared order.
REPORT_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("branchs", _array_of(_strings(*BRANCH_FIELDS))),
    ("changes", _array_of(_strings(*CHANGE_FIELDS))),
    ("ent_base", _strings(*ENT_BASE_FIELDS)),
    ("guarantees", _array_of(_strings(*GUARANTEE_FIELDS))),
    ("inv_ents", _array_of(_strings(*INV_ENT_FIELDS))),
    ("investment", _array_of(_strings(*REPORT_INVESTMENT_FIELDS))),
    ("licenses", _array_of(_strings(*REPORT_LICENSE_FIELDS))),
    ("operation", _strings(*OPERATION_FIELDS)),
    ("report_at", T.StringType()),
    ("stock_changes", _array_of(_strings(*STOCK_CHANGE_FIELDS))),
    ("stockholders", T.StringType()),
    ("websites", _array_of(_strings(*WEBSITE_FIELDS))),
    ("year", T.StringType()),
)
REPORT = _struct(*REPORT_FIELDS)

BUS = _struct(
    ("abnormals", _array_of(_strings(*ABNORMAL_FIELDS))),
    ("base", _strings(*BASE_FIELDS)),
    ("branchs", _array_of(_strings(*BRANCH_FIELDS))),
    ("changes", _array_of(_strings(*CHANGE_FIELDS))),
    ("equity_pledges", _array_of(_strings(*EQUITY_PLEDGE_FIELDS))),
    ("investment", _array_of(_strings(*INVESTMENT_FIELDS))),
    ("members", _array_of(_strings(*MEMBER_FIELDS))),
    ("mortgages", _array_of(MORTGAGE)),
    ("punishs", _array_of(_strings(*PUNISH_FIELDS))),
    ("spot_checks", _array_of(_strings(*SPOT_CHECK_FIELDS))),
    ("stockholders", _array_of(_strings(*STOCKHOLDER_FIELDS))),
)

ENT = _struct(
    ("changes", _array_of(_strings(*CHANGE_FIELDS))),
    ("intellectuals", _array_of(_strings(*INTELLECTUAL_FIELDS))),
    ("investment", _array_of(_strings(*INVESTMENT_FIELDS))),
    ("licenses", _array_of(_strings(*LICENSE_FIELDS))),
    ("punishs", _array_of(_strings(*PUNISH_FIELDS))),
    ("reports", _array_of(REPORT)),
    ("stock_changes", _array_of(_strings(*STOCK_CHANGE_FIELDS))),
)

#: One raw company dossier: two root structs.
DOSSIER_SCHEMA = _struct(("bus", BUS), ("ent", ENT))

#: A company after keying: the dossier unchanged plus its key as the last column.
STAGED_COMPANY_SCHEMA = T.StructType(
    DOSSIER_SCHEMA.fields + [T.StructField("company_id", T.LongType(), False)]
)

#: A promoted annual report: its key, its company's key, then the report fields.
STAGED_REPORT_SCHEMA = T.StructType(
    [T.StructField("report_id", T.LongType(), False), T.StructField("company_id", T.LongType(), False)]
    + list(REPORT.fields)
)

#: Staged companies of the second source layout.
AIC_COMPANY_SCHEMA = _struct(
    ("company_id", T.LongType()),
    ("aic", _struct(("changes", _array_of(_strings(*CHANGE_FIELDS))))),
)

#: Raw JSON lines as collected from dump files.
RAW_LINE_SCHEMA = _struct(
    ("line_id", T.LongType()), ("file_name", T.StringType()), ("value", T.StringType())
)

#: Raw JSON lines of dumps that collect companies again and again, with the time of collection.
RECOLLECTED_LINE_SCHEMA = T.StructType(
    RAW_LINE_SCHEMA.fields + [T.StructField("collected_at", T.TimestampType(), True)]
)

#: A captured text feed, one line per row with its arrival time.
FEED_LINE_SCHEMA = _struct(
    ("line_id", T.LongType()),
    ("source", T.StringType()),
    ("arrived_at", T.TimestampType()),
    ("value", T.StringType()),
)
