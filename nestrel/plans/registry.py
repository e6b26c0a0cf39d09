"""The company-registry mapping: which nested group becomes which flat table.

A mapping is data. An *entity* is a keyed row set that tables hang off:

``company``      one row per raw dossier, key ``company_id``
``report``       one row per annual report promoted out of ``ent.reports``,
                 keys ``report_id`` and the owning ``company_id``
``aic_company``  staged companies of the second source layout, key ``company_id``

A *table* names its entity, the path of its group relative to the entity row,
the output fields in order and any renames. Base tables project one row per
entity row; every other table unnests its path with
:func:`nestrel.operators.nested.unnest`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from nestrel import schemas as S

COMPANY = "company"
REPORT = "report"
AIC_COMPANY = "aic_company"

TYPE_AS_TYPE_NAME = {"type": "type_name"}


@dataclass(frozen=True)
class TableMapping:
    name: str
    entity: str
    path: str
    fields: tuple[str, ...]
    renames: dict[str, str] = field(default_factory=dict)
    #: Base tables keep one row per entity row and take the entity key as ``id``.
    base: bool = False
    #: Extra top-level columns of a base table taken from the entity row itself.
    trailing: tuple[str, ...] = ()

    @property
    def parent_key(self) -> str:
        return "report_id" if self.entity == REPORT and not self.base else "company_id"

    @property
    def output_fields(self) -> tuple[str, ...]:
        return tuple(self.renames.get(f, f) for f in self.fields) + self.trailing


def _child(name: str, entity: str, path: str, fields: tuple[str, ...], renames=None) -> TableMapping:
    return TableMapping(name, entity, path, fields, dict(renames or {}))


# The company base table leaves out revoked_at and keeps `type` under its own name.
COMPANY_BASE_FIELDS = tuple(f for f in S.BASE_FIELDS if f != "revoked_at")

COMPANY_TABLES: tuple[TableMapping, ...] = (
    TableMapping("company", COMPANY, "bus.base", COMPANY_BASE_FIELDS, base=True),
    _child("company_abnormal", COMPANY, "bus.abnormals", S.ABNORMAL_FIELDS),
    _child("company_branch", COMPANY, "bus.branchs", S.BRANCH_FIELDS),
    _child("company_change", COMPANY, "bus.changes", S.CHANGE_FIELDS),
    _child("company_equity_pledge", COMPANY, "bus.equity_pledges", S.EQUITY_PLEDGE_FIELDS),
    _child("company_stock_investment", COMPANY, "bus.investment", S.INVESTMENT_FIELDS),
    _child("company_family_member", COMPANY, "bus.members", S.MEMBER_FIELDS),
    _child("company_mortgage_debt_secure", COMPANY, "bus.mortgages.debt_secured", S.DEBT_SECURED_FIELDS),
    _child("company_mortgage_register", COMPANY, "bus.mortgages.mortgage_reg", S.MORTGAGE_REG_FIELDS),
    _child("company_mortgage_collateral", COMPANY, "bus.mortgages.collateral", S.COLLATERAL_FIELDS),
    _child("company_mortgagee", COMPANY, "bus.mortgages.mortgagee", S.MORTGAGEE_FIELDS),
    _child("company_punish_icbc", COMPANY, "bus.punishs", S.PUNISH_FIELDS, TYPE_AS_TYPE_NAME),
    _child("company_spot_check", COMPANY, "bus.spot_checks", S.SPOT_CHECK_FIELDS, TYPE_AS_TYPE_NAME),
    _child("company_stock_holder", COMPANY, "bus.stockholders", S.STOCKHOLDER_FIELDS, TYPE_AS_TYPE_NAME),
    _child("company_ent_change", COMPANY, "ent.changes", S.CHANGE_FIELDS),
    _child("company_intellectual", COMPANY, "ent.intellectuals", S.INTELLECTUAL_FIELDS),
    _child("company_investment", COMPANY, "ent.investment", S.INVESTMENT_FIELDS),
    _child("company_license", COMPANY, "ent.licenses", S.LICENSE_FIELDS),
    _child("company_punish_ent", COMPANY, "ent.punishs", S.PUNISH_FIELDS, TYPE_AS_TYPE_NAME),
    _child("company_stock_change", COMPANY, "ent.stock_changes", S.STOCK_CHANGE_FIELDS),
)

# Report header: ent_base fields with telphone loaded as telephone and type as
# type_name, then report_at and year of the report itself.
REPORT_BASE = TableMapping(
    "company_report_base",
    REPORT,
    "ent_base",
    S.ENT_BASE_FIELDS,
    {"telphone": "telephone", "type": "type_name"},
    base=True,
    trailing=("report_at", "year"),
)

# The one-shot import's variant of the report header: no is_guarantee, and the
# report's stockholders text between report_at and year.
REPORT_BASE_ONESHOT = TableMapping(
    "company_report_base",
    REPORT,
    "ent_base",
    tuple(f for f in S.ENT_BASE_FIELDS if f != "is_guarantee"),
    {"telphone": "telephone", "type": "type_name"},
    base=True,
    trailing=("report_at", "stockholders", "year"),
)

REPORT_TABLES: tuple[TableMapping, ...] = (
    REPORT_BASE,
    _child("company_report_branch", REPORT, "branchs", S.BRANCH_FIELDS),
    _child("company_report_change", REPORT, "changes", S.CHANGE_FIELDS),
    _child("company_report_guarantee", REPORT, "guarantees", S.GUARANTEE_FIELDS),
    _child("company_report_invest_enterprise", REPORT, "inv_ents", S.INV_ENT_FIELDS),
    _child("company_report_stock_investment", REPORT, "investment", S.REPORT_INVESTMENT_FIELDS),
    _child("company_report_licence", REPORT, "licenses", S.REPORT_LICENSE_FIELDS),
    _child("company_report_operation", REPORT, "operation", S.OPERATION_FIELDS),
    _child("company_report_stock_change", REPORT, "stock_changes", S.STOCK_CHANGE_FIELDS),
    _child("company_report_website", REPORT, "websites", S.WEBSITE_FIELDS, TYPE_AS_TYPE_NAME),
)

AIC_CHANGE = _child("company_aic_change", AIC_COMPANY, "aic.changes", S.CHANGE_FIELDS)

#: The thirty tables a full import loads, companies first.
IMPORT_TABLES: tuple[TableMapping, ...] = COMPANY_TABLES + REPORT_TABLES

#: Every mapping by name; the second layout is loaded only when asked for.
TABLES: dict[str, TableMapping] = {t.name: t for t in IMPORT_TABLES + (AIC_CHANGE,)}

#: The subset the timed report load writes, in this order.
SELECTED_REPORT_TABLES = ("company_report_branch", "company_report_licence", "company_report_website")


def table(name: str) -> TableMapping:
    try:
        return TABLES[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}; known: {sorted(TABLES)}") from None
