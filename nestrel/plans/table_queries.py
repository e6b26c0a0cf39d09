"""One load per flat table, each taking ``(spark, folder)``.

``folder`` holds the input tables as ``<name>.parquet``. Company tables read
raw ``dossiers``: companies are keyed and staged once, and ``company`` is loaded
with each child table from that copy, so every child finds its parent. Report
tables read ``staged_reports``, whose reports already carry their keys; the
second layout reads ``aic_companies``. Each load writes to a fresh folder below
the session's work folder and returns the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestrel.plans import jobs as J
from nestrel.plans import registry as R
from nestrel.plans.build import build_table
from nestrel.plans.reference_sql import report_base_select
from nestrel.sources.tables import ParquetTables, read_table
from nestrel.workspace import new_run_folder


def load_one_table(spark: SparkSession, folder: str, name: str, mapping: R.TableMapping | None = None) -> DataFrame:
    mapping = mapping or R.table(name)
    run = new_run_folder(spark, name)
    sink = ParquetTables(spark, f"{run}/tables")
    if mapping.entity == R.COMPANY:
        # Only the fields that the two tables need are read and staged.
        J.import_dossiers(read_table(spark, folder, "dossiers"), sink, run, tables=list(dict.fromkeys(["company", name])))
    else:
        source = "staged_reports" if mapping.entity == R.REPORT else "aic_companies"
        sink.write(mapping.name, build_table(read_table(spark, folder, source), mapping), "append")
    return sink.read(mapping.name)


def company(spark: SparkSession, folder: str) -> DataFrame:
    """Registration record of every dossier row, keyed; copies and empty dossiers included."""
    return load_one_table(spark, folder, "company")


def company_abnormal(spark: SparkSession, folder: str) -> DataFrame:
    """Abnormal-operation listings (``bus.abnormals``) linked to their company."""
    return load_one_table(spark, folder, "company_abnormal")


def company_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Registered branches (``bus.branchs``) linked to their company."""
    return load_one_table(spark, folder, "company_branch")


def company_change(spark: SparkSession, folder: str) -> DataFrame:
    """Registered changes (``bus.changes``) linked to their company."""
    return load_one_table(spark, folder, "company_change")


def company_equity_pledge(spark: SparkSession, folder: str) -> DataFrame:
    """Equity pledges (``bus.equity_pledges``) linked to their company."""
    return load_one_table(spark, folder, "company_equity_pledge")


def company_stock_investment(spark: SparkSession, folder: str) -> DataFrame:
    """Published shareholder contributions (``bus.investment``)."""
    return load_one_table(spark, folder, "company_stock_investment")


def company_family_member(spark: SparkSession, folder: str) -> DataFrame:
    """Members and their positions (``bus.members``)."""
    return load_one_table(spark, folder, "company_family_member")


def company_mortgage_debt_secure(spark: SparkSession, folder: str) -> DataFrame:
    """Debt secured by each mortgage (``bus.mortgages[].debt_secured``) that has one."""
    return load_one_table(spark, folder, "company_mortgage_debt_secure")


def company_mortgage_register(spark: SparkSession, folder: str) -> DataFrame:
    """Registration of each mortgage (``bus.mortgages[].mortgage_reg``) that has one."""
    return load_one_table(spark, folder, "company_mortgage_register")


def company_mortgage_collateral(spark: SparkSession, folder: str) -> DataFrame:
    """Collateral items of all mortgages (``bus.mortgages[].collateral[]``)."""
    return load_one_table(spark, folder, "company_mortgage_collateral")


def company_mortgagee(spark: SparkSession, folder: str) -> DataFrame:
    """Mortgage holders of all mortgages (``bus.mortgages[].mortgagee[]``)."""
    return load_one_table(spark, folder, "company_mortgagee")


def company_punish_icbc(spark: SparkSession, folder: str) -> DataFrame:
    """Penalties published by the registry (``bus.punishs``), ``type`` as ``type_name``."""
    return load_one_table(spark, folder, "company_punish_icbc")


def company_spot_check(spark: SparkSession, folder: str) -> DataFrame:
    """Inspections (``bus.spot_checks``), ``type`` as ``type_name``."""
    return load_one_table(spark, folder, "company_spot_check")


def company_stock_holder(spark: SparkSession, folder: str) -> DataFrame:
    """Shareholders (``bus.stockholders``), ``type`` as ``type_name``."""
    return load_one_table(spark, folder, "company_stock_holder")


def company_ent_change(spark: SparkSession, folder: str) -> DataFrame:
    """Changes the enterprise declared itself (``ent.changes``)."""
    return load_one_table(spark, folder, "company_ent_change")


def company_intellectual(spark: SparkSession, folder: str) -> DataFrame:
    """Intellectual-property pledges (``ent.intellectuals``)."""
    return load_one_table(spark, folder, "company_intellectual")


def company_investment(spark: SparkSession, folder: str) -> DataFrame:
    """Contributions the enterprise declared itself (``ent.investment``)."""
    return load_one_table(spark, folder, "company_investment")


def company_license(spark: SparkSession, folder: str) -> DataFrame:
    """Licences (``ent.licenses``)."""
    return load_one_table(spark, folder, "company_license")


def company_punish_ent(spark: SparkSession, folder: str) -> DataFrame:
    """Penalties the enterprise declared itself (``ent.punishs``), ``type`` as ``type_name``."""
    return load_one_table(spark, folder, "company_punish_ent")


def company_stock_change(spark: SparkSession, folder: str) -> DataFrame:
    """Equity transfers (``ent.stock_changes``)."""
    return load_one_table(spark, folder, "company_stock_change")


#: Report headers straight from staged reports, for checking the load.
COMPANY_REPORT_BASE_SQL = report_base_select(R.REPORT_BASE)

#: Report headers in the one-shot layout, straight from staged reports.
COMPANY_REPORT_BASE_ONESHOT_SQL = report_base_select(R.REPORT_BASE_ONESHOT)


def company_report_base(spark: SparkSession, folder: str) -> DataFrame:
    """Header of every staged annual report; ``telphone`` loaded as ``telephone``."""
    return load_one_table(spark, folder, "company_report_base")


def company_report_base_oneshot(spark: SparkSession, folder: str) -> DataFrame:
    """Report headers in the one-shot import's layout: no is_guarantee, with stockholders."""
    return load_one_table(spark, folder, "company_report_base", R.REPORT_BASE_ONESHOT)


def company_report_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Branches listed in annual reports, linked to their report."""
    return load_one_table(spark, folder, "company_report_branch")


def company_report_change(spark: SparkSession, folder: str) -> DataFrame:
    """Amendments listed in annual reports."""
    return load_one_table(spark, folder, "company_report_change")


def company_report_guarantee(spark: SparkSession, folder: str) -> DataFrame:
    """Guarantees given, listed in annual reports."""
    return load_one_table(spark, folder, "company_report_guarantee")


def company_report_invest_enterprise(spark: SparkSession, folder: str) -> DataFrame:
    """Companies invested in, listed in annual reports."""
    return load_one_table(spark, folder, "company_report_invest_enterprise")


def company_report_stock_investment(spark: SparkSession, folder: str) -> DataFrame:
    """Shareholder contributions listed in annual reports."""
    return load_one_table(spark, folder, "company_report_stock_investment")


def company_report_licence(spark: SparkSession, folder: str) -> DataFrame:
    """Licences listed in annual reports."""
    return load_one_table(spark, folder, "company_report_licence")


def company_report_operation(spark: SparkSession, folder: str) -> DataFrame:
    """Financial figures of each report that has an ``operation`` section."""
    return load_one_table(spark, folder, "company_report_operation")


def company_report_stock_change(spark: SparkSession, folder: str) -> DataFrame:
    """Equity transfers listed in annual reports."""
    return load_one_table(spark, folder, "company_report_stock_change")


def company_report_website(spark: SparkSession, folder: str) -> DataFrame:
    """Websites listed in annual reports, ``type`` as ``type_name``."""
    return load_one_table(spark, folder, "company_report_website")


def company_aic_change(spark: SparkSession, folder: str) -> DataFrame:
    """Registered changes of second-layout staged companies (``aic.changes``)."""
    return load_one_table(spark, folder, "company_aic_change")
