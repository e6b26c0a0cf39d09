"""Loaded tables turned back into one nested JSON document per company.

Every table gives the JSON text of its rows. Rows of one report, mortgage or company
meet by its key and are joined to an object, with names in ascending order; reports and mortgages
then take their places in their company's document. Names are those of the dossier.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestrel.operators.nested import narrow_to_paths
from nestrel.plans import jobs as J
from nestrel.plans import registry as R
from nestrel.plans.build import build_table
from nestrel.sources.tables import TableSink

#: Members of a dossier that are no lists.
SINGLE = ("base", "debt_secured", "ent_base", "mortgage_reg", "operation", "report_at", "year")
MORTGAGES = "bus.mortgages."


def load_with_positions(dossiers: DataFrame, sink: TableSink, staged_dir: str) -> None:
    """Load the thirty tables so that :func:`company_documents` can put them together again.

    Mortgage tables keep the positions that tell which rows belong to one mortgage. Elsewhere the order of elements is that
    of their keys, which ascend within a company.
    """
    entities = J.stage_entities(dossiers, staged_dir)
    placed = [m for m in R.COMPANY_TABLES if m.path.startswith(MORTGAGES)]
    J.load_tables(entities, [m for m in R.IMPORT_TABLES if m not in placed], sink)
    companies = narrow_to_paths(entities[R.COMPANY], ["bus.mortgages"], keep=["company_id"])
    for mapping in placed:
        sink.write(mapping.name, build_table(companies, mapping, keep_positions=True))


def company_documents(sink: TableSink) -> DataFrame:
    """``id, reg_no, document``: one JSON text for each row of ``company``, from the loaded tables alone.

    Null fields, lists without elements, and ``bus``, ``ent``, ``base`` and ``ent_base`` with nothing in them are left out;
    any other row of nulls gives ``{}``, as does an empty dossier.
    """
    company, reports = R.table("company"), R.table("company_report_base")
    header = sink.read(reports.name).select("*", F.col("id").alias("report_id"))
    inside_reports = [
        _rows(header, reports, ["report_id"], "company_id", optional=True),
        *[_member(header, ["report_id"], name, F.lit(0), _text(F.col(name)), F.col("company_id")) for name in reports.trailing],
        *[_rows(sink.read(m.name), m, ["report_id"]) for m in R.REPORT_TABLES if m is not reports],
    ]
    report = _objects(inside_reports, ["report_id"], "bigint").where(F.col("carried").isNotNull())

    children = [m for m in R.COMPANY_TABLES if m is not company]
    placed = [m for m in children if m.path.startswith(MORTGAGES)]
    mortgage = _objects([_rows(sink.read(m.name), m, ["company_id", "mortgages_pos"]) for m in placed], ["company_id", "mortgages_pos"])

    base = sink.read(company.name).withColumnRenamed("id", "company_id")
    parts = {"bus": [_rows(base, company, ["company_id"], "reg_no", optional=True)], "ent": []}
    for mapping in children:
        if mapping not in placed:
            parts[mapping.path.split(".")[0]].append(_rows(sink.read(mapping.name), mapping, ["company_id"]))
    parts["bus"].append(_member(mortgage, ["company_id"], "mortgages", F.col("mortgages_pos"), F.col("object")))
    parts["ent"].append(_member(report.withColumn("company_id", F.col("carried")), ["company_id"], "reports", F.col("report_id"), F.col("object")))
    rooted = [part.withColumn("root", F.lit(root)) for root, some in parts.items() for part in some]
    halves = _objects(rooted, ["company_id", "root"], "string", meet=["company_id"])
    full = F.when(F.col("object") != "{}", F.concat(F.lit('"'), "root", F.lit('":'), "object"))
    return halves.groupBy("company_id").agg(F.max("carried").alias("reg_no"), _joined(F.struct("root", full.alias("text"))).alias("all")).select(
        F.col("company_id").alias("id"), "reg_no", F.concat(F.lit("{"), "all", F.lit("}")).alias("document")
    )


def _text(value: Column) -> Column:
    """``value`` as JSON text, null if it is null."""
    listed = F.to_json(F.array(value))
    return F.when(value.isNotNull(), F.substring(listed, F.lit(2), F.length(listed) - 2))


def _member(rows: DataFrame, keys: list[str], name: str, place: Column, text: Column, carried: Column | None = None) -> DataFrame:
    """``*keys, name, place, text, carried``: values of the member ``name`` of the objects that ``keys`` tell apart."""
    carried = F.lit(None) if carried is None else carried
    return rows.select(*keys, F.lit(name).alias("name"), place.cast("long").alias("place"), text.alias("text"), carried.alias("carried"))


def _rows(rows: DataFrame, mapping: R.TableMapping, keys: list[str], carried: str | None = None, optional: bool = False) -> DataFrame:
    """The rows of a table as values of the member that they came from; ``optional`` ones are null if all their fields are."""
    fields = [F.col(mapping.renames.get(field, field)).alias(field) for field in sorted(mapping.fields)]
    text = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
    place = F.col("id") if "id" in rows.columns else F.lit(0)
    return _member(rows, keys, mapping.path.split(".")[-1], place, F.nullif(text, F.lit("{}")) if optional else text, carried and F.col(carried))


def _joined(entry: Column) -> Column:
    """The texts of all entries ``(place, text)`` in order of their places, without those that are null."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(entry)), lambda one: one["text"]), ",")


def _objects(parts: list[DataFrame], keys: list[str], carried: str = "string", meet: list[str] | None = None) -> DataFrame:
    """``*keys, carried, object``: the JSON object of each key, from its members. All rows are shuffled once, by ``meet``."""
    alike = [part.withColumn("carried", F.col("carried").cast(carried)) for part in parts]
    rows = reduce(DataFrame.unionByName, alike).repartition(*(meet or keys))
    members = rows.groupBy(*keys, "name").agg(_joined(F.struct("place", "text")).alias("text"), F.max("carried").alias("carried"))
    value = F.when(F.col("name").isin(*SINGLE), F.col("text")).otherwise(F.concat(F.lit("["), "text", F.lit("]")))
    named = F.when(F.col("text") != "", F.concat(F.lit('"'), "name", F.lit('":'), value))
    objects = members.groupBy(*keys).agg(F.max("carried").alias("carried"), _joined(F.struct("name", named.alias("text"))).alias("all"))
    return objects.select(*keys, "carried", F.concat(F.lit("{"), "all", F.lit("}")).alias("object"))
