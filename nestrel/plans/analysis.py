"""Questions that analysts ask of loaded companies: events, figures, record changes, and their own SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestrel import schemas as S
from nestrel.functions.written_values import written_date, written_year, yuan
from nestrel.operators.keys import with_ordered_key
from nestrel.operators.nested import narrow_to_path, unnest_fields
from nestrel.plans import registry as R

#: Tables whose rows are events, and the field that dates them.
EVENT_DATES = {
    "company_abnormal": "add_at",
    "company_change": "change_at",
    "company_equity_pledge": "pledge_at",
    "company_mortgage_register": "reg_at",
    "company_punish_icbc": "dec_at",
    "company_spot_check": "check_at",
    "company_ent_change": "change_at",
    "company_punish_ent": "dec_at",
    "company_stock_change": "change_at",
}


def query_entities(spark: SparkSession, staged_dir: str, question: str) -> DataFrame:
    """Answer a SQL ``question`` about keyed, still nested entities, called ``company`` and ``report`` in it.

    ``staged_dir`` holds what :func:`nestrel.plans.jobs.stage_entities` wrote there. The names hold in a session of their
    own, so they neither hide nor replace the caller's views. Only the nested fields that the question names are read.
    """
    session = spark.newSession()
    for name in ("company", "report"):
        session.read.parquet(f"{staged_dir}/{name}").createOrReplaceTempView(name)
    return session.sql(question)


def event_timeline(dossiers: DataFrame) -> DataFrame:
    """``reg_no, event_date, table_name, events``: how many different events a company has on each date.

    A company's events in one table that agree in every field are one event, in whichever dossiers they stand. Dossiers
    without a registration number form one group. Events with an unreadable date have the date null.
    """
    # Events have a field reg_no, too.
    numbered = dossiers.withColumn("_company", F.col("bus.base.reg_no"))
    found = None
    for name, dated in EVENT_DATES.items():
        mapping = R.table(name)
        group = narrow_to_path(numbered, mapping.path, keep=["_company"])
        events = unnest_fields(group, mapping.path, ["_company"], mapping.fields).distinct()
        part = events.select(F.col("_company").alias("reg_no"), written_date(F.col(dated)).alias("event_date"), F.lit(name).alias("table_name"))
        found = part if found is None else found.unionByName(part)
    return found.groupBy("reg_no", "event_date", "table_name").agg(F.count("*").alias("events"))


def report_figures(reports: DataFrame) -> DataFrame:
    """``year, figure, amounts, unread, total_yuan``: the financial figures of annual reports, by year.

    ``unread`` counts values that are no amount in yuan. All figures are summed in one pass, one row per year.
    """
    sums = []
    for name in S.OPERATION_FIELDS:
        text = F.col(f"operation.{name}")
        amount = yuan(text)
        sums.append(
            F.struct(
                F.lit(name).alias("figure"),
                F.count(amount).alias("amounts"),
                F.count_if(text.isNotNull() & amount.isNull()).alias("unread"),
                F.sum(amount).alias("total_yuan"),
            )
        )
    years = reports.groupBy(written_year(F.col("year")).alias("year")).agg(F.array(*sums).alias("figures"))
    return years.select("year", F.inline("figures")).where(F.col("amounts") + F.col("unread") > 0)


def record_history(dossiers: DataFrame, store: str) -> DataFrame:
    """``reg_no, version, collected_at, field, before, after``: what each collection changed in a company's record.

    ``dossiers`` come from :func:`nestrel.sources.json_lines.collected_dossiers`. All versions of all companies are sorted
    together and numbered through, in ``store`` (a new folder), so the version before is that with the number
    before, and a company with very many versions is spread over tasks like any others.
    """
    place = ["collected_at", "line_id", "object_pos"]
    versions = dossiers.select(F.col("bus.base.reg_no").alias("reg_no"), *place, F.col("bus.base").alias("record"))
    order = [F.col(name) for name in ("reg_no", *place)]
    numbered = with_ordered_key(versions.where(F.col("reg_no").isNotNull()), "number", order, store)
    first = numbered.groupBy("reg_no").agg(F.min("number").alias("first"))
    before = numbered.select((F.col("number") + 1).alias("number"), "reg_no", F.col("record").alias("old"))
    fields = F.array(
        *[F.struct(F.lit(f).alias("field"), F.col(f"old.{f}").alias("before"), F.col(f"record.{f}").alias("after")) for f in S.BASE_FIELDS]
    )
    changed = F.filter(fields, lambda f: ~f["before"].eqNullSafe(f["after"]))
    changes = numbered.join(before, ["number", "reg_no"]).select("reg_no", "number", "collected_at", F.inline(changed))
    return changes.join(first, "reg_no").select(
        "reg_no", (F.col("number") - F.col("first") + 1).cast("int").alias("version"), "collected_at", "field", "before", "after"
    )
