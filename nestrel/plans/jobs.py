"""Import jobs: stage keyed entities once, then load flat tables from them.

A job returns one row per table it loaded, ``(table_name, row_count)``. Row
counts come from an ``Observation`` on the write itself, so counting costs no
extra pass. Tables are written concurrently (a small thread pool submits the
independent write jobs), which keeps a cluster busy while small tables finish.

Progress is recorded in a ledger next to the staged entities: staging and every
finished table leave a small marker. A job started again with ``resume=True``
reuses the staged keys and skips finished tables, so a stopped import
completes without missing or doubled tables.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nestrel.functions.literal_rows import literal_rows
from nestrel.operators.nested import SKIP, narrow_to_paths
from nestrel.plans import registry as R
from nestrel.plans.build import build_table
from nestrel.plans.entities import ORDERED, PARQUET, UNIQUE, key_companies, promote_reports
from nestrel.sources.tables import ParquetTables, TableSink

log = logging.getLogger(__name__)

LOAD_SCHEMA = "table_name string, row_count bigint"
STAGED_COMPANIES = "_staged_companies"
STAGED_REPORTS = "_staged_reports"


class ImportStopped(RuntimeError):
    """Raised by a progress callback to stop an import between two tables."""


class LoadLedger:
    """Markers of finished steps, stored as small JSON files under ``path``.

    Markers only let a resumed run skip work: a table without a marker is
    loaded again in full, replacing what a stopped attempt may have left.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def completed(self) -> dict[str, int]:
        try:
            rows = self.spark.read.schema(LOAD_SCHEMA).json(f"{self.path}/*").collect()
        except AnalysisException:
            return {}
        return {r["table_name"]: r["row_count"] for r in rows}

    def record(self, steps: Sequence[tuple[str, int]]) -> None:
        """Mark several finished steps with one small write.

        Each write goes to a folder of its own, so markers written from
        several threads at once never share an output folder.
        """
        if steps:
            folder = f"{self.path}/{uuid.uuid4().hex[:16]}"
            literal_rows(self.spark, LOAD_SCHEMA, list(steps)).write.json(folder)


def write_counted(df: DataFrame, write: Callable[[DataFrame], None], label: str, key: str | None = None) -> tuple[int, int | None]:
    """Run ``write`` on ``df``; return the rows it wrote and the largest ``key``.

    Both come from an ``Observation`` of the write itself, not a second pass.
    """
    obs = Observation(f"rows_{label}_{uuid.uuid4().hex[:8]}")
    metrics = [F.count(F.lit(1)).alias("rows")]
    if key is not None:
        metrics.append(F.max(key).alias("max_key"))
    write(df.observe(obs, *metrics))
    got = obs.get
    return int(got["rows"]), (got.get("max_key") if key is not None else None)


def load_tables(
    entities: Mapping[str, DataFrame],
    mappings: Sequence[R.TableMapping],
    sink: TableSink,
    mode: str = "append",
    id_offsets: Mapping[str, int] | None = None,
    parallelism: int = 8,
    ledger: LoadLedger | None = None,
    on_loaded: Callable[[str, int], None] | None = None,
    max_keys: dict[str, int | None] | None = None,
    null_elements: str = SKIP,
    ordered_ids_root: str | None = None,
) -> list[tuple[str, int]]:
    """Write each mapping's table from its entity; return ``(table, rows)`` in order.

    Up to ``parallelism`` tables are written at once. Finished tables are
    marked in ``ledger`` in small groups while the others keep loading. With
    ``parallelism`` 1 tables load one after another and each is marked before
    the next starts, which makes ``on_loaded`` a safe place to stop the run.
    When ``max_keys`` is given it receives the largest ``id`` written per table.
    ``null_elements="error"`` fails the load on a null array element. With
    ``ordered_ids_root`` child ids are dense and ordered by parent key and array
    positions (their sorted rows are kept below that folder).
    """
    id_offsets = id_offsets or {}

    def load_one(mapping: R.TableMapping) -> tuple[str, int]:
        store = None
        if ordered_ids_root is not None:
            store = f"{ordered_ids_root}/{mapping.name}-{uuid.uuid4().hex[:8]}"
        df = build_table(
            entities[mapping.entity], mapping, id_offsets.get(mapping.name, 0),
            null_elements=null_elements, ordered_ids_store=store,
        )
        rows, largest = write_counted(df, lambda d: sink.write(mapping.name, d, mode), mapping.name, "id")
        if max_keys is not None:
            max_keys[mapping.name] = largest
        log.info("loaded %s: %d rows", mapping.name, rows)
        return mapping.name, rows

    results: dict[str, int] = {}
    if parallelism <= 1 or len(mappings) <= 1:
        for mapping in mappings:
            name, rows = load_one(mapping)
            results[name] = rows
            if ledger is not None:
                ledger.record([(name, rows)])
            if on_loaded is not None:
                on_loaded(name, rows)
        return [(m.name, results[m.name]) for m in mappings]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        pending = {pool.submit(load_one, m) for m in mappings}
        while pending:
            finished, pending = wait(pending, return_when=FIRST_COMPLETED)
            batch = [f.result() for f in finished]
            results.update(batch)
            if ledger is not None:
                ledger.record(batch)
            if on_loaded is not None:
                for name, rows in batch:
                    on_loaded(name, rows)
    return [(m.name, results[m.name]) for m in mappings]


def _mappings(tables: Iterable[str]) -> list[R.TableMapping]:
    return [R.table(name) for name in tables]


def stage_entities(
    dossiers: DataFrame,
    staged_dir: str,
    with_reports: bool = True,
    key_mode: str = UNIQUE,
    company_offset: int = 0,
    report_offset: int = 0,
    fmt: str = PARQUET,
) -> dict[str, DataFrame]:
    """Key companies (and their reports) once and stage them under ``staged_dir``.

    A rerun replaces both staged sets. ``fmt`` is ``"parquet"`` (default) or
    ``"json"``. Returns the staged entities read back with their written schema.
    """
    companies = key_companies(dossiers, f"{staged_dir}/company", key_mode, company_offset, fmt=fmt)
    entities = {R.COMPANY: companies}
    if with_reports:
        entities[R.REPORT] = promote_reports(
            companies, f"{staged_dir}/report", key_mode, report_offset, fmt=fmt
        )
    return entities


def import_dossiers(
    dossiers: DataFrame,
    sink: TableSink,
    run_dir: str,
    tables: Sequence[str] | None = None,
    mode: str = "append",
    key_mode: str = UNIQUE,
    resume: bool = False,
    continue_keys: bool = False,
    parallelism: int = 8,
    on_loaded: Callable[[str, int], None] | None = None,
    key_offset: int = 0,
    max_keys: dict[str, int | None] | None = None,
    null_elements: str = SKIP,
    layouts: Mapping[str, R.TableMapping] | None = None,
) -> DataFrame:
    """Import raw dossiers into company and annual-report tables.

    Company and report keys are assigned once, before any table that uses them
    is written, and staged under ``run_dir``; every table is then derived from
    the staged copy, so each child's parent key exists in its parent table.
    Reports are promoted while the company tables load. ``tables`` defaults
    to all thirty. With ``continue_keys`` every key starts above the largest one
    already in its table, so repeated appends never reuse a key. With
    ``resume`` a run that stopped part-way reuses its staged keys and loads only
    the tables it had not finished. Rows of earlier imports stay in append mode:
    a table is finished if it has files that it lacked when the run began, so
    no other import may append to it meanwhile. A sink that can't tell its files,
    such as a database, can only be resumed with ``mode="overwrite"``. Without ``continue_keys``,
    ``key_offset`` is added to every key of every table (used to keep the keys
    of successive stream batches apart). With ``key_mode="ordered"`` every key
    is dense and reproducible: companies in registration order, reports by
    company with the last report first, child rows by parent and position.
    ``max_keys``, when given, receives
    the largest key written per table. ``null_elements="error"`` makes a null
    array element fail the import instead of being skipped.
    """
    spark = dossiers.sparkSession
    names = list(tables) if tables is not None else [t.name for t in R.IMPORT_TABLES]
    mappings = [(layouts or {}).get(m.name, m) for m in _mappings(names)]
    with_reports = any(m.entity == R.REPORT for m in mappings)
    dossiers = dossiers.select("bus", "ent")
    if set(names) < {t.name for t in R.IMPORT_TABLES}:
        # Stage only the groups the chosen tables read.
        paths = [m.path for m in mappings if m.entity == R.COMPANY]
        if with_reports:
            paths.append("ent.reports")
        dossiers = narrow_to_paths(dossiers, paths)
    ledger = LoadLedger(spark, f"{run_dir}/_ledger")
    done = ledger.completed() if resume else {}
    staged_dir = f"{run_dir}/staged"

    def next_key(table: str, entity: str | None = None) -> int:
        """The first key above those in ``table`` and above those by which other tables refer to ``entity``."""
        if not continue_keys:
            return key_offset
        columns = [(table, "id")] + [(m.name, m.parent_key) for m in R.IMPORT_TABLES if m.entity == entity and not m.base]
        if entity == R.COMPANY:
            columns.append((R.REPORT_BASE.name, "company_id"))
        held = [sink.max_value(*column) for column in columns]
        return max((int(largest) + 1 for largest in held if largest is not None), default=0)

    if STAGED_COMPANIES in done:
        companies = spark.read.parquet(f"{staged_dir}/company")
    else:
        companies = key_companies(dossiers, f"{staged_dir}/company", key_mode, next_key("company", R.COMPANY))
        ledger.record([(STAGED_COMPANIES, 1)])

    def staged_reports() -> DataFrame:
        if STAGED_REPORTS in done:
            return spark.read.parquet(f"{staged_dir}/report")
        reports = promote_reports(
            companies, f"{staged_dir}/report", key_mode, next_key(R.REPORT_BASE.name, R.REPORT)
        )
        ledger.record([(STAGED_REPORTS, 1)])
        return reports

    if mode == "append":
        appended = _appended_since_start(spark, sink, f"{run_dir}/_files_before", names, resume)
        appended = {name: rows for name, rows in appended.items() if name not in done}
        if appended:
            ledger.record(list(appended.items()))
            done |= appended
    todo = [m for m in mappings if m.name not in done]
    offsets = {m.name: next_key(m.name) for m in todo if not m.base}

    def load(entities: dict[str, DataFrame], part: list[R.TableMapping]) -> list[tuple[str, int]]:
        return load_tables(
            entities, part, sink, mode, offsets, parallelism, ledger, on_loaded, max_keys, null_elements,
            f"{run_dir}/ordered_ids" if key_mode == ORDERED else None,
        )

    # Reports are promoted from the staged companies while the company tables
    # load; the report tables follow once their entity is staged.
    with ThreadPoolExecutor(max_workers=1) as side:
        promoted = side.submit(staged_reports) if with_reports else None
        loaded = dict(load({R.COMPANY: companies}, [m for m in todo if m.entity == R.COMPANY]))
        if promoted is not None:
            entities = {R.COMPANY: companies, R.REPORT: promoted.result()}
            loaded.update(load(entities, [m for m in todo if m.entity == R.REPORT]))
    loaded.update({name: rows for name, rows in done.items() if name in names})
    return literal_rows(spark, LOAD_SCHEMA, [(name, loaded[name]) for name in names])


def _appended_since_start(
    spark: SparkSession, sink: TableSink, path: str, names: Sequence[str], resume: bool
) -> dict[str, int]:
    """Rows that a stopped attempt appended to each table, for tables that it added files to.

    The first attempt notes each table's files below ``path``. Spark adds the files of an append when all are complete.
    """
    files = {name: sink.row_files(name) for name in names}
    if None in files.values():
        if resume:
            raise ValueError("this sink can't tell what a stopped append left; resume with mode='overwrite'")
        return {}
    before = ParquetTables(spark, path)
    if not (resume and before.exists("files")):
        known = [(name, file) for name in names for file in sorted(files[name])]
        before.write("files", spark.createDataFrame(known, "table_name string, file string"), "overwrite")
        return {}
    known = {row["file"] for row in before.read("files").collect()}
    new = {name: sorted(files[name] - known) for name in names}
    return {name: spark.read.parquet(*added).count() for name, added in new.items() if added}


def load_entity_tables(
    entity: DataFrame,
    entity_name: str,
    sink: TableSink,
    tables: Sequence[str],
    mode: str = "append",
    parallelism: int = 8,
    timed: bool = False,
) -> DataFrame:
    """Load ``tables`` from an already keyed entity (staged companies or reports).

    With ``timed`` the elapsed wall time of the whole load is logged, also when
    it fails.
    """
    mappings = _mappings(tables)
    for m in mappings:
        if m.entity != entity_name:
            raise ValueError(f"{m.name} hangs off {m.entity}, not {entity_name}")
    started = time.perf_counter()
    try:
        loaded = load_tables({entity_name: entity}, mappings, sink, mode, None, parallelism)
    finally:
        if timed:
            log.warning("loaded %s in %.0f ms", ", ".join(tables), (time.perf_counter() - started) * 1e3)
    return literal_rows(entity.sparkSession, LOAD_SCHEMA, loaded)


def table_counts(sink: TableSink, tables: Sequence[str]) -> DataFrame:
    """Rows each table holds now, read back from the sink in one job."""
    stacked = None
    for name in tables:
        part = sink.read(name).select(F.lit(name).alias("table_name"))
        stacked = part if stacked is None else stacked.unionByName(part)
    if stacked is None:
        raise ValueError("no tables given")
    spark = stacked.sparkSession
    held = {r["table_name"]: r["count"] for r in stacked.groupBy("table_name").count().collect()}
    return literal_rows(spark, LOAD_SCHEMA, [(name, held.get(name, 0)) for name in tables])
