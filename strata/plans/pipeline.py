"""Load jobs: delivery to bronze, bronze to silver, silver to gold, and the run log.

Each job refreshes whole tables.  A table's new contents are staged by the
write and swapped in only when it commits (``Warehouse.replace``), so a failure
leaves the previous contents in place, and rerunning a job (or the whole
refresh) after a stop gives the same tables as one clean run.  Every table step and
every layer is logged as a row appended to the run log table.

Tables are written in a fixed order (customers, products, sales, demographics,
locations, categories).  The tables of one layer are independent of each
other; their steps run one after another so that the log and the stop-at-first
failure rule stay simple, while each step itself runs fully in parallel.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.config import AsOf, now_as_of
from strata.functions.cleanse import seconds_between
from strata.plans import gold as G
from strata.plans.silver import SILVER_MODELS
from strata.schemas import BRONZE, GOLD, SILVER, SOURCE_FILES, TABLE_ORDER
from strata.sources.delivery import file_lines, header_lines, type_lines
from strata.sources.tables import BRONZE_LAYER, GOLD_LAYER, SILVER_LAYER, Warehouse

LOG_LAYER = "_log"
LOG_TABLE = "load_run_log"
ERROR_TABLE = "load_error_log"
REJECTS_LAYER = "rejects"

LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), True),
        T.StructField("layer", T.StringType(), True),
        T.StructField("table_name", T.StringType(), True),
        T.StructField("rows_written", T.LongType(), True),
        T.StructField("seconds", T.LongType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("error_message", T.StringType(), True),
        T.StructField("started_at", T.TimestampNTZType(), True),
        T.StructField("finished_at", T.TimestampNTZType(), True),
    ]
)

# Failed files of bronze loads.  ``error_number`` says what went wrong (see below),
# ``error_state`` how far the file came: 1 delivered, 2 typed.
ERROR_SCHEMA = (
    "run_id string, table_name string, error_message string, error_number int, error_state int, "
    "rows_rejected bigint, first_rejected_line bigint"
)
FILE_MISSING, TOO_MANY_REJECTS, STEP_RAISED = 1, 2, 3

# How each table of a silver load ended.  ``error_state`` is 1 while the step is planned, 2 while it runs.
STEP_TABLE = "silver_load_errors"
STEP_SCHEMA = "run_id string, table_name string, status string, error_message string, error_number int, error_state int"

GOLD_OBJECTS = ["dim_customers", "dim_products", "fact_sales"]


class LoadError(RuntimeError):
    """A load step failed; the message names the layer and table."""


@dataclass
class RunLog:
    """Step timings of one run, appended to the warehouse's run log table."""

    warehouse: Warehouse
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    rows: list[tuple] = field(default_factory=list)
    errors: list[tuple] = field(default_factory=list)
    silver_steps: list[tuple] = field(default_factory=list)

    def record(self, layer: str, table: str | None, rows: int | None, start: float,
               status: str = "ok", error: str | None = None) -> None:
        end = time.time()
        self.rows.append(
            (
                self.run_id, layer, table, rows, None, status, error,
                dt.datetime.fromtimestamp(start), dt.datetime.fromtimestamp(end),
            )
        )

    def record_file_error(self, table: str, start: float, message: str, number: int, state: int,
                          rejected: int = 0, first_rejected: int | None = None) -> None:
        """Log a failed file both as a step and, with its details, as an error."""
        self.record(BRONZE_LAYER, table, 0, start, "failed", message)
        self.errors.append((self.run_id, table, message, number, state, rejected, first_rejected))

    def flush(self) -> None:
        """Append the recorded rows to the log table (earlier runs' rows stay)."""
        if self.rows:
            spark = self.warehouse.spark
            steps = spark.createDataFrame(self.rows, LOG_SCHEMA).withColumn(
                "seconds", seconds_between("started_at", "finished_at")
            )
            self.warehouse.append(LOG_LAYER, LOG_TABLE, steps.select(*LOG_SCHEMA.names))
            self.rows = []
        if self.errors:
            self.warehouse.append(
                LOG_LAYER, ERROR_TABLE, self.warehouse.spark.createDataFrame(self.errors, ERROR_SCHEMA)
            )
            self.errors = []
        if self.silver_steps:
            self.warehouse.append(
                LOG_LAYER, STEP_TABLE, self.warehouse.spark.createDataFrame(self.silver_steps, STEP_SCHEMA)
            )
            self.silver_steps = []


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """All logged steps of all runs."""
    return warehouse.read(LOG_LAYER, LOG_TABLE, LOG_SCHEMA)


def read_error_log(warehouse: Warehouse) -> DataFrame:
    """The failed files of all bronze loads."""
    if not warehouse.exists(LOG_LAYER, ERROR_TABLE):
        return warehouse.spark.createDataFrame([], ERROR_SCHEMA)
    return warehouse.read(LOG_LAYER, ERROR_TABLE)


def read_silver_steps(warehouse: Warehouse) -> DataFrame:
    """How the tables of all silver loads ended."""
    return warehouse.read(LOG_LAYER, STEP_TABLE)


@dataclass
class FileLoad:
    file_name: str
    target_table: str
    rows_loaded: int
    rows_rejected: int
    status: str


def load_bronze(
    lines: DataFrame,
    warehouse: Warehouse,
    max_errors: int = 10,
    log: RunLog | None = None,
) -> list[FileLoad]:
    """Type one delivery of the six source files into the six bronze tables.

    ``lines`` holds ``file_name, line_no, line``.  Per file, all lines are typed
    and written once to a staging folder while their good and rejected counts
    are observed, because whether the table may be replaced is known only
    after typing.  Rejected lines are kept in the ``rejects`` layer with line number
    and reason.  A file with more than ``max_errors`` rejects fails and its
    bronze table keeps its previous contents; otherwise the table is replaced
    by the good lines.  A step that raises is logged as failed as well.
    """
    own_log = log is None
    log = log or RunLog(warehouse)
    results = []
    layer_start = time.time()
    failures = 0
    headers = header_lines(lines)
    for file_name, table in SOURCE_FILES:
        start = time.time()
        schema = BRONZE[table]
        if file_name not in headers:
            failures += 1
            log.record_file_error(table, start, f"{file_name}: not in the delivery", FILE_MISSING, 0)
            results.append(FileLoad(file_name, table, 0, 0, "failed"))
            continue
        bad, first_bad, state = 0, None, 1
        try:
            typed = type_lines(file_lines(lines, file_name, headers[file_name]), schema)
            obs = Observation(f"bronze_{table}_{uuid.uuid4().hex}")
            counted = typed.observe(
                obs,
                F.count_if(F.col("reason").isNull()).alias("good"),
                F.count_if(F.col("reason").isNotNull()).alias("bad"),
                F.min(F.when(F.col("reason").isNotNull(), F.col("line_no"))).alias("first_bad"),
            )
            staged, _ = warehouse.stage(BRONZE_LAYER, table, counted)
            good, bad, first_bad, state = int(obs.get["good"]), int(obs.get["bad"]), obs.get["first_bad"], 2
            warehouse.replace(
                REJECTS_LAYER, table,
                staged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"),
            )
            if bad > max_errors:
                failures += 1
                message = f"{file_name}: {bad} rejected lines exceed max_errors={max_errors}"
                log.record_file_error(table, start, message, TOO_MANY_REJECTS, state, bad, first_bad)
                results.append(FileLoad(file_name, table, 0, bad, "failed"))
            else:
                warehouse.replace(
                    BRONZE_LAYER, table, staged.where(F.col("reason").isNull()).select(*schema.names)
                )
                log.record(BRONZE_LAYER, table, good, start)
                results.append(FileLoad(file_name, table, good, bad, "loaded"))
        except Exception as error:  # any failing step is logged; the other files still load
            failures += 1
            message = f"{file_name}: {error}"[:2000]
            log.record_file_error(table, start, message, STEP_RAISED, state, bad, first_bad)
            results.append(FileLoad(file_name, table, 0, bad, "failed"))
    status = "failed" if failures else "ok"
    error = f"{failures} file(s) failed" if failures else None
    log.record(BRONZE_LAYER, None, None, layer_start, status, error)
    if own_log:
        log.flush()
    return results


@dataclass
class TableLoad:
    table_name: str
    rows_read: int
    rows_written: int


def load_silver(
    bronze: dict[str, DataFrame],
    warehouse: Warehouse,
    as_of: AsOf = None,
    log: RunLog | None = None,
    strict_dates: bool = False,
) -> list[TableLoad]:
    """Rebuild the six silver tables from the six bronze tables.

    Every silver row carries ``as_of`` (default: now) as ``dwh_create_date``.
    Stops at the first failing table: the error is logged and raised, and the
    tables not yet rebuilt keep their contents.
    """
    as_of = as_of or now_as_of()
    own_log = log is None
    log = log or RunLog(warehouse)
    results = []
    layer_start = time.time()
    try:
        for number, table in enumerate(TABLE_ORDER):
            start, state = time.time(), 1
            try:
                obs = Observation(f"silver_in_{table}_{uuid.uuid4().hex}")
                source = bronze[table].observe(obs, F.count(F.lit(1)).alias("rows"))
                options = {"strict_dates": strict_dates} if table == "crm_sales_details" else {}
                cleaned = SILVER_MODELS[table](source, as_of, **options).select(*SILVER[table].names)
                state = 2
                written = warehouse.replace(SILVER_LAYER, table, cleaned)
            except Exception as exc:
                log.record(SILVER_LAYER, table, None, start, "failed", _message(exc))
                log.silver_steps.append((log.run_id, table, "failed", _message(exc), STEP_RAISED, state))
                log.silver_steps += [(log.run_id, t, "not_run", None, None, None) for t in TABLE_ORDER[number + 1 :]]
                raise LoadError(f"silver.{table}: {_message(exc)}") from exc
            log.record(SILVER_LAYER, table, written, start)
            log.silver_steps.append((log.run_id, table, "loaded", None, None, None))
            results.append(TableLoad(table, int(obs.get["rows"]), written))
    except LoadError as exc:
        log.record(SILVER_LAYER, None, None, layer_start, "failed", str(exc))
        if own_log:
            log.flush()
        raise
    log.record(SILVER_LAYER, None, None, layer_start)
    if own_log:
        log.flush()
    return results


def publish_gold(warehouse: Warehouse, log: RunLog | None = None) -> dict[str, int]:
    """Publish ``dim_customers``, ``dim_products`` and ``fact_sales`` from one silver state.

    The dimensions are written first; the fact then takes its surrogate keys from
    the written dimensions, so every non-NULL key in the fact exists in its
    dimension.  Readers turn to the new star in one step once all three tables
    are written; after a failure they go on with the whole former star.
    Returns the row count of each gold table.
    """
    own_log = log is None
    log = log or RunLog(warehouse)
    silver = {t: warehouse.read(SILVER_LAYER, t, SILVER[t]) for t in TABLE_ORDER}
    counts = {}
    layer_start = time.time()
    slot = warehouse.free_slot(GOLD_LAYER)
    steps = [
        ("dim_customers", lambda: G.dim_customers(
            silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])),
        ("dim_products", lambda: G.dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])),
        ("fact_sales", lambda: G.fact_sales(
            silver["crm_sales_details"],
            warehouse.read(GOLD_LAYER, "dim_products", slot=slot),
            warehouse.read(GOLD_LAYER, "dim_customers", slot=slot))),
    ]
    for name, build in steps:
        start = time.time()
        try:
            counts[name] = warehouse.replace(GOLD_LAYER, name, build(), slot)
        except Exception as exc:
            log.record(GOLD_LAYER, name, None, start, "failed", _message(exc))
            log.record(GOLD_LAYER, None, None, layer_start, "failed", _message(exc))
            if own_log:
                log.flush()
            raise LoadError(f"gold.{name}: {_message(exc)}") from exc
        log.record(GOLD_LAYER, name, counts[name], start)
    warehouse.release(GOLD_LAYER, slot)
    log.record(GOLD_LAYER, None, None, layer_start)
    if own_log:
        log.flush()
    return counts


LAYERS = {BRONZE_LAYER: BRONZE, SILVER_LAYER: SILVER, GOLD_LAYER: GOLD}


def publish_schemas(warehouse: Warehouse) -> None:
    """Make the tables of all three layers readable as ``bronze.*``, ``silver.*`` and ``gold.*``."""
    for layer, tables in LAYERS.items():
        for table, schema in tables.items():
            warehouse.publish_view(layer, table, schema)


def describe_schemas(spark: SparkSession) -> DataFrame:
    """What a new session finds in the published schemas: one row per object and column."""
    reader = spark.newSession()
    found = []
    for layer, tables in LAYERS.items():
        for table in tables:
            published = reader.table(f"{layer}.{table}")
            rows = published.count()
            for position, column in enumerate(published.schema, start=1):
                kind = column.dataType.simpleString().upper()
                found.append((layer, table, column.name, position, kind, rows))
    return spark.createDataFrame(
        found,
        "schema_name string, object_name string, column_name string, position int, data_type string, row_count bigint",
    )


def refresh_warehouse(
    lines: DataFrame,
    warehouse: Warehouse,
    as_of: AsOf = None,
    max_errors: int = 10,
    strict_dates: bool = False,
) -> dict[str, int]:
    """Run the whole warehouse: delivery to bronze, bronze to silver, silver to gold.

    If any file fails to load, the run stops before silver, so no silver or gold
    table changes, and ``LoadError`` is raised.  Every step is a full refresh of
    its tables from the layer below, so rerunning after a stop at any step gives
    the same tables as one clean run.  Returns the gold row counts.
    """
    as_of = as_of or now_as_of()
    log = RunLog(warehouse)
    try:
        loads = load_bronze(lines, warehouse, max_errors, log)
        failed = [x.file_name for x in loads if x.status != "loaded"]
        if failed:
            raise LoadError(f"bronze load failed for {', '.join(failed)}; silver and gold unchanged")
        bronze = {t: warehouse.read(BRONZE_LAYER, t, BRONZE[t]) for t in TABLE_ORDER}
        load_silver(bronze, warehouse, as_of, log, strict_dates)
        return publish_gold(warehouse, log)
    finally:
        log.flush()


def _message(exc: BaseException) -> str:
    text = str(exc).strip().splitlines()
    return text[0][:1000] if text else type(exc).__name__


def loads_frame(spark: SparkSession, loads: list[FileLoad]) -> DataFrame:
    schema = "file_name STRING, target_table STRING, rows_loaded BIGINT, rows_rejected BIGINT, status STRING"
    return spark.createDataFrame(
        [(x.file_name, x.target_table, x.rows_loaded, x.rows_rejected, x.status) for x in loads], schema
    )


def table_loads_frame(spark: SparkSession, loads: list[TableLoad]) -> DataFrame:
    schema = "table_name STRING, rows_read BIGINT, rows_written BIGINT"
    return spark.createDataFrame([(x.table_name, x.rows_read, x.rows_written) for x in loads], schema)


def gold_counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    schema = "object_name STRING, row_count BIGINT"
    return spark.createDataFrame([(name, counts[name]) for name in GOLD_OBJECTS], schema)
