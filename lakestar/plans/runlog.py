"""The pipeline run log (PipelineStatus) and reports over it.

The event feed holds ``start`` and ``end`` events in arrival order (``seq``);
repeated deliveries of a seq are identical copies and count once. A start opens
a run whose Id is its seq, provided its names fit the log's columns. An end
closes the newest run of the same factory and pipeline (compared ignoring case
and trailing spaces) that started before it - even one already closed - and the
last such end wins. An end with no earlier run does nothing.

The whole log is built set-wise: a running maximum of start seqs gives each end
its run, and a per-run ``max_by`` keeps the last end.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakestar.functions.conform import fold_key
from lakestar.operators.scan import max_before
from lakestar.sources.extracts import read_table
from lakestar.sources.tables import append_rows
from lakestar.specs import PIPELINE_STATUS

RUN_COLUMNS = PIPELINE_STATUS.column_names
FACTORY_MAX = PIPELINE_STATUS.column("DataFactory").max_length
PIPELINE_MAX = PIPELINE_STATUS.column("Pipeline").max_length
# The close procedure's error parameter holds this many characters.
ERROR_PARAM_LENGTH = 100
# Run events that jobs write about themselves; ``batch_no`` is set where a run loads one batch.
WRITTEN_EVENTS = (
    "seq bigint, event_time timestamp_ntz, data_factory string, pipeline string, kind string, status string, "
    "error string, batch_no int"
)


class RunLog:
    """The run events of jobs that log themselves, appended to the Parquet folder ``path``.

    Events already there stay. One job writes at a time, as events are numbered after the last;
    its threads may share a log.
    """

    def __init__(self, spark: SparkSession, path: str, factory: str):
        self.spark = spark
        self.path = path
        self.factory = factory
        self.writing = threading.Lock()
        self.schema = StructType.fromDDL(WRITTEN_EVENTS)
        self.noted: list[dict] = []
        self.last = self.events().agg(F.max("seq")).first()[0] or 0

    def events(self) -> DataFrame:
        try:
            return self.spark.read.schema(WRITTEN_EVENTS).parquet(self.path)
        except AnalysisException:  # nothing written yet
            return self.spark.createDataFrame([], WRITTEN_EVENTS)

    def note(
        self, pipeline: str, kind: str, status: str | None = None, error: str | None = None, batch_no: int | None = None
    ) -> None:
        """Number an event that happens now; the next write of the log brings it along."""
        with self.writing:
            self.last += 1
            now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
            row = (self.last, now, self.factory, pipeline, kind, status, error, batch_no)
            self.noted.append(dict(zip(self.schema.names, row)))

    def flush(self) -> None:
        """Write the events noted so far."""
        with self.writing:
            if self.noted:
                append_rows(self.spark, self.path, self.noted, self.schema)
                self.noted = []

    def append(
        self, pipeline: str, kind: str, status: str | None = None, error: str | None = None, batch_no: int | None = None
    ) -> None:
        self.note(pipeline, kind, status, error, batch_no)
        self.flush()

    def open(self, runs: list[tuple[str, int | None]]) -> list[AbstractContextManager[Callable[[str], None]]]:
        """Open runs of pipelines, each for a batch, that start together; they are logged before this returns.

        Each closes when the block that enters it ends. It has Failed if the block raises an error,
        or calls the function it is given with a message. Its end is logged with the next write.
        """
        for pipeline, batch_no in runs:
            self.note(pipeline, "start", batch_no=batch_no)
        self.flush()
        return [self._closing(*run) for run in runs]

    @contextmanager
    def _closing(self, pipeline: str, batch_no: int | None) -> Iterator[Callable[[str], None]]:
        errors: list[str] = []
        try:
            yield errors.append
        except BaseException as exc:
            errors.append(str(exc) or type(exc).__name__)
            raise
        finally:
            self.note(pipeline, "end", "Failed" if errors else "Succeeded", "; ".join(errors) or None, batch_no)

    def runs(self) -> DataFrame:
        """PipelineStatus of all logged runs, with the batch each one loaded."""
        events = self.events()
        batches = events.where("kind = 'start'").select(F.col("seq").alias("Id"), "batch_no")
        return build_run_log(events).join(batches, "Id").select("batch_no", *RUN_COLUMNS)


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per seq (repeated deliveries are identical copies)."""
    return events.dropDuplicates(["seq"])


def assign_ends(events: DataFrame) -> DataFrame:
    """Events with ``run_id``: for an end, the run it closes (null if none)."""
    opens = (F.col("kind") == "start") & (F.length("data_factory") <= FACTORY_MAX) & (F.length("pipeline") <= PIPELINE_MAX)
    tagged = events.withColumn("_df", fold_key("data_factory")).withColumn("_pl", fold_key("pipeline")).withColumn(
        "_open", F.when(opens, F.col("seq"))
    )
    scanned = max_before(tagged, ["_df", "_pl"], "seq", "_open", "run_id")
    return scanned.withColumn("run_id", F.when(F.col("kind") == "end", F.col("run_id"))).drop("_df", "_pl")


def build_run_log(events: DataFrame) -> DataFrame:
    """PipelineStatus rows from a deduplicated event table."""
    assigned = assign_ends(events)
    runs = assigned.where(F.col("_open").isNotNull()).select(
        F.col("seq").alias("Id"),
        F.col("data_factory").alias("DataFactory"),
        F.col("pipeline").alias("Pipeline"),
        F.col("event_time").alias("StartTime"),
    )
    last_end = (
        assigned.where(F.col("run_id").isNotNull())
        .groupBy("run_id")
        .agg(F.max_by(F.struct("event_time", "status", "error"), F.col("seq")).alias("_e"))
    )
    return runs.join(last_end, F.col("Id") == F.col("run_id"), "left").select(
        "Id",
        "DataFactory",
        "Pipeline",
        "StartTime",
        F.col("_e.event_time").alias("EndTime"),
        F.col("_e.status").alias("Status"),
        F.substring(F.col("_e.error"), 1, ERROR_PARAM_LENGTH).alias("Error"),
    )


def run_status_log(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Build the PipelineStatus run log from the event feed and write it."""
    from lakestar.session import new_work_dir

    log = build_run_log(distinct_events(read_table(spark, source_dir, "run_events")))
    path = output or new_work_dir(spark, "run-log")
    log.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_run_log(distinct_events(read_table(spark, source_dir, "run_events")))


def seconds_between(start: str, end: str) -> F.Column:
    micros = F.unix_micros(F.col(end).cast("timestamp")) - F.unix_micros(F.col(start).cast("timestamp"))
    return micros / F.lit(1_000_000.0)


def latest_run_per_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest run of every factory and pipeline, and its state."""
    log = _log(spark, source_dir)
    return log.groupBy("DataFactory", "Pipeline").agg(
        F.max_by(F.struct("Id", "StartTime", "EndTime", "Status"), F.col("Id")).alias("_r")
    ).select(
        "DataFactory", "Pipeline", F.col("_r.Id").alias("latest_id"), F.col("_r.StartTime").alias("StartTime"),
        F.col("_r.EndTime").alias("EndTime"), F.col("_r.Status").alias("Status"),
    )


def run_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run counts, outcomes and durations per factory and pipeline."""
    log = _log(spark, source_dir)
    closed = F.col("EndTime").isNotNull()
    duration = F.when(closed, seconds_between("StartTime", "EndTime"))
    status = F.lower("Status")
    return log.groupBy("DataFactory", "Pipeline").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(~closed, 1)).alias("open_runs"),
        F.count(F.when(status == "succeeded", 1)).alias("succeeded"),
        F.count(F.when(status == "failed", 1)).alias("failed"),
        F.avg(duration).alias("avg_seconds"),
        F.max(duration).alias("max_seconds"),
    )


def run_failure_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly share of closed runs that failed, per pipeline."""
    log = _log(spark, source_dir).where(F.col("EndTime").isNotNull())
    return (
        log.groupBy(F.trunc(F.to_date("StartTime"), "month").alias("month"), "Pipeline")
        .agg(F.count(F.lit(1)).alias("closed"), F.count(F.when(F.lower("Status") == "failed", 1)).alias("failed"))
        .withColumn("failure_rate", F.col("failed") / F.col("closed"))
    )


def open_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs never closed, and whether a newer run of the same pipeline exists."""
    log = _log(spark, source_dir)
    newest = log.groupBy("DataFactory", "Pipeline").agg(F.max("Id").alias("_newest"))
    return (
        log.where(F.col("EndTime").isNull())
        .join(newest, ["DataFactory", "Pipeline"])
        .select("Id", "DataFactory", "Pipeline", "StartTime", (F.col("Id") < F.col("_newest")).alias("superseded"))
    )


def overlapping_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs that were still open when the next run of their pipeline started."""
    log = _log(spark, source_dir)
    # The next run is the smallest greater Id: a running maximum over negated Ids.
    flipped = log.withColumn("_neg", -F.col("Id"))
    nxt = max_before(flipped, ["DataFactory", "Pipeline"], "_neg", "_neg", "_next_neg")
    nxt = nxt.withColumn("next_id", -F.col("_next_neg")).where(F.col("next_id").isNotNull())
    starts = log.select(F.col("Id").alias("_nid"), F.col("StartTime").alias("_next_start"))
    joined = nxt.join(starts, F.col("next_id") == F.col("_nid"))
    overlapping = F.col("EndTime").isNull() | (F.col("EndTime") > F.col("_next_start"))
    return joined.where(overlapping).select(
        "Id",
        "next_id",
        "DataFactory",
        "Pipeline",
        F.when(F.col("EndTime").isNotNull(), seconds_between("_next_start", "EndTime")).alias("overlap_seconds"),
    )


def orphan_run_ends(spark: SparkSession, source_dir: str) -> DataFrame:
    """End events that closed nothing because their pipeline had no run yet."""
    assigned = assign_ends(distinct_events(read_table(spark, source_dir, "run_events")))
    return assigned.where((F.col("kind") == "end") & F.col("run_id").isNull()).select(
        "seq", "event_time", "data_factory", "pipeline", "status", "error"
    )


def error_message_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error messages grouped into patterns (digit runs replaced by ``#``)."""
    events = distinct_events(read_table(spark, source_dir, "run_events"))
    errors = events.where((F.col("kind") == "end") & F.col("error").isNotNull())
    return errors.groupBy(F.regexp_replace("error", "[0-9]+", "#").alias("pattern")).agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("data_factory", "pipeline").alias("pipelines"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.max(F.length("error")).cast("int").alias("max_length"),
    )


def factory_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily run starts, ends and failures per data factory."""
    events = distinct_events(read_table(spark, source_dir, "run_events"))
    is_end = F.col("kind") == "end"
    failed = is_end & (F.lower(F.trim("status")) == "failed")
    return events.groupBy(F.to_date("event_time").alias("day"), "data_factory").agg(
        F.count(F.when(F.col("kind") == "start", 1)).alias("starts"),
        F.count(F.when(is_end, 1)).alias("ends"),
        F.count(F.when(failed, 1)).alias("failures"),
    )


def out_of_order_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events whose time is earlier than that of an event that arrived before them."""
    events = distinct_events(read_table(spark, source_dir, "run_events"))
    scanned = max_before(events, [], "seq", "event_time", "max_prior_time")
    return scanned.where(F.col("event_time") < F.col("max_prior_time")).select(
        "seq", "event_time", "max_prior_time", seconds_between("event_time", "max_prior_time").alias("lag_seconds")
    )
