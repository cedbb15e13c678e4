"""Daily rebuild: compute every dashboard report for one date.

Each report is written in its reading order as the ``as_of_date=<date>`` part
of its own table, so a rerun for the same date replaces only that date, also
when the report has become empty. The new rows take the place of the earlier
ones only once all are written, so a failed rerun leaves that date's earlier
report readable (:func:`read_report`). Reports are isolated: a failing one is recorded in
the status table and the others still publish. Row counts come from an
``Observation`` on the written data, not from a second pass. Intermediates
that several reports share are computed once (:class:`SharedInputs`).
"""

from __future__ import annotations

import threading
import traceback
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.config import StudyClock
from cohortlens.operators import demographics, enrollment, gamified, ordering, screening
from cohortlens.operators import targets as tg
from cohortlens.plans import compliance, documents, followups, records, targets
from cohortlens.plans.context import REPORT_CLOCK, prepare, work_root
from cohortlens.sources import versions
from cohortlens.sources.records import detect_id_column
from cohortlens.sources.tables import read_table

ReportFn = Callable[[SparkSession, str, StudyClock], DataFrame]


class SharedInputs:
    """Intermediates several reports derive from, computed once per rebuild.

    Each is a small aggregate (per participant-week, per record, per screening
    row) and is checkpointed to the cluster's checkpoint folder the first time
    a report asks for it, so dependent reports neither rescan nor reshuffle the
    fact tables and a lost executor does not force recomputation from the
    sources. A failure while computing one surfaces in every dependent report.
    """

    def __init__(self, spark: SparkSession, data_dir: str, clock: StudyClock):
        self.spark, self.data_dir, self.clock = spark, data_dir, clock
        self._cache: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}
        self._guard = threading.Lock()

    def _once(self, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        with self._guard:
            lock = self._locks.setdefault(key, threading.Lock())
        with lock:
            if key not in self._cache:
                work_root(self.spark)
                self._cache[key] = build().checkpoint(eager=True)
            return self._cache[key]

    def records(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "record_export")

    def plan(self) -> DataFrame:
        return targets.plan(self.spark, self.data_dir)

    def enrolled(self) -> DataFrame:
        return self._once("enrolled", lambda: enrollment.enrolled_records(self.records(), detect_id_column(self.records().columns)))

    def enrollment_stats(self) -> DataFrame:
        id_field = detect_id_column(self.records().columns)
        return enrollment.enrollment_stats(self.enrolled(), self.clock, id_field)

    def monthly(self) -> DataFrame:
        return enrollment.monthly_enrollment(self.enrolled())

    def screening_stats(self) -> DataFrame:
        return self._once("screening_stats", lambda: screening.weekly_screening_stats(self.records(), self.clock))

    def weeks(self) -> DataFrame:
        return self._once("weeks", lambda: compliance.weekly_compliance(self.spark, self.data_dir, self.clock))

    def summary(self) -> DataFrame:
        return self._once("summary", lambda: gamified.participant_summary(self.weeks()))

    def profile(self) -> DataFrame:
        return self._once("profile", lambda: demographics.demographic_profile(self.records(), self.clock))


REPORTS: dict[str, Callable[[SharedInputs], DataFrame]] = {
    "eligible_participants": lambda s: screening.eligible_participants(s.records(), s.clock),
    "weekly_screening_stats": lambda s: s.screening_stats(),
    "enrollment_stats": lambda s: s.enrollment_stats(),
    "monthly_enrollment": lambda s: s.monthly(),
    "enrollment_progress": lambda s: tg.enrollment_progress(s.spark, s.enrollment_stats(), s.plan(), s.clock),
    "monthly_vs_target": lambda s: tg.monthly_vs_target(s.plan(), s.monthly(), s.clock),
    "screening_vs_target": lambda s: tg.screening_vs_target(s.screening_stats(), s.plan(), s.clock),
    "weekly_compliance": lambda s: s.weeks(),
    "participant_summary": lambda s: s.summary(),
    "gamified_status": lambda s: gamified.gamified_status(s.summary()),
    "session_compliance": lambda s: compliance.session_compliance(s.spark, s.data_dir, s.clock),
    "upcoming_followups": lambda s: followups.upcoming_followups(s.spark, s.data_dir, s.clock),
    "demographic_profile": lambda s: s.profile(),
    "demographic_summary": lambda s: demographics.demographic_summary(s.profile()),
    "survey_completions": lambda s: records.survey_completions(s.spark, s.data_dir),
    "recent_responses": lambda s: documents.recent_responses(s.spark, s.data_dir, s.clock),
    "appointment_schedule": lambda s: documents.appointment_schedule(s.spark, s.data_dir, s.clock),
}


# Reports that staff read from the top.
REPORT_ORDER: dict[str, Callable[[DataFrame], DataFrame]] = {
    "participant_summary": ordering.sort_most_behind,
    "session_compliance": ordering.sort_most_behind,
    "upcoming_followups": ordering.sort_most_urgent,
    "monthly_enrollment": ordering.sort_months_newest_first,
    "appointment_schedule": ordering.sort_appointments,
}


def standalone(fn: ReportFn) -> Callable[[SharedInputs], DataFrame]:
    """Adapt a ``(spark, data_dir, clock)`` report to the rebuild's report table."""
    return lambda s: fn(s.spark, s.data_dir, s.clock)


STATUS_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def run_stamp(clock: StudyClock, zone: str = "America/Chicago") -> str:
    """``as_of`` in the site's zone as ``yyyy-MM-dd hh:mm AM`` plus the zone
    abbreviation, e.g. ``2026-06-30 07:00 AM CDT``."""
    local = clock.as_of_utc.astimezone(ZoneInfo(zone))
    hour12 = local.hour % 12 or 12
    half = "AM" if local.hour < 12 else "PM"
    return f"{local:%Y-%m-%d} {hour12:02d}:{local.minute:02d} {half} {local.tzname()}"


def publish_report(df: DataFrame, path: str, clock: StudyClock) -> int:
    """Write one report as its ``as_of_date`` part and make it current; returns rows written."""
    part, version = f"as_of_date={clock.today.isoformat()}", versions.new_version()
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.parquet(f"{path}/version={version}/{part}")
    versions.switch(df.sparkSession, path, version, [part])
    return int(obs.get["rows"])


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A published report of all dates, with ``as_of_date``."""
    return versions.read_folders(spark, path, versions.current_folders(spark, path).values())


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    out_root: str,
    clock: StudyClock = REPORT_CLOCK,
    reports: dict[str, Callable[[SharedInputs], DataFrame]] | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Compute and write every report for ``clock``'s date under ``out_root``
    and write the status table; returns that date's status rows.

    Up to ``parallelism`` reports are submitted at once (Spark runs jobs from
    several threads side by side), so small reports do not wait on large ones.
    """
    prepare(spark)
    shared = SharedInputs(spark, data_dir, clock)

    def run(item):
        name, fn = item
        try:
            in_order = REPORT_ORDER.get(name, lambda df: df)
            return (name, "ok", publish_report(in_order(fn(shared)), f"{out_root}/{name}", clock), None)
        except Exception as err:
            return (name, "failed", None, "".join(traceback.format_exception_only(err)).strip())

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        statuses = list(pool.map(run, (reports or REPORTS).items()))
    status = spark.createDataFrame(statuses, STATUS_SCHEMA).select(
        "report",
        "status",
        "row_count",
        "error",
        F.lit(run_stamp(clock)).alias("run_stamp"),
    )
    status_path = f"{out_root}/_status"
    publish_report(status.coalesce(1), status_path, clock)
    return (
        read_report(spark, status_path)
        .filter(F.col("as_of_date") == F.lit(clock.today))
        .select("report", "as_of_date", "status", "row_count", "error", "run_stamp")
    )


def publish_reports_job(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """The daily rebuild into the cluster's shared work folder."""
    return publish_reports(spark, data_dir, f"{work_root(spark)}/published_reports", clock)
