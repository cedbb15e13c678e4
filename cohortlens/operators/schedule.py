"""The coming week's appointments from the study calendars."""

from __future__ import annotations

import datetime as dt
import re
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_PROTOCOL, RSVP_LABELS, StudyClock, StudyProtocol
from cohortlens.functions.numbers import strip_ws
from cohortlens.functions.text import recode
from cohortlens.functions.times import iso_instant, utc_date, utc_midnight, utc_text, wall_time


def start_instant():
    """Event start: ``start.dateTime`` with its offset (UTC when bare), else
    ``start.date`` at 00:00 UTC."""
    return F.coalesce(
        F.when(F.col("start_date_time").isNotNull(), iso_instant(F.col("start_date_time"))),
        F.when(F.col("start_date_time").isNull(), utc_midnight(F.try_to_date(F.col("start_date"), "yyyy-MM-dd"))),
    )


def scan_calendar_events(events: DataFrame, clock: StudyClock, protocol: StudyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """Events starting in ``[today 00:00Z, today+N 23:59:59Z]``, then at most a
    page (``calendar_page_size``) per calendar in source order."""
    lo = dt.datetime.combine(clock.today, dt.time(0, 0, 0), tzinfo=dt.timezone.utc)
    hi = dt.datetime.combine(clock.today + dt.timedelta(days=protocol.schedule_days_ahead), dt.time(23, 59, 59), tzinfo=dt.timezone.utc)
    timed = events.withColumn("start_ts", start_instant()).filter(
        F.unix_micros("start_ts").between(F.lit(int(lo.timestamp()) * 1_000_000), F.lit(int(hi.timestamp()) * 1_000_000))
    )
    # Top-N per calendar: Spark plans this as a group limit applied before the shuffle.
    w = Window.partitionBy("calendar_id").orderBy("source_pos", "fetch_id", "item_pos")
    return timed.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= protocol.calendar_page_size).drop("_n")


def filter_appointments(events: DataFrame, protocol: StudyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """Participant sessions: the title holds one of the study's session titles, in any case."""
    cond = None
    for title in protocol.appointment_titles:
        c = F.lower(F.col("summary")).contains(title.lower())
        cond = c if cond is None else (cond | c)
    return events.filter(F.coalesce(cond, F.lit(False)))


def clinician_map(staff: DataFrame) -> DataFrame:
    """Clinicians' e-mail to the first word of their display name."""
    return staff.filter(F.col("role") == "clinician").select(
        F.col("email"), F.regexp_extract(F.col("display_name"), r"^\s*(\S*)", 1).alias("first_name")
    )


def _rsvp_label(status):
    return F.coalesce(recode(status, RSVP_LABELS, None), F.lit(""))


def with_attendees(events: DataFrame, staff: DataFrame) -> DataFrame:
    """Adds ``clinician`` (the last attendee who is a clinician) and
    ``participant_accepted`` (the RSVP of the last other attendee with an
    e-mail; missing status gives ``''``) to each event row.

    Attendees are matched to the clinicians by e-mail and folded back per event.
    """
    clinicians = clinician_map(staff).dropDuplicates(["email"])
    resolved = _resolve_by_join(events.select("fetch_id", "item_pos", "attendees"), clinicians)
    return events.join(resolved, ["fetch_id", "item_pos"], "left").withColumn(
        "participant_accepted", F.coalesce(F.col("participant_accepted"), F.lit(""))
    )


def resolve_attendees(events: DataFrame, staff: DataFrame) -> DataFrame:
    """Per event: ``fetch_id, item_pos, clinician, participant_accepted``
    (see :func:`with_attendees`)."""
    return with_attendees(events, staff).select("fetch_id", "item_pos", "clinician", "participant_accepted")


def _resolve_by_join(events: DataFrame, clinicians: DataFrame) -> DataFrame:
    att = events.select("fetch_id", "item_pos", F.posexplode_outer("attendees").alias("apos", "a")).select(
        "fetch_id", "item_pos", "apos", F.col("a.email").alias("email"), F.col("a.responseStatus").alias("rsvp")
    )
    matched = att.join(clinicians.withColumn("known", F.lit(True)), "email", "left")
    is_clin = F.col("email").isNotNull() & F.col("known").isNotNull()
    is_other = F.col("email").isNotNull() & F.col("known").isNull()
    folded = matched.groupBy("fetch_id", "item_pos").agg(
        F.max(F.when(is_clin, F.struct("apos", "first_name"))).alias("c"),
        F.max(F.when(is_other, F.struct("apos", _rsvp_label(F.col("rsvp")).alias("r")))).alias("p"),
    )
    return folded.select(
        "fetch_id",
        "item_pos",
        F.col("c.first_name").alias("clinician"),
        F.coalesce(F.col("p.r"), F.lit("")).alias("participant_accepted"),
    )


def appointment_schedule(appointments: DataFrame, clock: StudyClock, protocol: StudyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """Readable appointment rows: ``Time, Event, Clinician, Session,
    Participant_Accepted, SortDate, IsToday``.

    ``appointments`` carry the attendee columns of :func:`with_attendees`.
    Timed events use the wall time of ``start.dateTime`` (offset ignored)
    against the study site's local date; all-day events use the UTC date.
    """
    f = protocol.followup_title
    local_today = clock.as_of_utc.astimezone(ZoneInfo(protocol.local_time_zone)).date()
    joined = appointments
    timed = F.col("start_date_time").isNotNull()
    w = wall_time(F.col("start_date_time"))
    all_day = F.try_to_date(F.col("start_date"), "yyyy-MM-dd")
    sort_ts = F.when(timed, w).otherwise(utc_midnight(all_day))
    day = F.when(timed, utc_date(w)).otherwise(all_day)
    ref = F.when(timed, F.lit(local_today)).otherwise(F.lit(clock.today))
    delta = F.datediff(day, ref)
    clock_text = F.when(timed, utc_text(w, "hh:mm a")).otherwise(F.lit("(All Day)"))
    when_text = (
        F.when(delta == 0, F.concat(F.lit("Today "), clock_text))
        .when(delta == 1, F.concat(F.lit("Tomorrow "), clock_text))
        .otherwise(F.concat(F.date_format(day, "EEE MM/dd"), F.lit(" "), clock_text))
    )
    title_name = strip_ws(F.regexp_extract(F.col("summary"), r"(?s).*" + re.escape(f) + r":(.*)$", 1))
    clinician = F.coalesce(F.col("clinician"), F.when(title_name != "", title_name), F.lit("TBD"))
    event_kind = strip_ws(F.regexp_extract(F.col("description"), r"Which Session Event\?:\s*([^<\r\n]*)", 1))
    session = F.when(
        F.coalesce(F.col("summary").contains(f), F.lit(False)),
        F.coalesce(F.when(event_kind != "", event_kind), F.lit("Follow-Up Interview")),
    ).otherwise(F.lit("Screening"))
    return (
        joined.withColumn("_sort", sort_ts)
        .filter(F.col("_sort").isNotNull())
        .select(
            "fetch_id",
            "item_pos",
            when_text.alias("Time"),
            F.col("summary").alias("Event"),
            clinician.alias("Clinician"),
            session.alias("Session"),
            F.coalesce(F.col("participant_accepted"), F.lit("")).alias("Participant_Accepted"),
            F.col("_sort").alias("SortDate"),
            (delta == 0).alias("IsToday"),
        )
    )


