"""Gamified arm compliance.

The gamified app reports a week number and a session number with each game.
A participant's study starts at their first week-1, session-1 game in sheet
order; four study weeks are laid out from it. A week's completed-session
count is the highest session number among its full games (180 turns), joined
by the *reported* week. Each week is then scored against the sessions
expected by now.

Scale notes: every per-participant step is an aggregation (partial, map-side
combined), never a window, so a device that floods the sheet with events
cannot pile its rows into one task. The weekly figures need one scan and one
shuffle: a single aggregation by participant yields the study start and each
study week's highest completed session, and the participant-weeks are
generated from that row; the roll-up reuses the same partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_PROTOCOL, MICROS_PER_DAY, MICROS_PER_WEEK, StudyClock, StudyProtocol
from cohortlens.functions.numbers import round_half_even
from cohortlens.functions.times import add_days, utc_date
from cohortlens.operators.accounts import gamified_account_ok


def gameplay_rows(events: DataFrame, protocol: StudyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """Typed ``Gameplay`` events of real participants (null IDs stay)."""
    return events.filter(
        (F.col("event") == "Gameplay")
        & gamified_account_ok(F.col("id"), protocol.gamified_exclude_ids, protocol.gamified_exclude_substring)
    )


def completed_sessions(gameplay: DataFrame, protocol: StudyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """Full games: exactly ``full_game_turns`` turns."""
    return gameplay.filter(F.col("turns") == F.lit(float(protocol.full_game_turns))).select(
        "sheet_row", "id", "ts", "week", "session"
    )


def short_sessions(gameplay: DataFrame, protocol: StudyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """Games that stopped one or two turns short of a full game, of any age."""
    return gameplay.filter(F.col("turns").isin([float(t) for t in protocol.short_game_turns])).select(
        "sheet_row", "id", "ts", "week", "session", "turns"
    )


def participant_facts(gameplay: DataFrame, protocol: StudyProtocol = DEFAULT_PROTOCOL, also: tuple[Column, ...] = ()) -> DataFrame:
    """One aggregation of the gameplay rows by participant:

    * ``anchor_row`` / ``anchor_ts``: the first week-1, session-1 game by sheet
      row (any turns) and its time; the study starts there;
    * ``sess_1`` .. ``sess_N``: for each study week, the highest session
      number among full games reporting that week (null when there is none);
    * whatever aggregates ``also`` names.

    Every gamified compliance figure derives from this single scan and single
    shuffle. All buffers are primitive (``max``, ``min``, ``min_by``), so it
    is a hash aggregation whose map-side partial step also absorbs a device
    that floods the sheet.
    """
    week, session = F.col("week"), F.col("session")
    full = (F.col("turns") == F.lit(float(protocol.full_game_turns))) & session.isNotNull()
    first = (week == 1.0) & (session == 1.0)
    return gameplay.groupBy("id").agg(
        F.min(F.when(first, F.col("sheet_row"))).alias("anchor_row"),
        # The event time is parsed only for week-1, session-1 games.
        F.min_by(F.when(first, F.col("ts")), F.when(first, F.col("sheet_row"))).alias("anchor_ts"),
        *[F.max(F.when(full & (week == float(w)), session)).alias(f"sess_{w}") for w in range(1, protocol.study_weeks + 1)],
        *also,
    )


def anchors_from_facts(facts: DataFrame) -> DataFrame:
    """``id, sheet_row, start_trial, end_trial`` (start + 7 days) of anchored participants."""
    return facts.filter(F.col("anchor_row").isNotNull()).select(
        "id",
        F.col("anchor_row").alias("sheet_row"),
        F.col("anchor_ts").alias("start_trial"),
        add_days(F.col("anchor_ts"), 7).alias("end_trial"),
    )


def first_anchor_row(gameplay: DataFrame, protocol: StudyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """Each participant's first week-1, session-1 game by sheet row (any turns).

    Only week-1, session-1 games are aggregated (the filter runs before the
    shuffle), with primitive ``min`` / ``min_by`` buffers.
    """
    first = (
        gameplay.filter((F.col("week") == 1.0) & (F.col("session") == 1.0))
        .groupBy("id")
        .agg(F.min("sheet_row").alias("anchor_row"), F.min_by("ts", "sheet_row").alias("anchor_ts"))
    )
    return anchors_from_facts(first)


def week_grid(anchors: DataFrame, protocol: StudyProtocol = DEFAULT_PROTOCOL, carry: tuple[str, ...] = ()) -> DataFrame:
    """Study weeks 1..N per anchored participant: ``id, week, start, end``
    (plus the ``carry`` columns of the anchor row)."""
    return (
        anchors.filter(F.col("start_trial").isNotNull())
        .select("id", "start_trial", *carry, F.explode(F.sequence(F.lit(1), F.lit(protocol.study_weeks))).alias("week"))
        .select(
            "id",
            F.col("week").cast("int").alias("week"),
            add_days(F.col("start_trial"), (F.col("week") - 1) * 7).alias("start"),
            add_days(F.col("start_trial"), F.col("week") * 7).alias("end"),
            *carry,
        )
    )


def max_session_per_week(gameplay: DataFrame, protocol: StudyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """Highest completed session number per participant and reported week
    (rows missing week or session are ignored)."""
    return (
        completed_sessions(gameplay, protocol)
        .filter(F.col("week").isNotNull() & F.col("session").isNotNull())
        .groupBy("id", "week")
        .agg(F.max("session").alias("sess_cnt"))
    )


@dataclass(frozen=True)
class ComplianceReport:
    """The gamified compliance run: active participant-weeks and short games."""

    weeks: DataFrame
    short_sessions: DataFrame


def weekly_compliance(
    gameplay: DataFrame, clock: StudyClock, protocol: StudyProtocol = DEFAULT_PROTOCOL
) -> ComplianceReport:
    """Participant-weeks in the active window, scored at ``clock``.

    ``time_from_start`` is the week's elapsed time in weeks, rounded half-even
    to 2 places, kept when strictly between 0 and ``gamified_active_weeks``;
    ``expect_cnt`` is elapsed days times sessions-per-week / 7 (no cap);
    ``late`` when ``sess_cnt + 1 < expect_cnt``.
    """
    facts = participant_facts(gameplay, protocol)
    weeks_done = F.array(*[F.col(f"sess_{w}") for w in range(1, protocol.study_weeks + 1)])
    anchors = facts.select("id", F.col("anchor_ts").alias("start_trial"), weeks_done.alias("done"))
    grid = week_grid(anchors, protocol, carry=("done",)).select(
        "id", "week", "start", "end", F.coalesce(F.element_at(F.col("done"), F.col("week")), F.lit(0.0)).alias("sess_cnt")
    )
    weeks = _scored(grid, clock, protocol).filter(_active(protocol)).withColumn("late", _late())
    return ComplianceReport(weeks=weeks, short_sessions=short_sessions(gameplay, protocol))


def _scored(grid: DataFrame, clock: StudyClock, protocol: StudyProtocol) -> DataFrame:
    elapsed = clock.micros_since(F.col("start")).cast("double")
    tfs = round_half_even(elapsed / F.lit(float(MICROS_PER_WEEK)), 2)
    expect = round_half_even(elapsed / F.lit(float(MICROS_PER_DAY)) * F.lit(protocol.sessions_per_week / 7), 2)
    return grid.select("*", tfs.alias("time_from_start"), expect.alias("expect_cnt"))


def _active(protocol: StudyProtocol) -> Column:
    return (F.col("time_from_start") > 0) & (F.col("time_from_start") < F.lit(protocol.gamified_active_weeks))


def _late() -> Column:
    return (F.col("sess_cnt") + 1) < F.col("expect_cnt")


def late_weeks(weeks: DataFrame) -> DataFrame:
    """Participant-weeks where sessions done plus one fall short of those expected."""
    return weeks.filter(F.col("late"))


def participant_summary(weeks: DataFrame, protocol: StudyProtocol = DEFAULT_PROTOCOL, also: dict[str, Column] | None = None) -> DataFrame:
    """Roll-up per participant of the active weeks.

    The week with the greatest ``time_from_start`` (lowest week on ties)
    gives ``w``: ``current_week = min(ceil(w), weeks)``, ``expected_sessions =
    min(round(w * spw, 2), spw * weeks)``, ``sessions_behind = round(expected
    - completed, 2)`` and ``start_date`` = that week's start less
    ``current_week - 1`` weeks. ``also`` names further aggregates of the weeks.
    """
    spw = protocol.sessions_per_week
    cap = float(spw * protocol.study_weeks)
    # time_from_start has two decimals and weeks are small, so "greatest time,
    # lowest week on ties" packs into one long; the roll-up stays a hash
    # aggregation with primitive buffers.
    slots = 1 << max(4, (protocol.study_weeks + 1).bit_length())
    key = F.rint(F.col("time_from_start") * F.lit(100.0)).cast("long") * F.lit(slots) + (F.lit(slots - 1) - F.col("week"))
    agg = weeks.groupBy("id").agg(
        F.max(key).alias("top_key"),
        F.max_by("start", key).alias("top_start"),
        F.sum("sess_cnt").alias("total_sessions_completed"),
        *(aggregate.alias(name) for name, aggregate in (also or {}).items()),
    )
    w = F.floor(F.col("top_key") / F.lit(slots)).cast("double") / F.lit(100.0)
    current = F.least(F.ceil(w), F.lit(protocol.study_weeks)).cast("int")
    expected = F.least(round_half_even(w * F.lit(float(spw)), 2), F.lit(cap))
    out = agg.select(
        "id",
        current.alias("current_week"),
        w.alias("weeks_from_start"),
        F.col("total_sessions_completed").cast("double").alias("total_sessions_completed"),
        expected.alias("expected_sessions"),
        F.col("top_start").alias("_start"),
        *(also or ()),
    )
    return out.select(
        "id",
        "current_week",
        "weeks_from_start",
        "total_sessions_completed",
        "expected_sessions",
        round_half_even(F.col("expected_sessions") - F.col("total_sessions_completed"), 2).alias("sessions_behind"),
        F.date_format(utc_date(add_days(F.col("_start"), -(F.col("current_week") - 1) * 7)), "yyyy-MM-dd").alias("start_date"),
        *(also or ()),
    )


def behind_participants(summary: DataFrame, min_sessions_behind: float = 1) -> DataFrame:
    """Participants at least ``min_sessions_behind`` sessions behind."""
    return summary.filter(F.col("sessions_behind") >= F.lit(float(min_sessions_behind)))


def with_status(summary: DataFrame, protocol: StudyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """The participants still in their study weeks, with ``Behind by N`` or ``On Track``
    (``Behind by 0`` can occur for behind below one half)."""
    behind_n = round_half_even(F.col("sessions_behind"), 0).cast("long").cast("string")
    status = F.when(F.col("sessions_behind") > 0, F.concat(F.lit("Behind by "), behind_n)).otherwise(F.lit("On Track"))
    return summary.filter(F.col("current_week") <= protocol.study_weeks).withColumn("status", status)


def gamified_status(summary: DataFrame, protocol: StudyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """Dashboard card: whole-number sessions expected and a status line."""
    spw = protocol.sessions_per_week
    expected = F.least(round_half_even(F.col("weeks_from_start") * F.lit(float(spw)), 0), F.lit(float(spw * protocol.study_weeks)))
    return with_status(summary, protocol).select(
        "id", "current_week", "total_sessions_completed", expected.cast("long").alias("expected"), "status"
    )


def compliance_counters(gameplay: DataFrame, clock: StudyClock, protocol: StudyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """Headline counts of one compliance run, as one row, from a single scan of the games.

    The aggregation by participant also counts short games. Each participant then has a
    row per study week and one for week 0, which stands for the participant, so that short
    games count without any active week. Weeks that aren't active hold nulls, which the
    roll-up passes over.
    """
    short = F.count_if(F.col("turns").isin([float(t) for t in protocol.short_game_turns])).alias("short")
    facts = participant_facts(gameplay, protocol, also=(short,))
    done = F.array(*[F.col(f"sess_{w}") for w in range(1, protocol.study_weeks + 1)])
    each = facts.select("id", "anchor_ts", "short", done.alias("done"), F.explode(F.sequence(F.lit(0), F.lit(protocol.study_weeks))).alias("week"))
    grid = each.select(
        "id", "week", F.when(F.col("week") == 0, F.col("short")).alias("short"),
        F.when(F.col("week") > 0, add_days(F.col("anchor_ts"), (F.col("week") - 1) * 7)).alias("start"),
        F.coalesce(F.get("done", F.col("week") - 1), F.lit(0.0)).alias("sess_cnt"),
    )
    scored = _scored(grid, clock, protocol).withColumn("active", F.coalesce(_active(protocol), F.lit(False)))
    shown = {c: F.when(F.col("active"), F.col(c)) for c in ("start", "sess_cnt", "time_from_start")}
    counts = {"weeks": F.count_if("active"), "late": F.count_if("late"), "short": F.sum("short")}
    per_person = participant_summary(scored.withColumn("late", F.col("active") & _late()).withColumns(shown), protocol, also=counts)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long")
    behind = F.col("sessions_behind")  # null without an active week
    return per_person.agg(
        total("weeks").alias("active_weeks"),
        total("late").alias("late_weeks"),
        total("short").alias("short_sessions"),
        F.count_if(behind.isNotNull()).alias("participants"),
        F.count_if(behind > 0).alias("behind"),
        F.count_if(behind <= 0).alias("on_schedule"),
    )
