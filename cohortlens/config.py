"""Study configuration: the evaluation clock and the protocol constants.

Operators never read the wall clock; they take a :class:`StudyClock`.
Protocol constants (eligibility rules, cadence, milestones, code maps) live
in frozen dataclasses so a different study can override them explicitly.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_WEEK = 7 * MICROS_PER_DAY


@dataclass(frozen=True)
class StudyClock:
    """The instant a report is evaluated at, in UTC.

    ``today`` is the UTC calendar date of ``as_of``.
    """

    as_of: dt.datetime

    @staticmethod
    def parse(text: str) -> "StudyClock":
        """Build a clock from ISO text such as ``2026-06-30 12:00:00`` (read as
        UTC) or ``2026-06-30T07:00:00-05:00`` (converted to UTC)."""
        moment = dt.datetime.fromisoformat(text.strip())
        if moment.tzinfo is None:
            moment = moment.replace(tzinfo=dt.timezone.utc)
        return StudyClock(moment.astimezone(dt.timezone.utc))

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            object.__setattr__(self, "as_of", self.as_of.replace(tzinfo=dt.timezone.utc))

    @property
    def as_of_utc(self) -> dt.datetime:
        return self.as_of.astimezone(dt.timezone.utc)

    @property
    def today(self) -> dt.date:
        return self.as_of_utc.date()

    @property
    def as_of_micros(self) -> int:
        delta = self.as_of_utc - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds

    def as_of_col(self) -> Column:
        """``as_of`` as a TIMESTAMP literal, independent of the session time zone."""
        return F.timestamp_micros(F.lit(self.as_of_micros))

    def today_col(self) -> Column:
        return F.lit(self.today)

    def micros_since(self, ts: Column) -> Column:
        """Microseconds from ``ts`` to ``as_of`` (negative for future instants)."""
        return F.lit(self.as_of_micros) - F.unix_micros(ts)

    def days_ago(self, days: int) -> dt.date:
        return self.today - dt.timedelta(days=days)


# Screening rules: fields that must equal "1", fields that must equal "0",
# and the minimum PHQ-8 score.
REQUIRED_YES = ("r01es_commute", "r01es_local", "r01es_phone", "r01es_computer")
REQUIRED_NO = (
    "r01es_bpd",
    "r01es_psychotherapy",
    "r01es_druguse",
    "medchng",
    "r01es_medstop",
    "r01es_medstart",
)

# Candidate names of the global-ID column, in order of preference.
ID_COLUMN_CANDIDATES = ("guid", "global_unique_identifier", "participant_guid", "unique_id", "study_id")

# Race checkboxes raceid___1 .. raceid___7; the highest ticked box wins.
RACE_LABELS = (
    (1, "American Indian"),
    (2, "Asian"),
    (3, "Black"),
    (4, "Hawaiian"),
    (5, "White"),
    (6, "More than one race"),
    (7, "Unknown"),
)
ETHNICITY_LABELS = (("1", "Hispanic or Latino"), ("2", "Not Hispanic or Latino"))
SEX_LABELS = (("1", "Male"), ("2", "Female"))

# Left-closed age bands [low, high).
AGE_BANDS = (
    ("<18", 0, 18),
    ("18-24", 18, 25),
    ("25-34", 25, 35),
    ("35-44", 35, 45),
    ("45-54", 45, 55),
    ("55+", 55, 100),
)

# Calendar RSVP codes and their display text.
RSVP_LABELS = (("accepted", "Yes"), ("needsAction", "Pending"), ("declined", "No"), ("tentative", "Maybe"))

# Follow-up milestones: label and days after the week-4 anchor visit.
MILESTONES = (("Week 12", 56), ("Week 16", 84), ("Week 28", 168))

# Audit-log tags. Patterns are matched case-insensitively with '.' spanning
# line breaks; anchor and withdrawal look at action and details, the
# completion tags at action only.
ANCHOR_PATTERN = "w4.*acute.*person"
WITHDRAWAL_PATTERN = "reason.*for.*withdrawal"
DONE_PATTERNS = (
    ("done_w12", "Week 12", "w12.*booster.*(remote|person)"),
    ("done_w16", "Week 16", "w16.*follow.*up.*(remote|person)"),
    ("done_w28", "Week 28", "w28.*follow.*up.*(remote|person)"),
)


@dataclass(frozen=True)
class StudyProtocol:
    """Protocol parameters with the study's defaults."""

    screening_event: str = "eligibility_screen_arm_1"
    enrollment_event: str = "week_0_eligibility_arm_1"
    min_phq8: float = 17.0
    sessions_per_week: int = 4
    study_weeks: int = 4
    full_game_turns: int = 180
    short_game_turns: tuple[int, ...] = (178, 179)
    gamified_exclude_ids: tuple[str, ...] = ("123456789", "12345678")
    gamified_exclude_substring: str = "test"
    traditional_exclude_pattern: str = "test"
    traditional_active_weeks: float = 5.0
    gamified_active_weeks: float = 5.0
    audit_lookback_days: int = 200
    followup_days_ahead: int = 14
    record_link_base: str = "https://records.example.org/record?id="
    default_target: int = 15
    default_total: int = 600
    appointment_titles: tuple[str, ...] = ("Focus Training Session", "Clinician Follow-Up Interview")
    followup_title: str = "Clinician Follow-Up Interview"
    calendar_page_size: int = 100
    schedule_days_ahead: int = 7
    local_time_zone: str = "America/Chicago"


DEFAULT_PROTOCOL = StudyProtocol()
