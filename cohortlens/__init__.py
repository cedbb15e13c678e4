"""cohortlens: Spark-native operations reporting for a two-arm longitudinal study.

The package turns landed study exports (record-system export and audit log,
gameplay sheet, session-portal exports, calendar and form-response documents,
monthly targets) into the tables a study team reviews every day: who is
eligible, how enrollment tracks its plan, who is behind on sessions, which
follow-ups are due, what the cohort looks like and which appointments are
coming up.

Every operator is a lazy ``DataFrame -> DataFrame`` transformation evaluated
at an explicit point in time (:class:`cohortlens.config.StudyClock`), so a
report for a given day is reproducible.
"""

from cohortlens.config import StudyClock, StudyProtocol

__all__ = ["StudyClock", "StudyProtocol"]
