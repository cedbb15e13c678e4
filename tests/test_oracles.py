"""Every report that has check SQL beside its plan must agree with it,
on the regular tables and on the copy with nulls and repeated keys."""

from __future__ import annotations

import pytest

from cohortlens.plans import compliance, documents, followups, oversight, portal, publish, records, streams, targets
from cohortlens.plans.oracles import load_oracle_sql
from tests.compare import assert_same_rows

PLANS = {}
for module in (compliance, documents, followups, oversight, portal, records, streams, targets):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            PLANS.setdefault(name, fn)
# Reports whose plan function carries a more specific name.
PLANS["normalize_gameplay"] = compliance.gameplay_events
PLANS["publish_reports"] = publish.publish_reports_job

ORACLES = load_oracle_sql()


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_report_matches_check_sql(spark, name, which, request):
    data_dir = request.getfixturevalue(which)
    assert name in PLANS, f"no plan named {name}"
    df = PLANS[name](spark, data_dir)
    n = assert_same_rows(df, data_dir, ORACLES[name])
    if which == "sf01" and name not in ALLOWED_EMPTY:
        assert n > 0, "a report compared on empty output proves nothing"


# Reports that are legitimately empty on the regular tables at the report date.
ALLOWED_EMPTY = {"enrolled_without_dates", "behind_all_arms", "late_weeks", "behind_participants"}
