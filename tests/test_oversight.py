"""Study-wide reports against plain Python over the same tables and the simpler reports."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from cohortlens.operators import oversight as op
from cohortlens.plans import compliance, documents, followups, oversight, records
from cohortlens.sources import versions
from cohortlens.sources.batches import RECORD_FIELDS, merge_record_batches

NOW = dt.datetime(2026, 6, 30, 12)


@pytest.fixture(params=["sf01", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def rows(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def objects(spark, folder):
    for b in rows(spark, folder, "record_batches"):
        try:
            found = json.loads(b.body)
        except ValueError:
            continue
        if isinstance(found, list):
            yield from ((b, i + 1, {k: o.get(k) or "" for k in RECORD_FIELDS}) for i, o in enumerate(found))


def test_record_batches(spark, folder, tmp_path):
    expected = [(b.batch_id, i, *o.values()) for b, i, o in objects(spark, folder)]
    got = oversight.scan_records_json(spark, folder)
    assert got.columns == ["batch_id", "pos", *RECORD_FIELDS] and sorted(map(tuple, got.collect())) == sorted(expected)
    latest = {}
    for b, i, o in sorted(objects(spark, folder), key=lambda x: (x[0].exported_at, x[0].batch_id, x[1])):
        latest[o["record_id"], o["redcap_event_name"]] = (b.exported_at, o)
    current = {(r.record_id, r.redcap_event_name): r for r in oversight.current_records(spark, folder, str(tmp_path / "t")).collect()}
    assert current.keys() == latest.keys()
    assert all(current[k].exported_at == at and all(current[k][f] == v for f, v in o.items()) for k, (at, o) in latest.items())


def test_merging_in_any_order_and_again_changes_nothing(spark, sf001, tmp_path):
    batches = spark.read.parquet(f"{sf001}/record_batches.parquet")
    tables = []
    for n, parts in enumerate((("true",), ("batch_id % 2 = 0", "batch_id % 2 = 1", "true"), ("batch_id % 2 = 1", "true", "true"))):
        for part in parts:
            table = merge_record_batches(spark, batches.where(part), str(tmp_path / str(n)))
        tables.append(sorted(map(str, table.collect())))
    assert tables[0] == tables[1] == tables[2] and tables[0]
    assert len(list((tmp_path / "2").glob("version=*"))) == 2  # the last merge wrote nothing


def test_a_merge_rewrites_only_the_buckets_it_changes(spark, sf001, tmp_path):
    table = str(tmp_path / "t")
    before_rows = merge_record_batches(spark, spark.read.parquet(f"{sf001}/record_batches.parquet"), table)
    before, one = versions.current_folders(spark, table), before_rows.orderBy("record_id").first()
    # A made-up edit of one known record, a made-up new one, and an old state that changes nothing.
    edits = [(10**9, dt.datetime(2030, 1, 1), [{"record_id": one.record_id, "redcap_event_name": one.redcap_event_name, "guid": "G1"}, {"record_id": "Q1", "redcap_event_name": "x"}]),
             (0, dt.datetime(2000, 1, 1), [{"record_id": r.record_id, "redcap_event_name": r.redcap_event_name} for r in before_rows.limit(200).collect()])]
    batch = spark.createDataFrame([(i, at, json.dumps(found)) for i, at, found in edits], "batch_id long, exported_at timestamp, body string")
    after_rows = merge_record_batches(spark, batch, table)
    after = versions.current_folders(spark, table)
    assert len(before) > 20 and 1 <= sum(before.get(part) != folder for part, folder in after.items()) <= 2
    changed = {(r.record_id, r.guid) for r in after_rows.exceptAll(before_rows).collect()}
    assert changed == {(one.record_id, "G1"), ("Q1", "")} and after_rows.count() == before_rows.count() + 1


def test_state_at_log_entry(spark, folder):
    states = defaultdict(list)
    for b, i, o in sorted(objects(spark, folder), key=lambda x: (x[0].exported_at, x[0].batch_id, x[1])):
        if o["redcap_event_name"] == "eligibility_screen_arm_1":
            states[o["record_id"]].append((b.exported_at, o["phq8score"]))
    expected = Counter()
    for r in rows(spark, folder, "audit_log"):
        try:
            expected[r.log_id, dt.datetime.strptime(r.timestamp[:16], "%Y-%m-%d %H:%M")] += 1
        except ValueError:
            expected[r.log_id, None] += 1
    got = oversight.state_at_log_entry(spark, folder).collect()
    assert Counter((r.log_id, r.log_ts) for r in got) == expected
    for r in got:
        known = [s for s in states[r.record] if r.log_ts and s[0] <= r.log_ts]
        assert (r.exported_at, r.phq8score) == (known[-1] if known else (None, None)) and (r.eligible is None) == (not known)
    current = {r.record_id: r for r in oversight.current_records(spark, folder).where("redcap_event_name = 'eligibility_screen_arm_1'").collect()}
    last = max((at for known in states.values() for at, _ in known), default=NOW)
    late = [r for r in got if r.log_ts and r.log_ts >= last and r.record in current]
    assert all(r.exported_at == current[r.record].exported_at for r in late)


def test_study_flow(spark, folder):
    screened, days = set(), defaultdict(list)
    for r in rows(spark, folder, "record_export"):
        if r.redcap_event_name == "eligibility_screen_arm_1":
            screened.add(r.record_id)
            text = r.interview_date or ""
            try:
                if text[10:11] in ("", " ", "T"):
                    days[r.record_id].append(dt.datetime.strptime(text[:10], "%Y-%m-%d").strftime("%Y-%m"))
            except ValueError:
                pass
    stages = {
        "eligible": {r.record_id for r in records.eligibility_flag(spark, folder).where("eligible").collect()},
        "enrolled": {r.record_id for r in records.enrolled(spark, folder).collect()},
        "started": {r.id for r in compliance.completed_sessions(spark, folder).select("id").distinct().collect()} | {r.subject_id for r in rows(spark, folder, "portal_sessions")},
    }
    tagged = followups.tag_log_events(spark, folder).collect()
    stages |= {t: {r.record for r in tagged if r[t]} for t in ("anchor", "done_w12", "done_w16", "done_w28", "withdrawal")}
    expected = defaultdict(Counter)
    for r in screened:
        month = expected[min(days[r], default="undated")]
        month.update(["screened", *(s for s, who in stages.items() if r in who)])
    got = {r.month: Counter({k: v for k, v in r.asDict().items() if k != "month" and v}) for r in oversight.study_flow(spark, folder).collect()}
    assert got == dict(expected)


def test_training_adherence(spark, folder):
    expected = defaultdict(lambda: [0, 0, 0, 0.0])

    def count(arm, start, week, done):
        if start + dt.timedelta(days=7 * week) <= NOW:
            row = expected[arm, f"{start:%Y-%m}", week]
            for i, v in enumerate((1, done > 0, done >= 4, done)):
                row[i] += v

    best = {(r.id, r.week): r.sess_cnt for r in compliance.max_session_per_week(spark, folder).collect()}
    for r in compliance.week_grid(spark, folder).where("id is not null").collect():
        count("gamified", r.start - dt.timedelta(days=7 * (r.week - 1)), r.week, best.get((r.id, r.week)) or 0.0)
    held = defaultdict(list)
    for r in compliance.typed_sessions(spark, folder).where("subject_id is not null and start_ts is not null").collect():
        if "test" not in r.subject_id.lower():
            held[r.subject_id].append(r)
    for own in held.values():
        start = min(r.start_ts for r in own)
        weeks = Counter((r.start_ts - start).days // 7 + 1 for r in own if r.session is not None)
        for week in range(1, 5):
            count("traditional", start, week, float(weeks[week]))
    got = {tuple(r)[:3]: list(r)[3:] for r in oversight.training_adherence(spark, folder).collect()}
    assert got == dict(expected)


def test_daily_worklist(spark, folder):
    lists = defaultdict(list)
    for r in sorted(oversight.daily_worklist(spark, folder).collect()):
        lists[r.list].append((r.position, r.subject, r.line))
    assert all([p for p, *_ in own] == list(range(1, len(own) + 1)) for own in lists.values())
    due = sorted(followups.upcoming_followups(spark, folder).collect(), key=lambda r: (r.days_until_due, r.record_id, r.follow_up_type))
    assert [s for _, s, _ in lists["followups"]] == [r.record_id for r in due]
    cards = {(r.Participant, f"{r.Follow_Up}: {r.Status}") for r in followups.followup_card(spark, folder).collect()}
    assert {(s, line) for _, s, line in lists["followups"]} == cards
    behind = sorted(compliance.session_compliance(spark, folder).collect(), key=lambda r: (-r.sessions_behind, r.id is None, r.id))
    assert [(s, line) for _, s, line in lists["traditional"]] == [(r.id, r.status) for r in behind]
    games = sorted(compliance.participant_summary(spark, folder).collect(), key=lambda r: (-r.sessions_behind, r.id is None, r.id))
    assert [s for _, s, _ in lists["gamified"]] == [r.id for r in games]
    assert len(lists["appointments"]) == documents.appointment_schedule(spark, folder).count()


def test_enrolled_demographics(spark, folder):
    who = {r.record_id for r in records.enrolled(spark, folder).collect()}
    profile = [r for r in records.demographic_profile(spark, folder).collect() if r.record_id in who]
    sections = defaultdict(list)
    for r in oversight.enrolled_demographics(spark, folder).orderBy("section", "position").collect():
        sections[r.section].append((r.label, r["count"], r.value))
    assert sections["overall"][0] == ("Total Participants", None, str(len(profile)))
    for dimension in ("sex", "race", "ethnicity"):
        counts = Counter(r[dimension] for r in profile if r[dimension] not in (None, "Unknown"))
        assert [x[:2] for x in sections[dimension]] == sorted(counts.items(), key=lambda x: (-x[1], x[0]))
    assert [n for _, n, _ in sections["age_groups"]] == sorted((n for _, n, _ in sections["age_groups"]), reverse=True)


def test_an_empty_cohort_has_a_total_only(spark):
    summary = spark.createDataFrame([("Total Participants", "0")], "Metric string, Value string")
    ages = spark.createDataFrame([("No data", 0, "")], "Category string, Count bigint, Percentage string")
    report = op.demographic_report(summary, ages, ages.selectExpr("'sex' as dimension", "*"))
    assert [tuple(r) for r in report.collect()] == [("overall", 1, "Total Participants", None, "0")]


def test_codebook_check(spark, folder):
    export, fields = rows(spark, folder, "record_export"), rows(spark, folder, "data_dictionary")
    events = {r.redcap_event_name for r in export}
    got = {(r.field_name, r.redcap_event_name): (r.form_name, r.total, r.filled, r.invalid) for r in oversight.codebook_check(spark, folder).collect()}
    expected = {}
    for f in fields:
        for event in events if f.field_name not in ("record_id", "redcap_event_name") else ():
            own = [r.asDict() for r in export if r.redcap_event_name == event]
            codes = {p.split(",")[0].strip() for p in f.select_choices.split("|")} if f.select_choices else None
            if f.field_type == "checkbox":
                filled, codes = [1 for r in own if any(v == "1" for k, v in r.items() if k.startswith(f"{f.field_name}___"))], None
            else:
                filled = [v for r in own if (v := r.get(f.field_name)) not in (None, "", "NA")]
            expected[f.field_name, event] = (f.form_name, len(own), len(filled), None if codes is None else sum(v not in codes for v in filled))
    assert got == expected


def test_filtered_surveys(spark, folder):
    people = {r.subject_id for r in rows(spark, folder, "portal_sessions")}
    wanted = [r for r in records.survey_completions(spark, folder).collect() if r.record_id in people and r.survey_instrument in ("week4_survey", "baseline_survey", "exit_survey")]
    assert sorted(map(str, oversight.survey_completions_filtered(spark, folder).collect())) == sorted(map(str, wanted))
