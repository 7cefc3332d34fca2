"""How often a report computes the ledger from the till feed, by far the largest table."""

from __future__ import annotations

from shelfline.jobs import loading, reporting


def till_reads(report) -> int:
    return report._jdf.queryExecution().optimizedPlan().toString().count("Relation [sale_no#")


def test_blocked_causes_read_the_till_feed_twice(spark, sf_small):
    """Once for the sums of all slices and once for the events beside a blocked line."""
    assert till_reads(reporting.checkout_blocked_causes(spark, sf_small)) == 2


def test_attempt_audit_reads_the_till_feed_for_causes_only(spark, sf_small):
    assert till_reads(reporting.attempt_audit(spark, sf_small)) == 2


def test_last_refresh_is_reported_from_stored_sums(spark, sf_small):
    assert till_reads(reporting.last_sync_changes(spark, sf_small)) == 0


def test_refresh_load_computes_the_ledger_once(spark, sf_small, monkeypatch):
    states = []
    made = reporting.reports.RefreshState
    monkeypatch.setattr(reporting.reports, "RefreshState", lambda *a: states.append(made(*a)) or states[-1])
    reporting.website_refresh_load(spark, sf_small)
    assert [till_reads(x) for s in states for x in (s.all_changes(), s.runs(), s.moves)] == [0, 0, 0]


def test_blocked_detail_reads_the_till_feed_for_causes_only(spark, sf_small):
    assert till_reads(reporting.blocked_detail(spark, sf_small)) == 2


def test_till_lines_are_compared_without_copying_them(spark, sf_small):
    """Copies of a till line are found by a window; an aggregate would copy all values of each line."""
    plan = loading.stage_sale_lines(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and "Aggregate" not in plan
