"""Test that dashboards and alerts read only committed data and that reports match the released tables."""

from datetime import datetime

import pytest
from moodtape.plans import alerts
from moodtape.queries.refresh_sql import UPSERT_PRICE_CORRECTIONS
from moodtape.schemas import AUDIT_LOG, COMBINED_METRICS
from moodtape.sources.scratch import create_small_dataframe
from tests.builders import collect_sorted_rows


def test_alerts_skip_uncommitted_audits_and_fire_once_for_backdated_audits(
    spark, store, stop_at
):
    def append_audit(month, issue_count):
        with store.change() as transaction:
            audit_rows = [("Rule", 0, issue_count, datetime(2024, month, 1))]
            transaction.append(
                AUDIT_LOG, create_small_dataframe(spark, AUDIT_LOG.schema, audit_rows)
            )

    def run_and_collect_alerts():
        alerts.alert_on_audits(store)
        return collect_sorted_rows(
            store.read(alerts.ALERT_OUTBOX).select(
                "issues_found", "previous_issues", "state"
            )
        )

    stop_at(1)
    with pytest.raises(InterruptedError):
        append_audit(9, 9)
    append_audit(1, 0)
    append_audit(5, 5)
    assert run_and_collect_alerts() == [(5, 0, "new")]
    append_audit(3, 3)
    append_audit(6, 6)
    expected = [(3, 0, "new"), (5, 0, "new"), (6, 5, "ongoing")]
    assert run_and_collect_alerts() == expected
    store.compact(AUDIT_LOG)
    assert run_and_collect_alerts() == expected
