"""Generate alerts from audit results and append them to an outbox table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, trunc

from moodtape.operators.audit_log import distinct_checks, label_alerts
from moodtape.schemas import AUDIT_LOG, Table
from moodtape.sources.scratch import materialize, scratch_scope
from moodtape.sources.store import Change, Store

_CHECK_SCHEMA = "rule_name string, timestamp timestamp_ntz, issues_found bigint"

ALERT_OUTBOX = Table(
    "alert_outbox", f"{_CHECK_SCHEMA}, previous_issues bigint, state string"
)
SEEN_CHECKS = Table("seen_checks", f"{_CHECK_SCHEMA}, date date", by_month=True)
MONTH_END_CHECKS = Table("month_end_checks", SEEN_CHECKS.schema)


def alert_on_audits(store: Store) -> None:
    """Apply ``alert_on_checks`` to the runs committed to the store's audit log since the last call."""
    log, progress = store.read_appended(AUDIT_LOG, "alert_on_audits")
    with scratch_scope(), store.change(progress) as change:
        alert_on_checks(store, log, change)


def alert_on_checks(store: Store, log: DataFrame, change: Change) -> None:
    """Append an alert to ``alert_outbox`` for each failing check in ``log`` that has not been seen before.

    Checks are keyed by rule and timestamp, so a replayed run alerts only once and a backdated run
    is still processed. Each check is compared with the rule's preceding check among those seen so
    far, which is either in the same month or the last of an earlier month. Alerts are never updated.
    """
    join_keys = ["rule_name", "timestamp"]
    checks = materialize(
        distinct_checks(log).withColumn("date", col("timestamp").cast("date"))
    )
    seen_checks = (
        store.read_or_empty(SEEN_CHECKS, near=checks)
        .union(store.read_or_empty(MONTH_END_CHECKS))
        .distinct()
    )
    new_checks = change.append(
        SEEN_CHECKS, checks.join(seen_checks, join_keys, "left_anti")
    ).result()

    known_checks = seen_checks.withColumn("is_new", lit(False)).union(
        new_checks.withColumn("is_new", lit(True))
    )
    latest_check = F.max(struct("timestamp", "issues_found", "date")).alias("last")
    month_end_checks = (
        known_checks.groupBy("rule_name", trunc("date", "month"))
        .agg(latest_check)
        .select("rule_name", "last.*")
    )
    change.replace(MONTH_END_CHECKS, month_end_checks)
    change.append(ALERT_OUTBOX, label_alerts(known_checks).filter("is_new"))
