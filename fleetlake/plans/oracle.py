"""Reference SQL of the queries that have one, by query name."""

from fleetlake.plans import admission as QA
from fleetlake.plans import jobs as QJ
from fleetlake.plans import metrics as QT
from fleetlake.plans import operations as QO

ORACLE_SQL = {
    "admit_files": QA.ADMIT_FILES_SQL,
    "admit_messages": QA.ADMIT_MESSAGES_SQL,
    "tenant_usage": QA.TENANT_USAGE_SQL,
    "admission_outcomes": QA.ADMISSION_OUTCOMES_SQL,
    "ingest_alerts": QT.INGEST_ALERTS_SQL,
    "smoothed_gap": QT.SMOOTHED_GAP_SQL,
    "monitor_snapshot": QT.MONITOR_SNAPSHOT_SQL,
    "clustered_store_export": QJ.CLUSTERED_POSITIONS_SQL,
    "device_reporting_gaps": QO.DEVICE_REPORTING_GAPS_SQL,
    "unusual_hours": QO.UNUSUAL_HOURS_SQL,
    "app_capacity_report": QO.APP_CAPACITY_REPORT_SQL,
    "tenant_daily_volume": QO.TENANT_DAILY_VOLUME_SQL,
    "delivery_audit": QO.DELIVERY_AUDIT_SQL,
}
