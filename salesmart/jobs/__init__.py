"""Multi-table jobs: CSV conversion, curated export, warehouse loads, quarantine and upserts."""

from salesmart.jobs.reports import REPORTS, publish_reports, shared_current_facts

__all__ = [
    "REPORTS", "publish_reports", "shared_current_facts"]
