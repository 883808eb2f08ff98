"""Maintenance jobs for data import, auditing, compaction, archiving and erasure."""

from shelftide.plans.maintenance.archive import history_daily_archive
from shelftide.plans.maintenance.audits import (
    history_chain_audit,
    store_integrity_audit,
)
from shelftide.plans.maintenance.compaction import store_compaction
from shelftide.plans.maintenance.erasure import erasure_sweep_job, user_erasure_job
from shelftide.plans.maintenance.migration import export_merge, store_migration
from shelftide.plans.maintenance.retirement import retired_folders

__all__ = [
    "erasure_sweep_job",
    "export_merge",
    "history_chain_audit",
    "history_daily_archive",
    "retired_folders",
    "store_compaction",
    "store_integrity_audit",
    "store_migration",
    "user_erasure_job",
]
