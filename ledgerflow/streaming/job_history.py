"""Incrementally update employee job history (SCD Type 2) from a stream of job changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnull, min_by, struct

from ledgerflow.operators import history
from ledgerflow.plans import staff
from ledgerflow.scaling.concurrency import run_concurrently
from ledgerflow.scaling.joins import lookup_join
from ledgerflow.sources.folders import WriteResult
from ledgerflow.sources.schemas import (
    ASSESSED_JOB_CHANGE_SCHEMA,
    COPIED_FIELDS_SCHEMA,
    DATE,
    BOOLEAN,
    JOB_CHANGE_SCHEMA,
    LONG,
    STAFF_SCHEMA,
    TEXT,
    build_schema,
)
from ledgerflow.sources.warehouse import Revision, Warehouse
from ledgerflow.streaming.job import MaintenanceStream
from ledgerflow.streaming.tables import in_key_range

EMPLOYEE_STATE_SCHEMA = build_schema(
    build_schema(empno=LONG, open_rows=LONG, settled_seq=LONG),
    COPIED_FIELDS_SCHEMA,
    open_job=TEXT,
    open_start=DATE,
    latest_day=DATE,
)
TRACKED_CHANGE_SCHEMA = build_schema(
    ASSESSED_JOB_CHANGE_SCHEMA,
    open_rows=LONG,
    settled_seq=LONG,
    latest_day=DATE,
    was_applied=BOOLEAN,
)


class JobHistoryStream(MaintenanceStream):
    """Maintain job history, starting from the latest version of the staff table.

    State is stored per employee, so in-order changes are simply appended. A late change is ordered
    by ``seq`` and can alter the outcome of subsequent changes. Each change therefore stores the
    employee state that preceded it, and only changes from the late one onwards are reassessed.
    Each micro-batch logs the number of versions inserted and retracted, and the number of employees
    whose job changed.
    """

    name = "job_history"
    source = "job_changes"
    table = staff.STAFF_TABLE

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._initial = self.upsert_table("initial", STAFF_SCHEMA, ["empno"])
        self._standings = self.upsert_table(
            "standings", EMPLOYEE_STATE_SCHEMA, ["empno"]
        )
        self._assessed = self.upsert_table("assessed", TRACKED_CHANGE_SCHEMA, ["seq"])

    def seed(self) -> None:
        processed_df = staff.processed_job_changes(self.warehouse, self.base)
        self._initial.seed(lambda: self.base.before)
        self._standings.seed(
            lambda: history.build_employee_states(self._initial.read(), processed_df)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*JOB_CHANGE_SCHEMA.names)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_applied = col("outcome") == history.APPLIED
        was_applied = col("was_applied")
        assessed_batch = self._assessed.upsert(
            batch_id,
            self._assess(self.receive(batch_df, batch_id, "seq", "empno"), batch_id),
            ins_row=count_if(is_applied & ~was_applied),
            upd_row=count_if(is_applied & col("is_first") & ~was_applied),
            del_row=count_if(~is_applied & was_applied),
        )
        run_concurrently(
            self.spark,
            lambda: self._standings.upsert(
                batch_id, history.employee_states_after(assessed_batch.rows)
            ),
            lambda: self.log_batch(batch_id, assessed_batch),
        )

    def result(self) -> DataFrame:
        return history.apply_assessed_changes(
            self._initial.read(), self._assessed.read()
        )

    def store(self, revision: Revision) -> None:
        processed_df = staff.processed_job_changes(self.warehouse, revision)
        unrecorded_df = self._assessed.read().join(processed_df, "seq", "left_anti")
        staff.record_job_changes(self.warehouse, revision, unrecorded_df)
        revision.store(self.result())

    def _assess(self, staged_batch: WriteResult, batch_id: int) -> DataFrame:
        """Compute outcomes for incoming changes and any stored changes they precede or duplicate."""
        min_seq_df = staged_batch.rows.groupBy("empno").agg(F.min("seq").alias("since"))
        recent_df = self._assessed.read(
            batch_id, where=col("seq") >= staged_batch.metrics["seq"][0]
        )
        replay_df = lookup_join(
            recent_df,
            min_seq_df,
            ["empno"],
            "inner",
            dimension_rows=staged_batch.count,
            salt_by=["seq"],
        ).filter(col("seq") >= col("since"))

        current_states_df = self._standings.read(
            batch_id,
            matching=min_seq_df.select("empno"),
            where=in_key_range(staged_batch, "empno"),
        )
        prior_states_df = replay_df.withColumnsRenamed(
            {"old_job": "open_job", "old_start": "open_start"}
        )
        earliest_state = min_by(
            struct(*EMPLOYEE_STATE_SCHEMA.names), struct(isnull("seq"), "seq")
        )
        starting_states_df = (
            current_states_df.unionByName(
                prior_states_df.select(*EMPLOYEE_STATE_SCHEMA.names, "seq"),
                allowMissingColumns=True,
            )
            .groupBy("empno")
            .agg(earliest_state.alias("standing"))
            .select("standing.*")
        )

        def union_with_batch(stored_df: DataFrame) -> DataFrame:
            outcomes_df = stored_df.select(*JOB_CHANGE_SCHEMA.names, "outcome")
            return staged_batch.rows.unionByName(outcomes_df, allowMissingColumns=True)

        was_applied = bool_or(col("outcome").eqNullSafe(history.APPLIED)).alias(
            "was_applied"
        )
        changes_df = (
            union_with_batch(replay_df)
            .groupBy(*JOB_CHANGE_SCHEMA.names)
            .agg(was_applied)
        )
        return history.assess_changes_from_states(
            starting_states_df, changes_df, layout=union_with_batch(recent_df)
        )
