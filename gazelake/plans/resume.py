"""Run the main job in batches of sessions, recording progress in a ledger so an interrupted run can resume."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx, when

from gazelake.operators.groups import join_group_stats
from gazelake.operators.markers import log_rows
from gazelake.operators.recording_audits import sample_counts
from gazelake.plans.study import Study
from gazelake.schemas import SESSION_KEYS
from gazelake.scratch import materialize, scratch_scope
from gazelake.settings import StudySettings, require_positive
from gazelake.sources.outputs import Output, Version


class ResumableRun:
    """Publishes the ``combined``, ``baselines`` and ``epochs`` tables of each batch atomically with its
    ``ledger`` rows. A failed batch leaves no visible output, so the next run reprocesses it.
    """

    def __init__(
        self,
        samples: DataFrame,
        trial_log: DataFrame,
        output_folder: str,
        settings: StudySettings = StudySettings(),
    ) -> None:
        self._samples = samples
        self._trial_log = trial_log
        self._settings = settings
        self._output = Output(samples.sparkSession, output_folder)

    def read(self, table: str) -> DataFrame:
        """Read one of the four output tables across all completed batches."""
        return self._output.read_all(table)

    def start(self, waves: int = 8, stop_after: int | None = None) -> None:
        """Process sessions missing from the ledger in about ``waves`` batches, running at most ``stop_after`` if set."""
        require_positive(waves=waves)
        with scratch_scope():
            pending_sessions, last_run_number = self._sessions(), 0
            if self._output.versions():
                ledger = self.read("ledger")
                pending_sessions = pending_sessions.join(
                    ledger, SESSION_KEYS, "left_anti"
                )
                last_run_number = ledger.agg(F.max("finished_in_run")).first()[0] or 0
            pending_sessions = materialize(pending_sessions)
            for batch_filter in self._waves(pending_sessions, waves)[:stop_after]:
                self._run_wave(
                    pending_sessions.where(batch_filter),
                    batch_filter,
                    last_run_number + 1,
                )

    def _sessions(self) -> DataFrame:
        trial_counts = (
            log_rows(self._trial_log, self._settings.log)
            .groupBy(SESSION_KEYS)
            .agg(count("trial").alias("trial_rows"))
        )
        return sample_counts(self._samples).join(trial_counts, SESSION_KEYS, "full")

    def _waves(self, pending_sessions: DataFrame, waves: int) -> list[Column]:
        """Return a session id range predicate per batch. Predicate pushdown lets each batch skip unrelated files."""
        session_id = col("session_id")
        upper_bounds = pending_sessions.agg(
            percentile_approx(session_id, [i / waves for i in range(1, waves + 1)])
        ).first()[0]
        if upper_bounds is None:
            return [] if self._output.versions() else [lit(True)]
        return [
            (lit(True) if lower is None else session_id > lower)
            & (lit(True) if upper is None else session_id <= upper)
            for lower, upper in pairwise([None, *sorted(set(upper_bounds))[:-1], None])
        ]

    def _run_wave(
        self, sessions: DataFrame, batch_filter: Column, run_number: int
    ) -> None:
        with self._output.publish() as version:
            # Samples without a log produce no rows, so filtering the log is enough to skip completed sessions.
            trial_log = join_group_stats(
                self._trial_log, sessions, SESSION_KEYS, "left_semi"
            )
            study = Study.of(
                self._samples.where(batch_filter), trial_log, self._settings
            )

            def write_baselines_and_build_epochs() -> DataFrame:
                return study.using_baselines(
                    version.write("baselines", study.baselines())
                ).epochs()

            version.write_all(
                {"combined": study.combined, "epochs": write_baselines_and_build_epochs}
            )
            version.write(
                "ledger",
                _build_ledger(sessions, version).withColumn(
                    "finished_in_run", lit(run_number)
                ),
            )


def _build_ledger(sessions: DataFrame, version: Version) -> DataFrame:
    count_columns = {
        "combined_rows": "combined",
        "baseline_rows": "baselines",
        "epoch_rows": "epochs",
    }
    for column, table in count_columns.items():
        sessions = sessions.join(
            version.read(table).groupBy(SESSION_KEYS).agg(count("*").alias(column)),
            SESSION_KEYS,
            "left",
        )
    status = (
        when(col("samples") == 0, "no_samples")
        .when(col("trial_rows") == 0, "no_log")
        .when(col("combined_rows") == 0, "not_aligned")
        .when(col("epoch_rows") == 0, "no_epochs")
        .otherwise("done")
    )
    sessions = sessions.fillna(0, ["samples", "trial_rows", *count_columns])
    return sessions.select(
        "session_id", status.alias("status"), "samples", *count_columns
    )
