"""Run pipeline steps in order, persisting a run log so that interrupted runs can resume."""

import logging
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import functions as F

from matricula.plans.star import BackdatedRunError, OrphanError
from matricula.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

SUCCEEDED = "succeeded"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class Step:
    """An idempotent pipeline step that reads and writes only persisted tables."""

    name: str
    layer: str
    action: Callable[[Warehouse, date], object]


@dataclass(frozen=True)
class StepResult:
    step: str
    layer: str
    status: str
    attempts: int = 0
    seconds: float = 0.0
    error: Exception | None = None


def raise_first_error(results: Iterable[StepResult]) -> None:
    for result in results:
        if result.error:
            raise result.error


def get_run_log_table(warehouse: Warehouse, feed: str) -> Table:
    """Return the log of step attempts: run, date, step, layer, status, duration and error."""
    return warehouse.table(f"{feed}/run_log")


@dataclass(frozen=True)
class PipelineRun:
    """A single run of a feed. Restarting with the same `run_id` skips completed steps."""

    warehouse: Warehouse
    feed: str
    day: date
    run_id: str
    retries: int = 0
    retry_delay: float = 0.0

    def execute(self, steps: Iterable[Step]) -> list[StepResult]:
        """Run the steps in order, and stop at the first that still fails after its retries."""
        completed_steps = self._finished_steps()
        results = []
        for step in steps:
            is_completed = step.name in completed_steps
            results.append(
                StepResult(step.name, step.layer, SKIPPED)
                if is_completed
                else self._run(step)
            )
            if results[-1].error:
                break
        return results

    def _finished_steps(self) -> set[str]:
        run_log_df = get_run_log_table(self.warehouse, self.feed).read_if_exists()
        if run_log_df is None:
            return set()
        succeeded_df = run_log_df.filter(
            (F.col("run_id") == self.run_id) & (F.col("status") == SUCCEEDED)
        )
        return set(succeeded_df.agg(F.collect_set("step")).first()[0])

    def _run(self, step: Step) -> StepResult:
        result = self._attempt(step, 1)
        while result.error and result.attempts <= self.retries:
            if isinstance(result.error, BackdatedRunError | OrphanError):
                break
            time.sleep(self.retry_delay)
            result = self._attempt(step, result.attempts + 1)
        return result

    def _attempt(self, step: Step, attempt: int) -> StepResult:
        start_time = time.monotonic()
        status, error = SUCCEEDED, None
        try:
            step.action(self.warehouse, self.day)
        except Exception as exc:
            log.exception(
                "%s: attempt %d at step %s failed", self.feed, attempt, step.name
            )
            status, error = FAILED, exc
        elapsed_seconds = time.monotonic() - start_time
        log.info(
            "%s: step %s %s in %.1f s", self.feed, step.name, status, elapsed_seconds
        )
        result = StepResult(
            step.name, step.layer, status, attempt, elapsed_seconds, error
        )
        self._record(result)
        return result

    def _record(self, result: StepResult) -> None:
        error_message = (
            result.error and f"{type(result.error).__name__}: {result.error}"
        )
        entry_df = self.warehouse.spark.range(1, numPartitions=1).select(
            F.lit(self.run_id).alias("run_id"),
            F.lit(self.day).alias("run_date"),
            F.lit(result.step).alias("step"),
            F.lit(result.layer).alias("layer"),
            F.lit(result.status).alias("status"),
            F.lit(result.attempts).alias("attempt"),
            F.lit(result.seconds).alias("seconds"),
            F.lit(error_message).cast("string").alias("error"),
            F.current_timestamp().alias("ended_at"),
        )
        get_run_log_table(self.warehouse, self.feed).append(entry_df)
