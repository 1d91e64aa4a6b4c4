"""Nightly pipeline that loads each feed from its drop folders into its data marts."""

from collections.abc import Mapping
from datetime import date
from functools import partial
from uuid import uuid4

from matricula.plans.feeds import FEEDS
from matricula.plans.fetch import fetch_folder
from matricula.plans.load import Feed, LoadOptions, refuse_if_backdated
from matricula.plans.runs import PipelineRun, Step, StepResult
from matricula.plans.staging import StagingMode
from matricula.session import run_concurrently
from matricula.sources.warehouse import Warehouse


def run_nightly_load(
    warehouse: Warehouse,
    folders: Mapping[str, str],
    day: date,
    *,
    staging: StagingMode = StagingMode.APPEND,
    run_id: str | None = None,
    retries: int = 3,
    retry_delay: float = 600.0,
    options: LoadOptions = LoadOptions(),
    replay: bool = False,
) -> dict[str, list[StepResult]]:
    """Fetch and load the feeds in `folders` concurrently and return the step results per feed.

    Failed steps are retried individually after `retry_delay` seconds. Exhausting the retries stops
    only the affected feed. Pass the `run_id` of an interrupted run to resume it.
    Set `replay` to rerun a past date, ignoring files modified after it.
    """
    run_id = run_id or uuid4().hex

    def run_feed(feed: Feed) -> list[StepResult]:
        def fetch(target: Warehouse, load_date: date) -> None:
            refuse_if_backdated(target, feed, load_date)
            fetch_options = {"run": True, "staging": staging, "replay": replay}
            fetch_folder(
                target, feed.name, folders[feed.name], load_date, **fetch_options
            )

        run = PipelineRun(warehouse, feed.name, day, run_id, retries, retry_delay)
        return run.execute([Step("fetch", "stg", fetch), *feed.steps(options)])

    results = run_concurrently(
        warehouse.spark, (partial(run_feed, FEEDS[name]) for name in folders)
    )
    return dict(zip(folders, results))
