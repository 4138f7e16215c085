"""Entry point for hourly scheduled runs: sync all sources concurrently and retry failures."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

from tidemark.errors import describe_error
from tidemark.model import Run
from tidemark.plans.scope import Scope
from tidemark.session import submit
from tidemark.sources.source import Source
from tidemark.store import Store
from tidemark.sync.run import RunResult, RunSettings, sync_sources

log = logging.getLogger(__name__)


def sync_with_retries(
    store: Store,
    sources: Sequence[Source],
    settings: RunSettings = RunSettings(),
    run: Run | None = None,
    max_retries: int = 1,
    pause: timedelta = timedelta(minutes=5),
) -> Iterator[RunResult]:
    """Yield the result of the initial sync and of each retry of failed sources, under one run ID.

    Each source is planned, loaded and recorded independently, so a slow source does not block the
    others. A retry covers the entire source and resumes from the saved state. A source that fails
    during planning, e.g. because the state is temporarily unreadable, is reported as unreachable.
    """
    run = run or Run()
    for retry_count in range(max_retries + 1):
        if retry_count:
            time.sleep(pause.total_seconds())
        with ThreadPoolExecutor(max(1, len(sources))) as pool:
            futures = [
                submit(
                    pool, store.spark, _sync_single_source, store, source, settings, run
                )
                for source in sources
            ]
        results = [future.result() for future in futures]
        yield RunResult(
            run.id,
            [source.alias for source in sources],
            [attempt for result in results for attempt in result.attempts],
            {
                alias: reason
                for result in results
                for alias, reason in result.unreachable.items()
            },
        )
        sources = [
            source for source, result in zip(sources, results) if result.exit_code
        ]
        if not sources:
            return


def _sync_single_source(
    store: Store, source: Source, settings: RunSettings, run: Run
) -> RunResult:
    try:
        return sync_sources(store, [source], Scope(source.alias), settings, run)
    except Exception as error:
        reason = describe_error(error)
        log.error("cannot sync %s: %s", source.alias, reason)
        return RunResult(run.id, [source.alias], [], {source.alias: reason})
