"""Run independent table writes as concurrent Spark jobs.

Each write is its own job; submitting them from separate driver threads lets the
scheduler fill idle cores with another table's tasks instead of waiting for the slowest
stage of each table in turn. On a busy cluster it costs nothing: tasks simply queue.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_concurrently(tasks: Mapping[str, Callable[[], T]], max_workers: int = 4) -> dict[str, T]:
    """Call every task (each typically a write followed by a read back) and return their
    results by name; the first failure is raised after all tasks finish."""
    if len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        results, errors = {}, []
        for name, fut in futures.items():
            try:
                results[name] = fut.result()
            except Exception as exc:
                errors.append(exc)
        if errors:
            raise errors[0]
        return results
