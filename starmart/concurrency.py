"""Submit independent Spark jobs together.

A job that writes several independent tables would otherwise run them one after another,
leaving the cluster idle during each job's start-up and tail. Spark schedules jobs submitted
from several driver threads side by side, so independent writes share the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_together(tasks: dict[str, Callable[[], T]], max_parallel: int = 8) -> dict[str, T]:
    """Run the callables concurrently; return their results by name. The first failure is
    raised after all tasks have finished, so no job is left running unobserved."""
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        errors = [f.exception() for f in futures.values() if f.exception() is not None]
        if errors:
            raise errors[0]
        return {name: f.result() for name, f in futures.items()}
