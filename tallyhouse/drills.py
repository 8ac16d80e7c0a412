"""Fault injection for verifying that a job recovers from a crash using only persisted state."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager


class _SimulatedCrash(Exception):
    """Raised to abort a job before it does any further work."""


@contextmanager
def stop_after(*steps: str) -> Iterator[Callable[[str], None]]:
    """Yield a `progress` callback that aborts the enclosed job as soon as it reports one of `steps`."""

    def progress(completed_step: str) -> None:
        if completed_step in steps:
            raise _SimulatedCrash(completed_step)

    try:
        yield progress
    except _SimulatedCrash:
        return
    raise RuntimeError(f"the job reported none of the steps {steps}")
