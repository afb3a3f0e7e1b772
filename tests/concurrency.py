"""Running the cases of a parametrized test side by side.

A job over a few hundred rows spends its time waiting for one small stage after another, so running
several at once makes these tests several times faster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MAX_WORKERS = 6


def submit_test_cases(
    request: pytest.FixtureRequest, run: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """For a module's fixture: start ``run`` with the ``name`` of each selected test using it."""
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_WORKERS)
    yield {name: pool.submit(run, name) for name in dict.fromkeys(names)}
    pool.shutdown(cancel_futures=True)
