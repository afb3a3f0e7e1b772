"""A guard against resuming from state that means something else."""

from __future__ import annotations

import inspect
import json
from collections.abc import Callable
from functools import wraps
from typing import ParamSpec

from tillstream.sources.files import FilePath
from tillstream.streaming.output import Output

Parameters = ParamSpec("Parameters")


def resumable(
    *fixed: str,
) -> Callable[[Callable[Parameters, Output]], Callable[Parameters, Output]]:
    """Tie a job's output folder to that job and to the values of its ``fixed`` parameters.

    What a job keeps between runs, such as window numbers, only makes sense with the parameters it
    was made with. Going on with others would give wrong results and no sign of it.
    """

    def guard(job: Callable[Parameters, Output]) -> Callable[Parameters, Output]:
        @wraps(job)
        def guarded(*args: Parameters.args, **kwargs: Parameters.kwargs) -> Output:
            call = inspect.signature(job).bind(*args, **kwargs)
            call.apply_defaults()
            given = call.arguments
            asked = json.dumps(
                {"job": job.__name__, **{name: str(given[name]) for name in fixed}}
            )
            record = (
                FilePath(given["spark"], given["output"]) / "_checkpoint" / "job.json"
            )
            record.write_text_once(asked)
            if (recorded := record.read_text()) != asked:
                raise ValueError(
                    f"{given['output']} belongs to {recorded}, not to {asked}"
                )
            return job(*args, **kwargs)

        return guarded

    return guard
