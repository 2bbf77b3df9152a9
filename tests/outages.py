"""Sink wrappers for injecting write failures."""

import dataclasses
from collections.abc import Container
from itertools import count

from cuffline.sinks.layout import ConsumerSinks


class UnreliableSink:
    """Sink wrapper that raises OSError on the given write attempts, numbered from 1."""

    def __init__(self, sink: object, failing_attempts: Container[int]) -> None:
        self._sink = sink
        self._failing = failing_attempts
        self._attempts = count(1)

    def write(self, *args):
        if (attempt := next(self._attempts)) in self._failing:
            raise OSError(f"attempt {attempt} is refused")
        return self._sink.write(*args)

    def __getattr__(self, name: str):
        return getattr(self._sink, name)


def inject_outages(
    sinks: ConsumerSinks, **failing_attempts: Container[int]
) -> ConsumerSinks:
    wrapped_sinks = {
        name: UnreliableSink(getattr(sinks, name), failing_attempts[name])
        for name in failing_attempts
    }
    return dataclasses.replace(sinks, **wrapped_sinks)
