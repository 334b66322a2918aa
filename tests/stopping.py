"""Fault injection for simulating a job crash at a chosen step."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_at(
    owner: type, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Raise ``SimulatedCrash`` before the method's nth call, or after it if ``after`` is set."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_crash(*args: object, **kwargs: object) -> object:
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    with mock.patch.object(owner, method, inject_crash):
        yield
