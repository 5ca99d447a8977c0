"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


class SimulatedCrash(RuntimeError):
    pass


@contextmanager
def stopping(owner: object, name: str, after_calls: int = 0) -> Iterator[None]:
    """Patch a function to fail after ``after_calls`` calls and assert that the error propagates."""
    original = getattr(owner, name)
    call_counter = count()

    def call_or_fail(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(owner, name, call_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
