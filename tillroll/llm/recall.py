"""Results by key that a worker remembers between texts, within a bound."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any


class Recall(dict):
    """Results for keys, worked out on first use.

    Once ``size`` keys are held, they become the older generation, and those that are used
    again move to the new one. So at most about twice ``size`` results are held, and common
    keys stay.
    """

    def __init__(self, size: int, work_out: Callable[[list[str]], Iterable[Any]]) -> None:
        super().__init__()
        self._size, self._work_out, self._older = size, work_out, {}

    def prepare(self, keys: set[str]) -> None:
        """Hold a result for each of ``keys``, until the next call."""
        if len(self) > self._size:
            self._older = dict(self)
            self.clear()
        fresh = keys.difference(self)
        again = fresh.intersection(self._older)
        self.update((key, self._older[key]) for key in again)
        if fresh := list(fresh - again):
            self.update(zip(fresh, self._work_out(fresh)))
