"""Test that worker memory is released when a task ends, without affecting its results."""

import pytest

from flightlens.llm import worker_memory


@worker_memory.releasing_memory
def inverses(numbers):
    return (1 / number for number in numbers)


def test_decorator_preserves_results():
    assert list(inverses(iter([1, 2, 4]))) == [1, 0.5, 0.25]


def test_memory_is_released_once_after_last_batch_or_on_failure(monkeypatch):
    events = []
    monkeypatch.setattr(
        worker_memory, "release_free_memory", lambda: events.append("released")
    )
    events.extend(inverses(iter([1, 2])))
    with pytest.raises(ZeroDivisionError):
        events.extend(inverses(iter([4, 0])))
    assert events == [1, 0.5, "released", 0.25, "released"]
