"""Inject a fault at a chosen table write to simulate a cluster failure."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from tillhouse.sources.tables import Table

FAULT_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(
    table_name: str, when: str = "before", occurrence: int = 1
) -> Iterator[None]:
    """Inject a fault 'before' or 'after' the nth write to a table and assert the block raises."""
    original_write = Table._write
    write_counter = count(1)

    def write_with_fault(table: Table, *args, **kwargs):
        if table.spec.name != table_name or next(write_counter) != occurrence:
            return original_write(table, *args, **kwargs)
        if when == "after":
            original_write(table, *args, **kwargs)
        raise RuntimeError(FAULT_MESSAGE)

    with patch.object(Table, "_write", write_with_fault), pytest.raises(
        Exception, match=FAULT_MESSAGE
    ):
        yield
