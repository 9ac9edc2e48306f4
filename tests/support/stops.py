"""Fault injection for testing job recovery."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from spendlake.sources.warehouse import Change


@contextmanager
def stopped_after_writing(table: str, times: int = 1) -> Iterator[None]:
    """Inject a failure after `times` writes to `table` and assert that the block raises it."""
    original_append = Change.append_as_partitioned
    write_counter = count(1)

    def append_then_fail(change, table_name, df):
        result = original_append(change, table_name, df)
        if table_name == table and next(write_counter) == times:
            raise InterruptedError("stopped by the test")
        return result

    with (
        patch.object(Change, "append_as_partitioned", append_then_fail),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield
