"""Fault injection helper that fails a job after its data is written but before it is committed."""

from contextlib import contextmanager

import pytest

from tillworks.sources.warehouse import Warehouse


@contextmanager
def stopped_before_commit_of(*table_names: str):
    """Make commits to the given tables fail and assert that the enclosed job raises the injected error."""
    original_commit = Warehouse._commit

    def commit_or_fail(warehouse, table, *args):
        if table.name in table_names:
            raise RuntimeError("stopped by the test")
        original_commit(warehouse, table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Warehouse, "_commit", commit_or_fail)
        yield
