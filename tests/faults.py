"""Fault injection: fail a job after its data is written but before it is committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from eventimpact.sources import files


@contextmanager
def stop_at_commit(commits_that_succeed: int) -> Iterator[None]:
    """Allow ``commits_that_succeed`` commit marker writes, fail the next, and assert the block raises that error."""
    original_write_marker = files.write_marker
    call_counter = count()

    def write_marker_or_fail(*args):
        if next(call_counter) >= commits_that_succeed:
            raise InterruptedError("stopped by the test")
        original_write_marker(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(files, "write_marker", write_marker_or_fail)
        yield
