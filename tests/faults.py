"""Fault injection helpers that simulate a job crashing mid-run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from obsflow.sources.stored import VersionedFolder

INJECTED_FAILURE_MESSAGE = "stopped for the test"


@contextmanager
def stopping_before_commit(folder_suffix: str) -> Iterator[None]:
    """Inject a failure between writing and committing an output, and assert that the block raises it.

    Only outputs whose folder ends with ``folder_suffix`` are affected.
    """
    original_commit = VersionedFolder.commit

    def commit_or_fail(self, *args, **kwargs):
        if self.folder.endswith(folder_suffix):
            raise InterruptedError(INJECTED_FAILURE_MESSAGE)
        original_commit(self, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(VersionedFolder, "commit", commit_or_fail)
        yield
