"""Log the outcome and duration of warehouse jobs and statements."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger(__name__)


@contextmanager
def logged(action: str) -> Iterator[None]:
    """Log the outcome and duration of the wrapped block. Exceptions are logged and re-raised."""
    start_time = time.perf_counter()
    try:
        yield
    except Exception as error:
        log.error(
            "failed after %.3f s: %s: %s",
            time.perf_counter() - start_time,
            action,
            error,
        )
        raise
    log.info("succeeded in %.3f s: %s", time.perf_counter() - start_time, action)
