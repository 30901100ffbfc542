"""Rows of a task grouped into requests of bounded size and waiting time."""

from __future__ import annotations

import queue
import threading
import time
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Row

_END = object()


@dataclass(frozen=True)
class RequestLimits:
    """The most rows and bytes of a request, and how long its first row may wait; None for no limit."""

    rows: int | None = None
    size_bytes: int | None = None
    wait_s: float | None = None


def row_bytes(row: Row) -> int:
    """Bytes of a row's columns as text, each with a line end."""
    return sum(len(str(value).encode()) + 1 for value in row if value is not None)


def requests(rows: Iterable[Row], limits: RequestLimits) -> Iterator[list[Row]]:
    """``rows`` in order, in lists that keep to ``limits``.

    A row that alone exceeds the size is a request of its own. Rows are read
    ahead by a thread, so that a request leaves in time even if the next row is
    slow to come; a failure to read them is raised here.
    """
    arriving: queue.Queue = queue.Queue(maxsize=1000)

    def read() -> None:
        try:
            for row in rows:
                arriving.put((row, None))
            arriving.put((_END, None))
        except BaseException as error:
            arriving.put((_END, error))

    threading.Thread(target=read, daemon=True).start()
    request: list[Row] = []
    size, due = 0, None
    while True:
        try:
            row, error = arriving.get(timeout=None if due is None else max(0.0, due - time.monotonic()))
        except queue.Empty:
            yield request
            request, size, due = [], 0, None
            continue
        if error is not None:
            raise error
        if row is _END:
            break
        more = row_bytes(row)
        full = limits.rows is not None and len(request) >= limits.rows
        heavy = limits.size_bytes is not None and size + more > limits.size_bytes
        if request and (full or heavy or (due is not None and time.monotonic() >= due)):
            yield request
            request, size, due = [], 0, None
        if not request and limits.wait_s is not None:
            due = time.monotonic() + limits.wait_s
        request.append(row)
        size += more
    if request:
        yield request
