"""Requests to a store's client keep to their limits."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import Row

from tallyhop.sinks.requests import RequestLimits, requests, row_bytes


def rows(*texts):
    return [Row(line=text) for text in texts]


def test_size_and_rows_are_limited():
    lines = rows(*("é" * (k % 7) for k in range(100)), "x" * 90, "y")
    got = list(requests(lines, RequestLimits(rows=9, size_bytes=60)))
    assert [row for request in got for row in request] == lines
    assert all(len(request) <= 9 for request in got)
    assert all(sum(map(row_bytes, request)) <= 60 or len(request) == 1 for request in got)
    assert len(got) < 25


def test_no_limits_and_no_rows():
    lines = rows("a", "b", "c")
    assert list(requests(lines, RequestLimits())) == [lines]
    assert list(requests([], RequestLimits(rows=1))) == []


def test_a_request_does_not_wait_for_slow_rows():
    def slow():
        for k in range(3):
            yield Row(line=str(k), at=time.monotonic())
            time.sleep(0.5)

    for request in requests(slow(), RequestLimits(wait_s=0.1)):
        assert len(request) == 1
        assert time.monotonic() - request[0].at < 0.4


def test_a_failure_to_read_is_raised():
    def failing():
        yield Row(line="a")
        raise OSError("lost")

    with pytest.raises(OSError, match="lost"):
        list(requests(failing(), RequestLimits()))
