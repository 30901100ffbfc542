"""Job settings and the shared checkpoint folder."""

from __future__ import annotations

import pytest

from tallyhop.settings import JobSettings, checkpoint_root, new_run_dir


def test_defaults_are_the_ranking_job():
    s = JobSettings()
    assert (s.window_size_ms, s.window_slide_ms, s.top_n, s.watermark_delay_ms) == (1_800_000, 600_000, 3, 10_000)


@pytest.mark.parametrize(
    "kwargs",
    [dict(window_size_ms=0), dict(window_slide_ms=0), dict(window_size_ms=1_000, window_slide_ms=600), dict(top_n=0)],
)
def test_invalid_settings_are_refused(kwargs):
    with pytest.raises(ValueError):
        JobSettings(**kwargs)


def test_run_dirs_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a.startswith(root) and b.startswith(root) and a != b
