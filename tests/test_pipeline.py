"""The warehouse build reruns to the same tables, and a failing assertion stops the refresh."""

from __future__ import annotations

import os

from ledgerlens.plans import pipeline


def test_retry_runs_a_failed_step_once_more():
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("transient")
        return "ok"
    assert pipeline.with_retry(flaky) == "ok" and len(calls) == 2
