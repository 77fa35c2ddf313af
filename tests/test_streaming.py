"""Streaming jobs end in the same state as their batch counterparts or reference SQL."""

from __future__ import annotations

import os

import pytest

from layerflow.plans import audit
from layerflow.streaming import audit_state
from tests.compare import diff, spark_rows
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_state_equals_batch(spark, folder):
    d = os.path.join(data_root(), folder)
    got, want = spark_rows(audit_state.stream_audit_state(spark, d)), spark_rows(audit.audit_current_state(spark, d))
    assert got == want, diff(got, want)
