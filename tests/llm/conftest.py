import pytest

from tallyworks.llm import frames
from tallyworks.operators import joins
from tests.support import NO_COALESCE_SETTINGS, temporary_settings


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Force large-table plans: no broadcasts, a low hot-key threshold, no partition coalescing."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    overrides = {
        **NO_COALESCE_SETTINGS,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with temporary_settings(spark, overrides):
        yield
