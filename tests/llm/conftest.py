import pytest

from panelspark.functions import frames


@pytest.fixture
def nothing_is_broadcast(spark, monkeypatch):
    """Disable broadcast joins to force the plans used when document metadata tables are too large to broadcast."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_CELLS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
