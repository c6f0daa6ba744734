import os
from pathlib import Path

import pytest

from panelspark.functions import frames
from panelspark.operators import joins
from panelspark.session import build_session


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    # Workers inherit PYTHONPATH and must not be able to import the project through it.
    project_root = Path(__file__).resolve().parents[1]
    python_paths = os.environ.get("PYTHONPATH", "").split(os.pathsep)
    os.environ["PYTHONPATH"] = os.pathsep.join(
        path for path in python_paths if path and Path(path).resolve() != project_root
    )
    session = build_session(
        # Retry failed tasks, as a cluster would, so tests can inject a failure into the first attempt.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Test inputs are too small to amortize the cost of the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.local.dir": str(tmp_path_factory.mktemp("local")),
            # Keep the working directory off the workers' sys.path, since executors have no copy of the package.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            # Use a large UTC offset so tests catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def salted_joins(monkeypatch):
    """Force the plans for tables too large to broadcast, and salt join keys that have more than a few rows."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_CELLS", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 7)
