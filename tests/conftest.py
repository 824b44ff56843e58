import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from campuslake.session import local_session

    session = local_session("campuslake-tests", cores="*", shuffle_partitions=8)
    scratch = tempfile.mkdtemp(prefix="campuslake-tests-")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("spark.campuslake.output", os.path.join(scratch, "warehouse"))
    yield session


@pytest.fixture(scope="session")
def small_root():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    """Small tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_dir(), "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="campuslake-run-")


@pytest.fixture()
def plan_of(spark, small_root, monkeypatch):
    """The physical plan by which a job computes what it stores, not that of reading it back."""
    from campuslake.plans import layers, queries
    from campuslake.sources.ingest import ingest

    frames, plans = [], []

    def record(rows):
        frames.append(rows)
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows

    write_history = layers.write_history
    monkeypatch.setattr(queries, "_stored", lambda spark, root, table, rows, **options: record(rows))
    monkeypatch.setattr(queries, "_loaded", lambda spark, root, table: record(ingest(spark, root, table)))
    monkeypatch.setattr(layers, "write_history", lambda spark, rows, *rest: write_history(spark, record(rows), *rest))

    def plan(job, physical=True):
        result = getattr(queries, job)(spark, small_root)
        if not plans:
            record(result)
        return plans[0] if physical else frames[0]._jdf.queryExecution().sparkPlan().toString()

    return plan
