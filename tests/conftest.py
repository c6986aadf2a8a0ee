import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    store = tmp_path_factory.mktemp("store")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("unitledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("unitledger.store.dir", str(store))
    )
    session = builder.getOrCreate()
    session.conf.set("unitledger.store.dir", str(store))
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def rows(df, *cols):
    """Sorted tuples of the chosen columns, for order-insensitive comparison."""
    cols = cols or tuple(df.columns)
    return sorted([tuple(r[c] for c in cols) for r in df.collect()], key=repr)


def most_rows(df) -> int:
    """The most rows that any step of a query gave out while it ran."""
    df.collect()

    def steps(plan):
        yield plan
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            yield from steps(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            yield from steps(plan.plan())
        for i in range(plan.children().size()):
            yield from steps(plan.children().apply(i))

    counts = [step.metrics().get("numOutputRows") for step in steps(df._jdf.queryExecution().executedPlan())]
    return max(c.get().value() for c in counts if c.isDefined())
