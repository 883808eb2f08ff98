import pytest

from shelftide.llm.frames import BROADCAST_BYTES


@pytest.fixture(scope="session")
def corpus(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark):
    """Run a test once with the default config and once with broadcasting disabled to force shuffle joins."""
    conf_overrides = (
        {BROADCAST_BYTES: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
        if request.param == "shuffle"
        else {}
    )
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield request.param
    for key in conf_overrides:
        spark.conf.unset(key)
