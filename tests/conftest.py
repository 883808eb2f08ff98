import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelftide.session import HOT_KEY_ROWS_CONF
from shelftide.sources.files import Folder
from tests.support.exports import Export
from tests.support.failures import with_failure_injection

# The tests run thousands of tiny Spark jobs, so query planning and metadata file I/O dominate the runtime.
_FAST_TEST_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "10000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.ui.explainMode": "simple",
}
_FUTURE_STASH_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=_FAST_TEST_SPARK_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # A large, fractional-hour UTC offset exposes any dependency on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", autouse=True)
def stoppable_commits():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish", with_failure_injection(Folder.publish))
        yield


@pytest.fixture
def hot_keys(spark):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    spark.conf.set(HOT_KEY_ROWS_CONF, "3")
    yield
    spark.conf.unset(HOT_KEY_ROWS_CONF)


@pytest.fixture(params=["whole_keys", "hot_keys"])
def either_path(request):
    """Run a test once with the default config and once with :func:`hot_keys`."""
    if request.param == "hot_keys":
        request.getfixturevalue("hot_keys")


@pytest.fixture
def export(tmp_path):
    """Return a factory that builds an export from lists of rows. Omitted tables are empty."""
    return _make_export_factory(tmp_path)


@pytest.fixture
def new_scratch_entries(spark):
    """Return a function that lists the entries added to the checkpoint directory since the test started."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_entries = set(checkpoint_dir.glob("*/*"))
    return lambda: set(checkpoint_dir.glob("*/*")) - initial_entries


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "store")


def pytest_pyfunc_call(pyfuncitem):
    """Run a module's tests concurrently if they share only the SparkSession, as one test leaves most cores idle."""
    if not _is_self_contained(pyfuncitem):
        return None
    if _FUTURE_STASH_KEY not in pyfuncitem.stash:
        module_items = [
            item
            for item in pyfuncitem.session.items
            if item.module is pyfuncitem.module
        ]
        with ThreadPoolExecutor(6) as pool:
            for index, item in enumerate(filter(_is_self_contained, module_items)):
                test_dir = pyfuncitem.funcargs["tmp_path"] / str(index)
                test_dir.mkdir()
                funcargs = pyfuncitem.funcargs | _get_direct_parameters(item)
                funcargs |= {
                    "export": _make_export_factory(test_dir),
                    "target": str(test_dir / "store"),
                }
                item.stash[_FUTURE_STASH_KEY] = pool.submit(
                    item.obj,
                    **{name: funcargs[name] for name in _get_argument_names(item)},
                )
    pyfuncitem.stash[_FUTURE_STASH_KEY].result()
    return True


def _is_self_contained(item):
    return (
        {"export"}
        < _get_argument_names(item) - _get_direct_parameters(item).keys()
        <= {"spark", "export", "target"}
    )


def _get_argument_names(item):
    return set(inspect.signature(item.obj).parameters)


def _get_direct_parameters(item):
    """Return the values from a test's ``parametrize`` marks, excluding those from parametrized fixtures."""
    argnames = {
        name.strip()
        for mark in item.iter_markers("parametrize")
        for name in _parse_argnames(mark.args[0])
    }
    return {name: item.callspec.params[name] for name in argnames}


def _parse_argnames(argnames):
    return argnames.split(",") if isinstance(argnames, str) else argnames


def _make_export_factory(base_dir):
    counter = count()
    return lambda **tables: Export.create(
        base_dir / f"export-{next(counter)}", **tables
    )
