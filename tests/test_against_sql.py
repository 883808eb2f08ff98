"""Compare every query that has an exact SQL equivalent with that SQL, on sample, edge-case and empty inputs."""

import pytest

from shelftide import plain_sql
from shelftide.cli import COMMANDS
from shelftide.session import HOT_KEY_ROWS_CONF
from tests.support.awkward import generate_edge_case_tables
from tests.support.background import start_background_checks
from tests.support.compare import assert_matches_sql
from tests.support.exports import Export

COMMANDS_WITH_SQL = [name for name in COMMANDS if name in plain_sql.names()]


@pytest.fixture(scope="module")
def compare_with_sql(request, spark, data_dir, tmp_path_factory):
    hot_key_session = spark.newSession()
    hot_key_session.conf.set(HOT_KEY_ROWS_CONF, "3")
    edge_case_export = Export.create(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(1)
    )
    inputs = {
        "sample_tables": (spark, str(data_dir / "sf0.01")),
        "awkward_rows_with_hot_keys": (hot_key_session, edge_case_export),
        "no_rows": (spark, Export.create(tmp_path_factory.mktemp("empty"))),
    }

    def compare(name, kind):
        session, source = inputs[kind]
        assert_matches_sql(COMMANDS[name](session, source), source, name)

    yield from start_background_checks(request, compare)


@pytest.mark.parametrize("name", COMMANDS_WITH_SQL)
@pytest.mark.parametrize(
    "kind", ["sample_tables", "awkward_rows_with_hot_keys", "no_rows"]
)
def test_query_matches_reference_sql(compare_with_sql, name, kind):
    compare_with_sql(name=name, kind=kind)
