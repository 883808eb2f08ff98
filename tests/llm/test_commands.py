import subprocess
import sys

from shelftide import cli
from shelftide.llm import queries
from shelftide.llm.token_files import read_token_documents
from tests.llm.samples import sorted_tuples, read_sample_rows


def test_help_lists_every_operator(pytestconfig):
    help_output = subprocess.check_output(
        [sys.executable, "-m", "shelftide.llm", "--help"], cwd=pytestconfig.rootpath
    )
    assert set(queries.COMMANDS) <= set(help_output.decode().split())


def test_command_keeps_output_and_cleans_up_scratch_files(
    spark, data_dir, tmp_path, monkeypatch, new_scratch_entries
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    input_dir, tokens_dir, index_dir = map(
        str, (data_dir / "sf0.001", tmp_path / "tokens", tmp_path / "index")
    )
    cli.main(
        ["token_file_index", input_dir, "--target", tokens_dir, "--output", index_dir],
        queries.COMMANDS,
    )
    assert not new_scratch_entries()
    index_rows = sorted_tuples(spark.read.parquet(index_dir).collect())
    assert index_rows == sorted_tuples(
        read_token_documents(spark, tokens_dir).collect()
    )
    assert [row[:1] for row in index_rows] == read_sample_rows(
        input_dir, "documents", "doc_id"
    )
