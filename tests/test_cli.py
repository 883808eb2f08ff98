import pytest

from shelftide import cli
from shelftide.sources.schemas import PRIORITIES_TOPIC
from shelftide.sources.store import Store
from tests.support.compare import collect_tuples
from tests.support.exports import at, message, price_change, request


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.COMMANDS) <= set(capsys.readouterr().out.split())


def test_report_accepts_options_and_writes_output(spark, export, target):
    source = export(
        price_histories=[price_change(day, 1, at(-24 * day)) for day in range(-1, 5)]
    )
    cli.main(
        [
            "daily_price_trend",
            source,
            "--as-of",
            "2025-06-20T03:00+03:00",
            "--days",
            "2",
            "--output",
            target,
        ]
    )
    assert collect_tuples(spark.read.parquet(target), "change_date") == [
        (at(-24).date(),),
        (at(0).date(),),
    ]


def test_job_persists_store_and_cleans_up_scratch_files(
    spark, export, target, new_scratch_entries
):
    create_request = request(
        1, "create_alert", user_id=7, product_id=1, discount_percent=40.0
    )
    source = export(
        users=[{"id": 7}], products=[{"id": 1}], api_requests=[create_request]
    )
    cli.main(["alert_request_job", source, "--target", target])
    assert not new_scratch_entries()
    assert collect_tuples(
        Store(spark, target).read("price_alerts"), "user_id", "discount_percent"
    ) == [(7, 40.0)]


def test_stream_accepts_target_and_batch_limit_and_prints_result(
    spark, export, target, capsys, new_scratch_entries
):
    source = export(
        topic_messages=[message(0, PRIORITIES_TOPIC, {"product_id": "lamp"})]
    )
    source.add(topic_messages=[message(1, PRIORITIES_TOPIC, {"product_id": "sofa"})])
    filter_args = ["--where", "external_id = 'sofa'"]
    cli.main(
        [
            "stream_current_priorities",
            source,
            "--target",
            target,
            "--batch-limit",
            "1",
            *filter_args,
        ]
    )
    stdout = capsys.readouterr().out
    assert "sofa" in stdout and "lamp" not in stdout
    assert Store(spark, target).mark("current_priorities batch") == 1
    assert not new_scratch_entries()
