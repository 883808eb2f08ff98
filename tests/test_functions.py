import json as python_json
import random
from datetime import date, datetime, timedelta, timezone
from urllib.parse import quote_plus

from pyspark.sql import functions as F

from shelftide.functions import json, times
from shelftide.functions.text import (
    format_fixed_point,
    price_drop_message,
    parse_int_param,
    attribute_value_key,
)
from shelftide.sources.schemas import BODY_SCHEMAS, PAYLOAD_SCHEMAS, UPDATES_TOPIC
from tests.support.compare import collect_records, collect_tuples
from tests.support.frames import make_df

# This local time falls in a DST gap in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 123456)


def decoded(spark, texts, schema):
    df = json.decode(
        make_df(spark, "text string", [(text,) for text in texts]), "text", schema
    )
    return {row["text"]: row for row in collect_records(df)}


def test_decode_accepts_only_a_single_object_matching_the_schema(spark):
    # Synthetic, intentionally invalid payloads.
    invalid = [
        None,
        "",
        " ",
        "null",
        "7",
        "[]",
        '[{"id": "a"}]',
        '{"id": "a"',
        "{'id': 'a'}",
        "<html>",
        '{"rating": NaN}',
    ]
    invalid += [
        '{"rating": "4.5"}',
        '{"ratingCount": 2.0}',
        '{"isInStock": 1}',
        '{"images": {}}',
        '{"images": [3]}',
    ]
    invalid += [
        '{"id": "a", "variants": [{"id": "v"}, {"attributes": "none"}], "name": "n"}'
    ]
    valid = [
        "{}",
        ' {"rating": 4, "unknown": [{"x": 1}]}',
        '{"id": null, "images": [null], "variants": null}',
    ]
    rows = decoded(spark, invalid + valid, BODY_SCHEMAS["product"])
    assert {text for text, row in rows.items() if row["decodes"]} == set(valid)


def test_missing_and_null_fields_default_to_empty_values_recursively(spark):
    text = '{"name": null, "images": [null], "variants": [{"attributes": [{}]}]}'
    row = decoded(spark, [text], BODY_SCHEMAS["product"])[text]
    assert (row["id"], row["name"], row["rating"], row["isInStock"], row["videos"]) == (
        "",
        "",
        0.0,
        False,
        [],
    )
    assert row["images"] == [{"id": "", "url": "", "isMain": False}]
    assert row["variants"][0]["attributes"] == [{"name": "", "id": "", "value": ""}]


def test_root_category_keeps_null_parent_id(spark):
    (row,) = decoded(
        spark,
        ['{"categories": [{"parentId": null}, {"parentId": 0}]}'],
        BODY_SCHEMAS["categories"],
    ).values()
    assert [category["parentId"] for category in row["categories"]] == [None, 0]


def test_timestamps_must_be_rfc_3339_and_are_converted_to_utc(spark):
    timestamps = [
        "2025-06-30T15:00:00.5+03:00",
        "2025-06-30",
        "2025-13-01T00:00:00Z",
        "",
        True,
        None,
    ]
    texts = [python_json.dumps({"last_updated": timestamp}) for timestamp in timestamps]
    rows = decoded(spark, texts, PAYLOAD_SCHEMAS[UPDATES_TOPIC])
    assert [rows[text]["decodes"] for text in texts] == [
        True,
        False,
        False,
        False,
        False,
        True,
    ]
    assert rows[texts[0]]["last_updated"] == datetime(2025, 6, 30, 12, 0, 0, 500000)


def test_encode_preserves_all_fields_and_microsecond_precision(spark):
    df = make_df(
        spark,
        "name string, url string, time timestamp_ntz",
        [('"a"\n\U0001f9fa', None, DST_GAP_TIMESTAMP)],
    )
    [(text,)] = collect_tuples(df, json.encode("name", "url", "time"))
    assert python_json.loads(text) == {
        "name": '"a"\n\U0001f9fa',
        "url": None,
        "time": "2025-03-09T02:30:00.123456Z",
    }


def test_attribute_value_keys_are_url_encoded(spark):
    values = ["", "a b*~", "%7E", "café \U0001f9fa", "".join(map(chr, range(1, 128)))]
    df = make_df(spark, "value string", [(value,) for value in values])
    keys = collect_tuples(df, "value", attribute_value_key(F.lit("7"), F.col("value")))
    assert dict(keys) == {value: "7-" + quote_plus(value) for value in values}


def test_format_fixed_point_matches_printf(spark):
    rng = random.Random(0)
    numbers = [
        7.25,
        0.125,
        2.675,
        0.005,
        -0.0,
        -0.001,
        1e21,
        1234567890123456.75,
        -8796093022208.998,
    ]
    numbers += [step / 1000 for step in range(0, 3000, 5)] + [
        rng.uniform(-1, 1) * 10**power for power in range(19)
    ]
    numbers += [
        1e23,
        2.0**63,
        -(2.0**63),
        2.0**63 - 1024,
        2.0**100,
        -1.2345e150,
        1.7976931348623157e308,
    ]
    df = make_df(spark, "i int, number double", list(enumerate(numbers)))
    formatted = collect_tuples(
        df,
        "i",
        *(
            format_fixed_point(F.col("number"), decimals).alias(f"{decimals}")
            for decimals in (2, 1)
        ),
    )
    assert formatted == [
        (i, f"{number:.2f}", f"{number:.1f}") for i, number in enumerate(numbers)
    ]


def test_price_drop_message_includes_product_name_verbatim(spark):
    schema = "product_name string, new_price double, previous_price double, discount_percent double"
    [(text,)] = collect_tuples(
        make_df(spark, schema, [("100%s wool", 1299.5, 1400.0, 7.25)]),
        price_drop_message(),
    )
    assert (
        text
        == "Price drop alert: 100%s wool is now 1299.50 (was 1400.00, 7.2% discount)"
    )


def test_parse_int_param_accepts_only_integers_up_to_nine_digits(spark):
    expected = {"7": 7, "+3": 3, "-3": -3, "05": 5, "999999999": 999999999}
    expected |= dict.fromkeys(
        [None, "", " 5", "5\n", "2.5", "ten", "1234567890", "٥"], 0
    )
    df = make_df(spark, "text string", [(text,) for text in expected])
    assert dict(collect_tuples(df, "text", parse_int_param("text"))) == expected


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    time_col = F.col("time")
    df = make_df(spark, "time timestamp_ntz", [(DST_GAP_TIMESTAMP,)])
    noon_in_utc = datetime(2025, 3, 9, 15, tzinfo=timezone(timedelta(hours=3)))
    assert collect_tuples(
        df,
        times.hour_start("time"),
        times.truncate_to_week("time"),
        times.to_utc_ntz(times.to_zoned_timestamp(time_col)),
        times.seconds_between(time_col, times.timestamp_lit(noon_in_utc)),
    ) == [(datetime(2025, 3, 9, 2), date(2025, 3, 3), DST_GAP_TIMESTAMP, 34199.876544)]
