"""Feed parsing tests. All payloads are synthetic, and many are deliberately malformed."""

import json
from datetime import date
from decimal import Decimal

import pytest

from flightlens.operators.cleaning import (
    clean_flight_records,
    from_documents,
    to_documents,
)
from flightlens.operators.quality import audit_board_payloads, audit_forecast_payloads
from flightlens.schemas import EXTRACT_RECORD_SCHEMA
from flightlens.sources.board import flatten_board, live_board
from flightlens.sources.extracts import (
    parse_csv_records,
    parse_extract_records,
    json_records,
    read_flights_csv,
)
from flightlens.sources.forecast import flatten_forecast, live_forecast
from flightlens.sources.observations import flatten_observations
from flightlens.sources.status import flatten_status
from tests.building import utc_time, make_df, poll, values

BOARD_PAYLOAD = json.dumps(
    {"departures": [{"number": "X1 1"}], "arrivals": [{"number": "X1 2"}]}
)
INVALID_BOARD_PAYLOADS = [
    None,
    "",
    "null",
    BOARD_PAYLOAD[:-1],
    BOARD_PAYLOAD[:-9],
    BOARD_PAYLOAD + " and more",
    BOARD_PAYLOAD + "}",
    BOARD_PAYLOAD + BOARD_PAYLOAD,
    BOARD_PAYLOAD + ',"arrivals":[]',
    BOARD_PAYLOAD + ',"closed":true}',
    BOARD_PAYLOAD + '],"more":[1',
    f"{BOARD_PAYLOAD},{BOARD_PAYLOAD}",
    f"[{BOARD_PAYLOAD}]",
    BOARD_PAYLOAD.replace('"', "'"),
    BOARD_PAYLOAD.replace('"X1 2"', "NaN"),
    BOARD_PAYLOAD.replace('"X1 2"', "tru"),
]


def make_extracts(spark, *extracts: dict):
    rows = [
        {"extract_id": n, "received_at": utc_time("12:00")} | extract
        for n, extract in enumerate(extracts)
    ]
    return make_df(spark, "flight_extracts", rows)


def test_malformed_board_payload_yields_no_rows(spark):
    polls_df = make_df(
        spark,
        "board_polls",
        [poll(n, payload) for n, payload in enumerate(INVALID_BOARD_PAYLOADS)],
    )
    assert values(flatten_board(polls_df), "poll_id") == []
    assert set(values(audit_board_payloads(polls_df), "is_valid", "n_arrivals")) == {
        (False, None)
    }


@pytest.mark.parametrize("rest", [',"error":"x"', ',"closed":true}', '],"x":[1', ",[]"])
def test_feeds_reject_trailing_content_after_json(spark, rest):
    def make_polls(feed: str, payload):
        return make_df(
            spark, feed, [poll(1, payload), poll(2, json.dumps(payload) + rest)]
        )

    forecasts_df = make_polls(
        "forecast_polls", [{"hourly": {"time": ["2026-03-05T10:00"]}}]
    )
    assert values(flatten_forecast(forecasts_df), "poll_id") == [1]
    assert values(audit_forecast_payloads(forecasts_df), "location_no") == [0, -1]
    status_df = flatten_status(make_polls("status_polls", [{"status": "Landed"}]))
    assert values(status_df, "op_status") == ["Landed", "Unknown"]
    observations_df = make_polls("observation_polls", {"dt": 1, "main": {}, "wind": {}})
    assert values(flatten_observations(observations_df), "poll_id") == [1]
    payloads = ['[{"status":"a"}]', '[{"status":"a"}]' + rest, '{"status":"a"}' + rest]
    extracts_df = make_extracts(
        spark, *({"api_payload": payload} for payload in payloads)
    )
    assert values(json_records(extracts_df), "extract_id") == [0]


def test_non_object_array_element_yields_null_row(spark):
    mixed_payload = [
        {"status": 'a"{'},
        7,
        json.dumps({"status": "text"}),
        None,
        [{}],
        {"STATUS": "b"},
    ]
    extracts = [
        {"api_payload": json.dumps(payload), "csv_text": "status\nc"}
        for payload in (mixed_payload, [1], [])
    ]
    records_df = parse_extract_records(make_extracts(spark, *extracts))
    assert values(
        records_df, "record_source", "status", by=["extract_id", "record_no"]
    ) == [
        ("api", 'a"{'),
        *[("api", None)] * 4,
        ("api", "b"),
        ("api", None),
        ("csv", "c"),
    ]


def test_live_board_uses_oldest_poll_when_all_later_polls_failed(spark):
    failed_polls = [poll(n, None, "11:00") for n in range(2, 12)]
    polls = [
        poll(1, BOARD_PAYLOAD, "10:00"),
        *failed_polls,
        poll(20, BOARD_PAYLOAD, airport_iata="FAR"),
    ]
    assert values(live_board(make_df(spark, "board_polls", polls)), "poll_id") == [
        1,
        1,
        20,
        20,
    ]


def test_board_entries_are_numbered_across_departures_and_arrivals(spark):
    entry = {
        "departure": {"airport": {"icao": "FROM"}},
        "arrival": {"airport": {"icao": "TO"}},
    }
    board_poll = poll(
        1, {"arrivals": [entry], "departures": [entry, None], "notice": "hello"}
    )
    entries_df = flatten_board(make_df(spark, "board_polls", [board_poll, board_poll]))
    assert values(
        entries_df, "entry_no", "movement", "other_airport_icao", by=["entry_no"]
    ) == [
        (1, "departure", "TO"),
        (2, "departure", None),
        (3, "arrival", "FROM"),
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    payload = {
        "departures": "closed",
        "arrivals": [{"number": "X1 2", "isCargo": "no", "airline": 3}],
    }
    polls_df = make_df(
        spark,
        "board_polls",
        [poll(1, payload), poll(2, '{"b":1,"A":2,"b":3,"arrivals":null}')],
    )
    assert values(flatten_board(polls_df), "number_raw", "is_cargo") == [("X1 2", None)]
    audit_rows = values(
        audit_board_payloads(polls_df),
        "is_valid",
        "missing_keys",
        "extra_keys",
        "n_unscheduled",
    )
    assert audit_rows == [(True, "", "", 1), (True, "departures", "A,b", 0)]


def test_live_feeds_fall_back_to_latest_usable_poll(spark):
    board_polls = [
        poll(2, BOARD_PAYLOAD, "10:00"),
        poll(3, BOARD_PAYLOAD, "10:00"),
        poll(1, {"departures": []}, "11:00"),
    ]
    assert values(
        live_board(make_df(spark, "board_polls", board_polls)), "poll_id"
    ) == [3, 3]
    forecast_payload = [{"hourly": {"time": ["2026-03-05T10:00"]}}]
    forecast_polls = [
        poll(1, forecast_payload, "10:00"),
        poll(2, [{"hourly": {}}], "11:00"),
        poll(3, forecast_payload[0], "12:00"),
    ]
    assert values(
        live_forecast(make_df(spark, "forecast_polls", forecast_polls)), "poll_id"
    ) == [1]


def test_forecast_yields_one_row_per_time_array_element(spark):
    locations = [
        {
            "hourly": {
                "time": ["2026-03-05T10:00", "TBA"],
                "rain": [1],
                "snowfall": [2, None, 9],
            }
        },
        None,
        {"hourly": {"time": ["2026-03-05T11:00"], "rain": None, "uv_index": [1, 2]}},
    ]
    polls_df = make_df(
        spark,
        "forecast_polls",
        [poll(1, locations, stations=["XONE", "XTWO"]), poll(2, [])],
    )
    hourly_df = flatten_forecast(polls_df)
    assert values(
        hourly_df,
        "airport_icao",
        "hour_utc",
        "rain",
        "snowfall",
        by=hourly_df.columns[:3],
    ) == [
        ("XONE", utc_time("10:00"), 1, 2),
        ("XONE", None, None, None),
        (None, utc_time("11:00"), None, None),
    ]
    audit_df = audit_forecast_payloads(polls_df)
    audit_columns = ("location_no", "n_times", "extra_keys", "lengths_ok")
    assert values(audit_df, *audit_columns, by=audit_df.columns[:2]) == [
        (0, 2, "", False),
        (1, 0, "", True),
        (2, 1, "uv_index", True),
        (-1, None, None, None),
    ]


def test_confirmed_delay_uses_only_hub_side_times(spark):
    def make_time_fields(**times: str) -> dict:
        return {
            f"{kind}Time": {"utc": f"2026-03-05 {time}Z"}
            for kind, time in times.items()
        }

    response = {
        "status": "EnRoute",
        "departure": make_time_fields(
            scheduled="10:00", revised="10:05", actual="10:20"
        ),
        "arrival": make_time_fields(scheduled="12:00"),
    }
    request_fields = {"number_raw": "X1 1", "flight_date": date(2026, 3, 5)}
    polls = [
        poll(1, [response, {"status": "Landed"}], movement=" DEP", **request_fields),
        poll(2, [response], movement="arrival", **request_fields),
        poll(3, response, movement="departure", **request_fields),
    ]
    status_df = flatten_status(make_df(spark, "status_polls", polls))
    assert values(status_df, "op_status", "confirmed_delay_min") == [
        ("EnRoute", 20),
        ("EnRoute", None),
        ("Unknown", None),
    ]


def test_observations_convert_units_exactly(spark):
    minimal_payload = {"dt": 0, "main": {}, "wind": {}}
    payloads = [
        minimal_payload,
        minimal_payload
        | {"main": {"temp": -1.005}, "wind": {"speed": 0.0125}, "visibility": 1005},
        minimal_payload
        | {
            "main": {"temp": 999.995, "humidity": 3e9},
            "visibility": 1e300,
            "dt": 10**17,
        },
        minimal_payload | {"dt": 1.5},
        minimal_payload | {"wind": None},
    ]
    observations_df = flatten_observations(
        make_df(spark, "observation_polls", [*map(poll, range(5), payloads)])
    )
    epoch = utc_time("1970-01-01 00:00")
    converted_columns = (
        "recorded_at",
        "temperature_celsius",
        "visibility_km",
        "wind_speed_kmh",
    )
    assert values(observations_df, *converted_columns) == [
        (epoch, None, 0, 0),
        (epoch, Decimal("-1.01"), Decimal("1.01"), Decimal("0.05")),
        (None, None, None, 0),
    ]


CSV_TEXT = (
    'x,"FLIGHT_NO",Status,flight_number,Delay\r\n'
    ',"a, ""b""", late ,no, 7.5\r\n'
    '\r\n1,""\n,,,,,,,\n \n'
)
EXPECTED_CSV_RECORDS = [
    (1, 'a, "b"', " late ", 7.5),
    *((n, None, None, None) for n in (2, 3, 4)),
]
RECORD_COLUMNS = ("record_no", "flight_number", "status", "delay_minutes")


def test_csv_handles_quoting_short_rows_and_duplicate_header_aliases(spark):
    records_df = parse_csv_records(
        make_extracts(spark, {"csv_text": CSV_TEXT}, {"csv_text": ""}, {})
    )
    assert values(records_df, *RECORD_COLUMNS, by=["record_no"]) == EXPECTED_CSV_RECORDS


def test_csv_handles_many_columns_and_long_fields(spark):
    csv_text = "x," * 3000 + "status\n" + "," * 3000 + '"' + 'a""' * 50_000 + '"'
    assert values(
        parse_csv_records(make_extracts(spark, {"csv_text": csv_text})), "status"
    ) == ['a"' * 50_000]


def test_reads_csv_from_path(spark, tmp_path):
    path = tmp_path / "flights [1].csv"
    assert read_flights_csv(spark, str(path)).count() == 0
    path.write_bytes(CSV_TEXT.encode())
    assert (
        values(read_flights_csv(spark, str(path)), *RECORD_COLUMNS)
        == EXPECTED_CSV_RECORDS
    )


def test_json_records_use_first_matching_key_per_column(spark):
    payloads = [
        ' {"Flight_No": null, "flight_number": "second", "STATUS": "", "delay": " 3 "}',
        '[{"delay": 1e2}, {"unknown": 1}, null, {"delay": true}]',
        '{"status": "a"},{"status": "b"}',
        '[{"status": "a"}',
        '"text"',
    ]
    records_df = json_records(
        make_extracts(spark, *({"api_payload": payload} for payload in payloads))
    )
    assert values(records_df, *RECORD_COLUMNS, by=["extract_id", "record_no"]) == [
        (1, None, "", 3),
        (1, None, None, 100),
        *((n, None, None, None) for n in (2, 3, 4)),
    ]


def test_unusable_api_response_falls_back_to_csv(spark):
    payloads = ['{"status": "a"}', "[]", "[{", None]
    extracts_df = make_extracts(
        spark,
        *({"api_payload": payload, "csv_text": "status\nb"} for payload in payloads),
    )
    assert values(parse_extract_records(extracts_df), "record_source") == [
        "api",
        "csv",
        "csv",
        "csv",
    ]


def test_cleaning_keeps_latest_complete_record(spark):
    header = "flight_no,origin,destination,scheduled_departure,scheduled_arrival,status,delay\n"
    route = "A,B,2026-03-05 11:00+01,2026-03-05 12:00"
    earlier = {
        "csv_text": f"{header}X1,{route},landed,3\nnan,{route}",
        "received_at": utc_time("09:00"),
    }
    later = {"csv_text": f"{header} X1 ,{route},nan,-7.9\nX2,{route},,3e10"}
    cleaned_df = clean_flight_records(
        parse_extract_records(make_extracts(spark, later, earlier))
    )
    assert values(cleaned_df, "source_id", "status", "delay_minutes", "created_at") == [
        ("X1_2026-03-05 10:00:00+00:00_A_B", None, -7, utc_time("09:00")),
        ("X2_2026-03-05 10:00:00+00:00_A_B", None, None, utc_time("12:00")),
    ]


def test_documents_round_trip(spark):
    record = dict.fromkeys(EXTRACT_RECORD_SCHEMA) | {
        "flight_number": ' "q", \\ \n é 🛫 ',
        "status": "",
        "actual_arrival_utc": utc_time("10:00:00.000001"),
        "delay_minutes": 0.1 + 0.2,
    }
    documents_df = to_documents(
        make_df(spark, EXTRACT_RECORD_SCHEMA, [record, {}, record])
    )
    assert [
        json.loads(document).keys() for document in values(documents_df, "document")
    ] == [record.keys()]
    assert from_documents(
        documents_df, EXTRACT_RECORD_SCHEMA
    ).toArrow().to_pylist() == [record]
