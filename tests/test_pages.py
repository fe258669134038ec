"""Tests for API response parsing and ingestion. All response bodies, including malformed ones, are synthetic."""

import json
import random
from operator import itemgetter
from urllib.parse import parse_qs, urlparse

import pytest

from fleetlake import schemas
from fleetlake.config import ApiSettings
from fleetlake.plans.ingest import IngestReport, ingest_pages, read_polls
from fleetlake.sources import api
from fleetlake.sources.pages import (
    find_bad_pages,
    find_missing_pages,
    parse_pages,
    extract_typed_records,
)
from fleetlake.sources.table import Table
from tests.samples import (
    at,
    body,
    list_data_files,
    page,
    make_api_pages_df,
    record,
    collect_rows,
    collect_sorted_values,
)

VALID_BODY = body([record()])
MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    VALID_BODY[:-1],
    VALID_BODY + " trailing",
    VALID_BODY + VALID_BODY,
    VALID_BODY + ', "more": 1',
    f"[{VALID_BODY}]",
    VALID_BODY.replace('"', "'"),
    '{"success": false, "error": {"message": "try later"}}',
    '{"result": {"records": {}}}',
    '{"result": {"records": [{"velocidade": NaN}]}}',
    body([record(), 5], total=2),
    body([record(), None], total=2),
    body([[record()]]),
]
API_SETTINGS = ApiSettings(
    "https://data.example.org/search",
    "buses",
    page_size=10,
    retry_pause_s=0,
    connections=2,
)


def test_valid_page_requires_successful_response_with_array_of_objects(spark):
    pages = [page(page_id, text) for page_id, text in enumerate(MALFORMED_BODIES)]
    pages += [
        page(100, VALID_BODY, http_status=400),
        page(101, VALID_BODY, http_status=None),
    ]
    pages += [
        page(200, VALID_BODY, http_status=399),
        page(201, body([])),
        page(202, f" {body([{}])}\n"),
    ]
    unreadable = [(page_id, "unreadable") for page_id in range(len(MALFORMED_BODIES))]
    pages_df = make_api_pages_df(spark, pages)
    assert collect_sorted_values(find_bad_pages(pages_df), "page_id", "outcome") == [
        *unreadable,
        (100, "failed"),
        (101, "failed"),
    ]
    assert collect_sorted_values(
        extract_typed_records(parse_pages(pages_df), "page_id"), "page_id"
    ) == [200, 202]


@pytest.mark.parametrize(
    "field, cases",
    [
        (
            "latitude",
            {
                "-19": -19.0,
                "-19.5": -19.5,
                "1e2": 100.0,
                '"-19.91000"': -19.91,
                '"7"': 7.0,
            },
        ),
        (
            "latitude",
            dict.fromkeys(
                [
                    '"-19,91"',
                    '"n/d"',
                    '""',
                    '"1e2"',
                    '"NaN"',
                    '" 7"',
                    "true",
                    "null",
                    "[1]",
                    "{}",
                ]
            ),
        ),
        (
            "id_linha",
            {
                '" L\\u00e91 "': " L\u00e91 ",
                '"007"': "007",
                "9101": "9101",
                "1" + "0" * 20: "1" + "0" * 20,
            },
        ),
        ("id_linha", dict.fromkeys(["1.5", "true", "null", '{"id": 1}', '["L1"]'])),
    ],
)
def test_invalid_value_becomes_null_without_dropping_record(spark, field, cases):
    records = ", ".join(
        f'{{"{field}": {value}, "id_veiculo": "kept"}}' for value in cases
    )
    parsed_df = parse_pages(
        make_api_pages_df(spark, [page(1, f'{{"result": {{"records": [{records}]}}}}')])
    )
    actual_rows = collect_rows(extract_typed_records(parsed_df), "record_index")
    assert [(row[field], row["id_veiculo"]) for row in actual_rows] == [
        (value, "kept") for value in cases.values()
    ]


def test_arbitrary_strings_round_trip_in_any_json_formatting(spark):
    rng = random.Random(0)

    def random_text():
        return "".join(rng.choices('"\\: ,_$\n{]\u00e7\U0001f68c', k=3))

    records = [
        {
            random_text(): [random_text(), {random_text(): random_text()}],
            "nome_linha": random_text(),
            "id_linha": random_text(),
        }
        for _ in range(600)
    ]
    records += [
        {"nome_linha": name, "id_linha": ""}
        for name in ("true", "1.5", ":", '\\"' * 100_000)
    ]
    json_formats = [
        {},
        {"ensure_ascii": False, "indent": "\t"},
        {"separators": (" ,", "\n:")},
    ]
    bodies = [
        json.dumps({"result": {"records": records}}, **options)
        for options in json_formats
    ]
    parsed_df = parse_pages(
        make_api_pages_df(
            spark, [page(page_id, text) for page_id, text in enumerate(bodies)]
        )
    )
    actual_rows = collect_rows(
        extract_typed_records(parsed_df, "page_id"), "page_id", "record_index"
    )
    get_line_fields = itemgetter("nome_linha", "id_linha")
    assert list(map(get_line_fields, actual_rows)) == list(
        map(get_line_fields, records)
    ) * len(json_formats)


def test_ingest_appends_only_new_pages_and_preserves_existing_files(spark, lake):
    initial_pages = [
        page(1, body([record(), record()])),
        page(2, "<html>"),
        page(3, None, http_status=503),
    ]
    report = ingest_pages(make_api_pages_df(spark, initial_pages), lake.bronze)
    assert report == IngestReport(
        good_pages=1, failed_pages=1, unreadable_pages=1, records=2
    )
    existing_files = list_data_files(lake.bronze)

    new_pages = [
        page(4, VALID_BODY),
        page(5, VALID_BODY, fetched_at=at(14 * 3600 + 0.000001)),
    ]
    assert (
        ingest_pages(
            make_api_pages_df(spark, initial_pages + new_pages), lake.bronze
        ).records
        == 2
    )
    assert list_data_files(lake.bronze) > existing_files
    assert lake.bronze.partitions() == ["2025-03-17", "2025-03-18"]
    ingested_rows = collect_sorted_values(
        lake.bronze.read(), "page_id", "data_ingestao"
    )
    assert ingested_rows == [
        (1, at()),
        (1, at()),
        (4, at()),
        (5, at(14 * 3600 + 0.000001)),
    ]


def test_append_ignores_uncommitted_files_from_crashed_write(spark, lake):
    pages_df = make_api_pages_df(spark, [page(1, VALID_BODY)])
    # Output from completed tasks is staged here until the job commits.
    staging_path = f"{lake.bronze.path}/_temporary/0/task_20250317_0001_m_000000"
    ingest_pages(pages_df, Table(spark, staging_path, schemas.BRONZE, "data_particao"))

    ingest_pages(pages_df, lake.bronze)
    assert lake.bronze.read().count() == 1


@pytest.mark.parametrize("pages", [[], [page(1, body([]))]])
def test_empty_batch_writes_no_files_and_preserves_schema(spark, lake, pages):
    assert ingest_pages(make_api_pages_df(spark, pages), lake.bronze).records == 0
    assert not list_data_files(lake.bronze)
    assert lake.bronze.read().schema.simpleString() == schemas.BRONZE.simpleString()


def test_reads_latest_valid_page_per_offset(spark):
    pages = [
        page(1, body([record(vehicle="stale")], total=160)),
        page(2, body([record(vehicle="fresh")] * 2, total=160), fetched_at=at(1)),
        page(3, None, fetched_at=at(2), http_status=500),
        page(4, None, page_offset=50, http_status=502),
        page(5, None, page_offset=50, http_status=None),
        page(6, body([record(vehicle="last")], total=160), page_offset=150),
    ]
    poll_result = read_polls(make_api_pages_df(spark, pages))
    assert collect_sorted_values(poll_result.records, "record_no", "id_veiculo") == [
        (0, "fresh"),
        (1, "fresh"),
        (150, "last"),
    ]
    assert collect_sorted_values(
        poll_result.failed_offsets, "page_offset", "attempts", "last_status"
    ) == [(50, 2, None)]
    assert collect_sorted_values(
        find_missing_pages(make_api_pages_df(spark, pages)), "page_offset", "attempts"
    ) == [(50, 2), (100, 0)]


def make_fake_api(total_records, failing_offsets_dir):
    """Return a fake HTTP GET that responds with 503 for offsets with a marker file in ``failing_offsets_dir``."""

    def get(url, _timeout_s):
        query_params = {
            name: values[0] for name, values in parse_qs(urlparse(url).query).items()
        }
        offset = int(query_params["offset"])
        limit = int(query_params["limit"])
        if (failing_offsets_dir / str(offset)).exists():
            return 503, None
        page_records = [
            {"id_veiculo": str(index)}
            for index in range(offset, min(offset + limit, total_records))
        ]
        return 200, json.dumps(
            {"result": {"records": page_records, "total": total_records}}
        )

    return get


def test_poll_fetches_all_pages_and_refetches_only_missing_pages_on_resume(
    lake, tmp_path
):
    (tmp_path / "20").touch()
    with pytest.raises(api.IncompletePollError, match="lacks 1 pages"):
        api.poll(lake.pages, API_SETTINGS, 7, make_fake_api(35, tmp_path))

    pages_df = api.poll(
        lake.pages, API_SETTINGS, 7, make_fake_api(35, tmp_path / "nothing is down")
    )
    assert collect_sorted_values(pages_df, "page_offset") == [
        0,
        10,
        *[20] * (API_SETTINGS.attempts + 1),
        30,
    ]
    assert collect_sorted_values(
        read_polls(pages_df).records, "record_no", "id_veiculo"
    ) == [(n, str(n)) for n in range(35)]


def test_http_get_returns_none_status_and_body_when_no_response(tmp_path):
    page_path = tmp_path / "page.json"
    assert api.http_get(page_path.as_uri(), 1) == (None, None)
    page_path.write_text(VALID_BODY)
    assert api.http_get(page_path.as_uri(), 1)[1] == VALID_BODY
