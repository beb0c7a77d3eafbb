"""Tests for the HTTP layer, using a stub transport. The URL, API key and reports are fake."""

from __future__ import annotations

import io
from dataclasses import replace
from email.message import Message
from http.client import HTTPResponse, IncompleteRead
from itertools import count
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest

from obsflow.plans.extract.backfill import run_backfill
from obsflow.plans.extract.requests import fetch_all
from obsflow.plans.extract.resume import resume_backfills
from obsflow.schemas import SURFACE
from obsflow.sources import http
from obsflow.sources.http import HttpClient, urllib_transport
from obsflow.sources.service import LiveService, read_stored_responses
from obsflow.sources.stored import StoredTable
from tests.builders import make_df, make_fetch_run, make_surface_report
from tests.compare import to_sorted_rows
from tests.faults import INJECTED_FAILURE_MESSAGE

BASE_URL = "https://weather.invalid/api"
API_KEY = "made+up/key"  # Fake test key; not a real credential


def make_live_service(spark, base_dir, transport) -> LiveService:
    client = HttpClient(BASE_URL, API_KEY, timeout=2.5, transport=transport)
    return LiveService(
        client, StoredTable(spark, str(base_dir / "answers")), tasks=2, retry_pause=0
    )


def test_stores_all_responses_with_api_key_redacted(spark, tmp_path):
    def echo_transport(url: str, timeout: float) -> tuple[int, str]:
        if "inf=" in url:
            raise TimeoutError(f"{url} after {timeout}")
        return (200 if "disp=" in url else 503), url

    runs = [
        make_fetch_run(1, "surface", "20240101", "20240101", stn_list="1:2"),
        make_fetch_run(2, "marine", *["202401011400"] * 2),
    ]
    service = make_live_service(spark, tmp_path, echo_transport)
    outcomes_df = fetch_all(
        make_df(spark, "fetch_runs", [*runs, make_fetch_run(3, "stations")]), service
    )
    assert to_sorted_rows(outcomes_df.select("run_id", "status")) == [
        (1, 200),
        (2, 503),
        (3, None),
    ]
    surface_url, marine_url, stations_url = (
        f"{BASE_URL}/{http.ENDPOINTS[feed]}"
        for feed in ("surface", "marine", "stations")
    )
    assert to_sorted_rows(
        read_stored_responses(service.store).select("run_id", "body", "error")
    ) == [
        (1, f"{surface_url}?tm=20240101&stn=1:2&disp=1&help=1&authKey=<key>", None),
        (2, f"{marine_url}?tm=202401011400&help=0&authKey=<key>", None),
        (
            3,
            None,
            f"TimeoutError: {stations_url}?inf=SFC&help=0&authKey=<key> after 2.5",
        ),
    ]
    assert "made" not in repr(service.client) + str(service.store.read().collect())


def test_retries_only_failed_requests(spark, tmp_path):
    report = make_surface_report("20240101,1,1,2,0")
    call_log = tmp_path / "calls.txt"

    def flaky_transport(url: str, timeout: float) -> tuple[int, str]:
        slot = url.partition("tm=")[2][:8]
        with call_log.open("a") as log:
            log.write(f"{slot}\n")
        should_fail = slot == "20240103" or (
            slot == "20240102" and call_log.read_text().count(slot) == 1
        )
        return (500, "") if should_fail else (200, report)

    runs_df = make_df(
        spark, "fetch_runs", [make_fetch_run(1, "surface", "20240101", "20240103")]
    )
    progress_df = resume_backfills(
        runs_df, make_live_service(spark, tmp_path, flaky_transport), str(tmp_path)
    )
    assert to_sorted_rows(progress_df.select("done", "stops", "next_slot")) == [
        (2, 4, "20240103")
    ]
    assert (
        sorted(call_log.read_text().split())
        == ["20240101"] + ["20240102"] * 2 + ["20240103"] * 3
    )


def make_recording_transport(call_log, status: int, body: str):
    """Return a transport that gives a fixed response and appends each requested slot to ``call_log``."""

    def transport(url: str, timeout: float) -> tuple[int, str]:
        with call_log.open("a") as log:
            log.write(f"{url.partition('tm=')[2][:8]}\n")
        return status, body

    return transport


def test_invalid_api_key_stops_backfill_after_one_request(spark, tmp_path):
    runs_df = make_df(
        spark, "fetch_runs", [make_fetch_run(1, "surface", "20150101", "20251025")]
    )
    result = run_backfill(
        runs_df,
        SURFACE,
        make_live_service(
            spark, tmp_path, make_recording_transport(tmp_path / "calls", 401, "")
        ),
        str(tmp_path),
    )
    assert to_sorted_rows(result.stops.select("failed_slot", "reason")) == [
        ("20150101", "http_error")
    ]
    assert (tmp_path / "calls").read_text().split() == ["20150101"]


def test_interrupted_fetch_resumes_without_refetching_committed_responses(
    spark, tmp_path
):
    def append_then_fail(*args):
        original_append(*args)
        raise InterruptedError(INJECTED_FAILURE_MESSAGE)

    runs_df = make_df(
        spark, "fetch_runs", [make_fetch_run(1, "surface", "20240101", "20240130")]
    )
    call_log = tmp_path / "calls"
    service = make_live_service(
        spark, tmp_path, make_recording_transport(call_log, 200, make_surface_report())
    )
    original_append = StoredTable.append_version
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "append_version", append_then_fail)
        fetch_all(runs_df, replace(service, requests_per_task=5))
    assert 0 < read_stored_responses(service.store).count() < 30
    assert fetch_all(runs_df, service).filter("status = 200").count() == 30
    assert sorted(call_log.read_text().split()) == [
        f"202401{day:02}" for day in range(1, 31)
    ]
    fetch_all(runs_df, replace(service, refetch=True))
    assert (
        len(call_log.read_text().split())
        == read_stored_responses(service.store).count()
        == 60
    )


@pytest.mark.parametrize(("seconds", "commits"), [(0.5, 2), (60.0, 4)])
def test_batches_share_a_commit_only_when_latency_is_low(
    spark, tmp_path, monkeypatch, seconds, commits
):
    monkeypatch.setattr(
        "obsflow.sources.service.time",
        SimpleNamespace(perf_counter=count(step=seconds).__next__),
    )
    runs_df = make_df(
        spark, "fetch_runs", [make_fetch_run(1, "surface", "20240101", "20241231")]
    )
    call_log = tmp_path / "calls"
    service = replace(
        make_live_service(
            spark,
            tmp_path,
            make_recording_transport(call_log, 200, make_surface_report()),
        ),
        requests_per_task=50,
    )
    assert fetch_all(runs_df, service).filter("status = 200").count() == 366
    assert len(service.store.parts()) == commits
    requested_slots = call_log.read_text().split()
    assert (
        len(requested_slots)
        == len(set(requested_slots))
        == read_stored_responses(service.store).count()
        == 366
    )


def test_transport_reads_entire_chunked_response(monkeypatch):
    chunks = b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in ["가".encode() * 50_000, b"end", b""]
    )
    raw_stream = io.BytesIO(
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunks
    )
    response = HTTPResponse(SimpleNamespace(makefile=lambda mode: raw_stream))
    response.begin()
    monkeypatch.setattr(http, "urlopen", lambda url, timeout: response)
    assert urllib_transport(BASE_URL, 5) == (200, "가" * 50_000 + "end")


@pytest.fixture
def error_page(monkeypatch):
    """Return a function that stubs every URL to respond with status 404 and the given body and headers."""

    def stub_error_response(body: bytes, header_fields: dict[str, str]) -> None:
        headers = Message()
        for name, value in header_fields.items():
            headers[name] = value

        def fake_urlopen(url: str, timeout: float):
            raise HTTPError(url, 404, "Not Found", headers, io.BytesIO(body))

        monkeypatch.setattr(http, "urlopen", fake_urlopen)

    return stub_error_response


def test_transport_decodes_error_response_with_declared_charset(error_page):
    error_page("없음".encode("euc-kr"), {"Content-Type": "text/plain; charset=euc-kr"})
    assert urllib_transport(BASE_URL, 5) == (404, "없음")


def test_transport_raises_on_truncated_body_or_timeout(error_page):
    error_page(b"half", {"Content-Length": "8"})
    with pytest.raises(IncompleteRead):
        urllib_transport(BASE_URL, 5)
    with pytest.raises(TimeoutError):
        urllib_transport(BASE_URL, -1)
