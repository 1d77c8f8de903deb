"""Tests for the service client, using a fake service and synthetic responses with no network access."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from varve.sources.service import FetchPolicy, Request, Response, UrlClient, fetch_batch

SCRIPTED_RESPONSES = {
    "FIRST": ['{"marketCap": 1}'],
    "EMPTY": ["{}"],
    "THIRD": [OSError("429 slow down"), '{"cut', '{"marketCap": 3}'],
    "NEVER": [TimeoutError(), None, "[]", "{}"],
    "LAX": ['{"a": NaN}', "{}"],
}


def scripted_service(request: Request) -> Response:
    outcome = SCRIPTED_RESPONSES[request["symbol"]][request["attempt"] - 1]
    if isinstance(outcome, OSError):
        raise outcome
    return Response(outcome)


@pytest.fixture
def waits(monkeypatch) -> list[float]:
    """Patch time.sleep to record each duration in seconds instead of sleeping."""
    durations = []
    monkeypatch.setattr(time, "sleep", durations.append)
    return durations


def fetch(symbols: list[str], policy: FetchPolicy) -> list[dict]:
    with ThreadPoolExecutor(policy.threads) as pool:
        return fetch_batch(
            [{"symbol": symbol} for symbol in symbols], scripted_service, policy, pool
        )


@pytest.mark.usefixtures("waits")
def test_retries_only_errors_and_logs_every_attempt():
    log = fetch(list(SCRIPTED_RESPONSES), FetchPolicy())
    assert sorted(
        (entry["symbol"], entry["attempt"], entry["error_text"], entry["payload"])
        for entry in log
    ) == [
        ("EMPTY", 1, None, "{}"),
        ("FIRST", 1, None, '{"marketCap": 1}'),
        ("LAX", 1, None, '{"a": NaN}'),
        ("LAX", 2, None, "{}"),
        ("NEVER", 1, "TimeoutError", None),
        ("NEVER", 2, None, None),
        ("NEVER", 3, None, "[]"),
        ("THIRD", 1, "429 slow down", None),
        ("THIRD", 2, None, '{"cut'),
        ("THIRD", 3, None, '{"marketCap": 3}'),
    ]


def test_throttles_requests_and_batches_and_retries_with_exponential_backoff(waits):
    fetch(["NEVER"], FetchPolicy(pause_per_batch=9))
    request_delay = pytest.approx(0.75, abs=0.25)
    assert waits == [request_delay, 1, request_delay, 2, request_delay, 4, 9]


@pytest.mark.usefixtures("waits")
def test_unexpected_client_exception_propagates():
    with pytest.raises(KeyError):
        fetch(["UNSCRIPTED"], FetchPolicy())


def test_url_client_escapes_symbol(tmp_path):
    (tmp_path / "A#B.json").write_text("{}")
    client = UrlClient(tmp_path.as_uri() + "/{symbol}.json")
    assert client({"symbol": "A#B"}) == Response("{}")
    with pytest.raises(OSError):
        client({"symbol": "A"})
