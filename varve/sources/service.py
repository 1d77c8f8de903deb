"""Asking a remote service for company profiles, from the executors."""

import json
import random
import sys
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Executor, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from varve.operators.numbering import assign_batches

REQUEST_KEY = ("feed", "run_date", "symbol")
_BATCH_KEY = ("feed", "run_date", "batch_no")
_LOG_SCHEMA = """
    feed string, run_date date, symbol string, attempt int, fetched_at timestamp,
    payload string, error_text string, service_id bigint, has_response boolean, answered boolean
"""

# Ship this module's code with each job, so that the executors needn't have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Response(NamedTuple):
    """What the service sent, with its own id for that if it gives one."""

    payload: str | None
    error_text: str | None = None
    service_id: int | None = None


# A request's row, with the number of the try under "attempt".
Request = Mapping[str, object]
# Raises OSError if no response comes. It runs on the executors, in several threads.
ProfileClient = Callable[[Request], Response]


@dataclass(frozen=True)
class FetchPolicy:
    """How hard the service may be pressed: ``tasks`` batches at a time, and ``threads`` requests of each.

    The service's rate limit, not the cluster, should decide ``tasks``. Times are in seconds. Each try comes
    after one to two times ``pause_per_request``, and the wait after a failed try doubles every time.
    """

    tasks: int = 4
    threads: int = 3
    batch_size: int = 50
    max_tries: int = 3
    pause_per_request: float = 0.5
    pause_per_batch: float = 1.0
    first_retry_wait: float = 1.0


@dataclass(frozen=True)
class UrlClient:
    """Gets each profile from a URL in which ``{symbol}`` stands for the symbol."""

    url_template: str
    timeout: float = 30.0

    def __call__(self, request: Request) -> Response:
        url = self.url_template.format(symbol=quote(str(request["symbol"]), safe=""))
        try:
            with urlopen(url, timeout=self.timeout) as answer:
                return Response(answer.read().decode("utf-8", errors="replace"))
        except HTTPError as error:
            return Response(None, f"{error.code} {error.reason}")
        except HTTPException as error:
            raise OSError(repr(error)) from error


def fetch_profiles(
    requests: DataFrame, client: ProfileClient, policy: FetchPolicy
) -> DataFrame:
    """One log row per try at each request: a ``feed``, ``run_date`` and ``symbol``, batched by ``line_id``.

    A request is tried again unless it was ``answered`` with a JSON object. Every action on the result
    calls the service anew, so store it before using it.
    """
    log_columns = StructType.fromDDL(_LOG_SCHEMA)
    log_schema = to_arrow_schema(log_columns)

    def fetch_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        with ThreadPoolExecutor(policy.threads) as pool:
            for _, batch in groupby(rows, itemgetter(*_BATCH_KEY)):
                yield pa.RecordBatch.from_pylist(
                    fetch_batch(list(batch), client, policy, pool), log_schema
                )

    batches = assign_batches(
        requests, ["feed", "run_date"], ["line_id"], policy.batch_size
    )
    dealt = batches.repartition(policy.tasks, *_BATCH_KEY).sortWithinPartitions(
        *_BATCH_KEY, "batch_position"
    )
    return dealt.mapInArrow(fetch_partition, log_columns)


def fetch_batch(
    batch: Sequence[Request], client: ProfileClient, policy: FetchPolicy, pool: Executor
) -> list[dict]:
    """The log entries of one batch. A request that keeps failing doesn't stop the others."""

    def ask_until_answered(request: Request) -> list[dict]:
        entries = []
        for attempt in range(1, policy.max_tries + 1):
            _pause(policy.pause_per_request * random.uniform(1, 2))
            entries.append(_send_request({**request, "attempt": attempt}, client))
            if entries[-1]["answered"]:
                break
            _pause(policy.first_retry_wait * 2 ** (attempt - 1))
        return entries

    log = [
        entry for entries in pool.map(ask_until_answered, batch) for entry in entries
    ]
    _pause(policy.pause_per_batch)
    return log


def _send_request(request: Request, client: ProfileClient) -> dict:
    try:
        response, has_response = client(request), True
    except OSError as error:
        response, has_response = (
            Response(None, str(error) or type(error).__name__),
            False,
        )
    answered = response.error_text is None and _is_json_object(response.payload)
    outcome = {
        "fetched_at": datetime.now(UTC),
        "has_response": has_response,
        "answered": answered,
    }
    return {**request, **response._asdict(), **outcome}


def _pause(seconds: float) -> None:
    if seconds > 0:
        time.sleep(seconds)


def _is_json_object(text: str | None) -> bool:
    # Python alone takes NaN and Infinity for JSON; handed to int, they fail as they should.
    try:
        return isinstance(
            json.loads(text or "", parse_int=str, parse_constant=int), dict
        )
    except (ValueError, RecursionError):
        return False
