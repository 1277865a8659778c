"""Tests for the raw store, with service calls counted on the executors."""

from dataclasses import replace

import pytest
from pyspark import TaskContext

from heliolake.ingest.queue import fetch_all, ingest_queue
from heliolake.sources import lake as lake_module
from heliolake.sources.services import WebService
from heliolake.sources.transport import Caller, replay_statuses, skip_wait
from tests.builders import request
from tests.support import collect_sorted_rows


class CountingService:
    """Mock service that replays status codes and logs the executors' requests to a file."""

    def __init__(self, log_path):
        def send(call):
            with log_path.open("a") as log_file:
                log_file.write(f"{call.request['request_id']}\n")
            return replay_statuses(call)

        self.service = WebService(Caller(send, sleep=skip_wait), connections=2)
        self._log = log_path
        log_path.touch()

    def new_calls(self):
        request_ids = sorted(map(int, self._log.read_text().split()))
        self._log.write_text("")
        return request_ids


@pytest.fixture
def counter(tmp_path):
    return CountingService(tmp_path / "calls.txt")


def test_rerun_sends_only_failed_and_uncacheable_requests(table, lake, counter):
    param_a, param_b = ("a", "1"), ("b", "2")
    queue_df = table(
        "request_queue",
        [
            request(1, [429, 200], [param_a, param_b]),
            request(2, [200], [param_b, param_a]),
            request(2, [200], [param_b, param_a]),
            request(3, [200], [param_a, param_b], cacheable=False),
            request(4, [200], [param_a, param_b], namespace="other"),
            request(5, [200], [param_a], cacheable=False),
            request(6, [], [param_a]),
        ],
    )
    first_run_df = ingest_queue(queue_df, counter.service, lake)
    assert collect_sorted_rows(
        first_run_df, "request_id", "outcome", "calls", "served_by"
    ) == [
        (1, "stored", 2, 1),
        (2, "hit", 0, 1),
        (3, "bypassed", 1, 3),
        (4, "stored", 1, 4),
        (5, "bypassed", 1, 5),
        (6, "failed", 5, None),
    ]
    assert counter.new_calls() == [1, 1, 3, 4, 5, 6, 6, 6, 6, 6]

    second_run_df = ingest_queue(queue_df, counter.service, lake)
    cache_hits_df = second_run_df.filter("outcome = 'hit'")
    assert collect_sorted_rows(cache_hits_df, "request_id", "served_by") == [
        (1, 1),
        (2, 1),
        (4, 4),
    ]
    key_cols = ("request_id", "request_key")
    assert collect_sorted_rows(second_run_df, *key_cols) == collect_sorted_rows(
        first_run_df, *key_cols
    )
    assert counter.new_calls() == [3, 5, 6, 6, 6, 6, 6]


def test_duplicate_requests_are_sent_only_until_first_success(table, lake, counter):
    queue = [
        request(request_id, [500 if request_id < 70 else 200])
        for request_id in range(3000)
    ]
    outcomes_df = ingest_queue(table("request_queue", queue), counter.service, lake)
    assert collect_sorted_rows(outcomes_df.groupBy("outcome", "served_by").count()) == [
        ("failed", None, 70),
        ("hit", 70, 2929),
        ("stored", 70, 1),
    ]
    assert counter.new_calls() == sorted([*range(70)] * 5 + [70])


def test_interrupted_load_preserves_completed_batches(
    table, lake, counter, monkeypatch
):
    def write_and_fail(*args, original_write=lake_module.write_parquet):
        original_write(*args)
        raise InterruptedError

    queue_df = table(
        "request_queue", [request(n, [200], [("n", str(n))]) for n in range(30)]
    )
    service = replace(counter.service, instalment_size=10)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(lake_module, "write_parquet", write_and_fail)
        ingest_queue(queue_df, service, lake)
    calls_before_failure = counter.new_calls()
    assert 0 < len(calls_before_failure) < 30
    assert ingest_queue(queue_df, service, lake).count() == 30
    assert sorted(calls_before_failure + counter.new_calls()) == list(range(30))


def test_task_retry_stores_one_response_per_request(table, lake):
    def fail_first_attempt(call):
        if call.request["request_id"] > 10 and TaskContext.get().attemptNumber() == 0:
            raise MemoryError
        return replay_statuses(call)

    queue_df = table(
        "request_queue", [request(n, [200], [("n", str(n))]) for n in range(20)]
    )
    outcomes_df = ingest_queue(
        queue_df, WebService(Caller(fail_first_attempt), connections=2), lake
    )
    assert collect_sorted_rows(outcomes_df, "request_id", "outcome") == [
        (n, "stored") for n in range(20)
    ]


def test_fetch_all_fetches_each_request_once_and_logs_failures(
    table, lake, counter, caplog
):
    queue = [
        request(1, [200]),
        request(2, [404] * 9),
        request(3, [200]),
        request(3, [200]),
    ]
    responses_df = fetch_all(table("request_queue", queue), counter.service, lake)
    assert collect_sorted_rows(responses_df, "request_id", "succeeded", "waited_s") == [
        (1, True, 0),
        (2, False, 15),
        (3, True, 0),
    ]
    assert responses_df.count() == 3
    assert counter.new_calls() == [1, 2, 2, 2, 2, 2, 3]
    assert "1 requests used up their attempts" in caplog.text
