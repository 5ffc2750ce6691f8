"""Run test modules in parallel worker processes, each with its own Spark session.

Small Spark jobs mostly wait for one another's threads, so one session leaves most cores idle.
``TEST_WORKERS`` sets the number of processes; 1 runs all tests in the main pytest process.
"""

import multiprocessing
import os
import queue
from collections.abc import Iterator
from itertools import chain, groupby, pairwise

import pytest
from _pytest.runner import runtestprotocol

MAX_DEFAULT_WORKERS = 5


def run_tests_in_parallel(session: pytest.Session) -> bool:
    """Run all collected tests in worker processes and report their results.

    Return False without running any tests if the main process should handle the session.
    """
    config = session.config
    context = multiprocessing.get_context("fork")
    modules = [
        list(items) for _, items in groupby(session.items, lambda item: item.path)
    ]
    max_workers = int(
        os.environ.get(
            "TEST_WORKERS", min(os.cpu_count() // 2 + 1, MAX_DEFAULT_WORKERS)
        )
    )
    n_workers = min(max_workers, len(modules))
    if (
        n_workers < 2
        or session.testsfailed
        or config.option.collectonly
        or config.option.usepdb
    ):
        return False

    config._tmp_path_factory.getbasetemp()
    next_index = context.Value("i", 0)
    result_queue = context.Queue()

    def iter_worker_items() -> Iterator[pytest.Item]:
        while True:
            with next_index.get_lock():
                module_index, next_index.value = next_index.value, next_index.value + 1
            if module_index >= len(modules):
                return
            yield from modules[module_index]

    def run_worker() -> None:
        serialize_report = config.hook.pytest_report_to_serializable
        for item, next_item in pairwise(chain(iter_worker_items(), [None])):
            reports = runtestprotocol(item, log=False, nextitem=next_item)
            result_queue.put(
                [serialize_report(config=config, report=report) for report in reports]
            )

    workers = [context.Process(target=run_worker) for _ in range(n_workers)]
    for worker in workers:
        worker.start()
    try:
        for _ in session.items:
            _report_result(config, _next_result(result_queue, workers))
            if session.shouldfail:
                raise session.Failed(session.shouldfail)
    finally:
        for worker in workers:
            worker.terminate()
    return True


def _next_result(result_queue: multiprocessing.Queue, workers: list) -> list[dict]:
    while True:
        is_running = any(worker.is_alive() for worker in workers)
        try:
            return result_queue.get(timeout=1)
        except queue.Empty:
            if not is_running:
                raise RuntimeError(
                    "a test process ended before its tests did"
                ) from None


def _report_result(config: pytest.Config, result: list[dict]) -> None:
    reports = [
        config.hook.pytest_report_from_serializable(config=config, data=r)
        for r in result
    ]
    hook_kwargs = {"nodeid": reports[0].nodeid, "location": reports[0].location}
    config.hook.pytest_runtest_logstart(**hook_kwargs)
    for report in reports:
        config.hook.pytest_runtest_logreport(report=report)
    config.hook.pytest_runtest_logfinish(**hook_kwargs)
