"""Run tests in parallel worker processes, each with its own Spark session.

Most test time is spent planning small jobs, which uses a single core. Every worker collects
the same tests, claims them one at a time, and sends its reports to the parent process.
"""

import json
import os
import subprocess
import sys
import tempfile
from contextlib import ExitStack
from pathlib import Path
from queue import SimpleQueue
from threading import Thread

import pytest

_WORKER_ENV_VAR = "CHATSIEVE_TEST_WORKER"
_TESTS_PER_PROCESS = 25


def create_plugin(config):
    """Return the worker or leader pytest plugin, depending on this process's role."""
    if _WORKER_ENV_VAR in os.environ:
        return _Worker(config, *json.loads(os.environ[_WORKER_ENV_VAR]))
    return _Leader()


class _Leader:
    def pytest_runtestloop(self, session):
        config = session.config
        report_queue = SimpleQueue()
        active_workers = min(
            config.option.processes, len(session.items) // _TESTS_PER_PROCESS
        )
        if (
            active_workers < 2
            or session.testsfailed
            or config.option.collectonly
            or config.option.usepdb
        ):
            return None
        unfinished = {item.nodeid for item in session.items}
        with ExitStack() as stack:
            work_dir = stack.enter_context(
                tempfile.TemporaryDirectory(ignore_cleanup_errors=True)
            )
            for worker_id in range(active_workers):
                stack.callback(
                    _start_worker(config, work_dir, worker_id, report_queue).terminate
                )
            while active_workers and not session.shouldfail:
                if (data := report_queue.get()) is None:
                    active_workers -= 1
                    continue
                report = config.hook.pytest_report_from_serializable(
                    config=config, data=data
                )
                config.hook.pytest_runtest_logreport(report=report)
                if report.when == "teardown":
                    unfinished.discard(report.nodeid)
        if session.shouldfail or unfinished:
            session.testsfailed = session.testsfailed or len(unfinished)
            session.shouldfail = (
                session.shouldfail or f"{len(unfinished)} tests did not finish"
            )
            raise session.Failed(session.shouldfail)
        return True


class _Worker:
    def __init__(self, config, work_dir, write_fd):
        self.config = config
        self.claims = Path(work_dir)
        self.pipe = open(write_fd, "w")

    def pytest_runtestloop(self, session):
        claimed_items = (
            item for index, item in enumerate(session.items) if self._claim(index)
        )
        item = next(claimed_items, None)
        while item is not None:
            next_item = next(claimed_items, None)
            self.config.hook.pytest_runtest_protocol(item=item, nextitem=next_item)
            item = next_item
        return True

    @pytest.hookimpl(trylast=True)
    def pytest_runtest_logreport(self, report):
        data = self.config.hook.pytest_report_to_serializable(
            config=self.config, report=report
        )
        print(json.dumps(data), file=self.pipe, flush=True)

    def _claim(self, test_index):
        try:
            (self.claims / f"test-{test_index}").touch(exist_ok=False)
        except FileExistsError:
            return False
        return True


def _start_worker(config, work_dir, worker_id, report_queue):
    read_fd, write_fd = os.pipe()
    args = [
        *map(str, config.invocation_params.args),
        f"--basetemp={work_dir}/files-{worker_id}",
    ]
    worker = subprocess.Popen(
        [sys.executable, "-m", "pytest", *args],
        cwd=config.invocation_params.dir,
        env=os.environ | {_WORKER_ENV_VAR: json.dumps([work_dir, write_fd])},
        stdout=subprocess.DEVNULL,
        pass_fds=[write_fd],
    )
    os.close(write_fd)

    def forward_reports():
        with open(read_fd) as pipe:
            for line in pipe:
                report_queue.put(json.loads(line))
        report_queue.put(None)

    Thread(target=forward_reports, daemon=True).start()
    return worker
