"""Fixture for measuring a test's shuffle write size."""

from contextlib import suppress
from pathlib import Path
from threading import Event, Thread

import pytest


@pytest.fixture
def shuffled_bytes(spark):
    """Yield a function that returns the total shuffle bytes written since the test started."""
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def scan_file_sizes():
        for local_dir in local_dirs:
            for file in Path(local_dir.toString()).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    yield file, file.stat().st_size

    baseline = dict(scan_file_sizes())
    seen = {}
    stop_event = Event()

    # Spark can delete a completed stage's shuffle files at any time, so record them as they appear.
    def poll_files():
        while not stop_event.wait(0.05):
            seen.update(scan_file_sizes())

    def get_total_bytes():
        return sum(
            size
            for file, size in (seen | dict(scan_file_sizes())).items()
            if file not in baseline
        )

    poller = Thread(target=poll_files)
    poller.start()
    yield get_total_bytes
    stop_event.set()
    poller.join()
