"""Fault injection: crash a job after its files are written but before they are published."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from factorloom.sources.files import Folder


class SimulatedCrash(Exception):
    pass


@contextmanager
def stop_before_publishing(after: int = 0):
    """Allow ``after`` versions to be published, then raise ``SimulatedCrash`` on later attempts."""
    original_touch = Folder.touch
    call_counter = count()

    def touch_or_crash(folder: Folder, name: str) -> None:
        if next(call_counter) >= after:
            raise SimulatedCrash
        original_touch(folder, name)

    with patch.object(Folder, "touch", touch_or_crash):
        yield
