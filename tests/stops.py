"""Fault injection helpers that fail a job after it writes data but before it publishes it."""

from contextlib import contextmanager
from itertools import count


class Stopped(Exception):
    """Raised to simulate termination of a job's process."""


class PublishFailureInjector:
    """Wrap the function that publishes table versions to inject failures for tables under a given directory."""

    def __init__(self, publish_fn):
        self._publish = publish_fn
        self._is_due = {}

    def publish(self, spark, path, text):
        if any(
            path.startswith(prefix) and should_fail(path)
            for prefix, should_fail in list(self._is_due.items())
        ):
            raise Stopped(path)
        self._publish(spark, path, text)

    @contextmanager
    def at(self, base_dir, publication, from_version=0):
        """Fail publish attempt ``publication`` (1-based) and all later ones, ignoring versions below ``from_version``."""
        attempts, prefix = count(1), f"{base_dir}/"

        def should_fail(path):
            version = int(path.rpartition("/")[2].removesuffix(".json"))
            return version >= from_version and next(attempts) >= publication

        self._is_due[prefix] = should_fail
        try:
            yield
        finally:
            del self._is_due[prefix]
