"""Atomic publishing of output folders: readers never see partial output, and interrupted jobs can be retried.

Each attempt writes to its own subfolder. ``layout.json`` is written last as a commit marker and points to the
completed subfolder. Output from interrupted attempts is never read, overwritten or deleted.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from panelwise.runtime import files

_LAYOUT_FILE = "layout.json"


@contextmanager
def publishing(spark: SparkSession, folder: str, **facts: Any) -> Iterator[str]:
    """Yield a new subfolder path and commit it, with ``facts`` as metadata, when the block exits successfully.

    Raises ``FileExistsError`` if the folder has already been published.
    """
    layout_path = files.join(folder, _LAYOUT_FILE)
    attempt_dir = f"data-{uuid.uuid4().hex}"
    if files.exists(spark, layout_path):
        raise FileExistsError(folder)
    yield files.join(folder, attempt_dir)
    files.publish_text(spark, layout_path, json.dumps({"data": attempt_dir, **facts}))


def published(spark: SparkSession, folder: str) -> tuple[str, dict[str, Any]]:
    """Return the path of the committed subfolder and its metadata."""
    layout_path = files.join(folder, _LAYOUT_FILE)
    if not files.exists(spark, layout_path):
        raise FileNotFoundError(f"nothing has been finished in {folder}")
    metadata = json.loads(files.read_text(spark, layout_path))
    return files.join(folder, metadata.pop("data")), metadata
