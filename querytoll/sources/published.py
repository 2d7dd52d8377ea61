"""Publish results to a fixed path, so that readers see only the latest complete output."""

import posixpath
import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from querytoll.sources.files import Folder


def new_run_name() -> str:
    """Return a unique run name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> None:
    """Call `write_fn` on a staging folder, then rename that folder to `path`. A failure leaves `path` unchanged.

    The previous result is moved to a sibling `superseded/` folder rather than deleted. `path` is briefly missing
    between the two renames, but is never partially written.
    """
    parent, name = posixpath.split(path.rstrip("/"))
    folder = Folder(spark, parent)
    versioned_name = f"{name}-{new_run_name()}"
    staging_dir = f"draft-{versioned_name}"
    archive_dir = f"superseded/{versioned_name}"
    try:
        write_fn(f"{parent}/{staging_dir}")
        if folder.exists(name):
            folder.move(name, archive_dir)
        folder.move(staging_dir, name)
    except BaseException:
        if folder.exists(archive_dir) and not folder.exists(name):
            folder.move(archive_dir, name)
        folder.remove(staging_dir)
        raise
