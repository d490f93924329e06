"""Folders that are replaced as a whole: saved models of several parts.

Each save writes its parts to a new folder and then a marker that names it. A save that stops halfway
leaves the old version, or none, but never a mixed one. Older versions stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

_MARKER = "kind string, saved string"


def save_version(spark: SparkSession, path: str, kind: str, write: Callable[[str], None], overwrite: bool) -> None:
    """Let ``write`` fill a new folder and make it the current version; refuse an existing one unless ``overwrite``."""
    root, saved = path.rstrip("/"), f"saved-{uuid.uuid4().hex[:12]}"
    write(f"{root}/{saved}")
    marker = spark.createDataFrame([(kind, saved)], _MARKER)
    marker.coalesce(1).write.mode("overwrite" if overwrite else "errorifexists").json(f"{root}/metadata")


def current_version(spark: SparkSession, path: str, kind: str) -> str:
    """The folder of the current version; an error if there is none of this kind."""
    root = path.rstrip("/")
    meta = spark.read.schema(_MARKER).json(f"{root}/metadata").collect()
    if not meta or meta[0]["kind"] != kind:
        raise ValueError(f"no {kind} at {path}")
    return f"{root}/{meta[0]['saved']}"
