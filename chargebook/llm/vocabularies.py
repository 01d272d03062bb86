"""Locate vocabulary files and broadcast them to executors."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from chargebook.errors import JobError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise JobError(f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}.")
    return str(Path(folder, name))


class WorkerSingleton:
    """An object built from a vocabulary file once per Python worker and cached across tasks.

    The file is read on the driver and broadcast, so executors do not need a local copy. The
    broadcast size is independent of the input data.
    """

    def __init__(self, spark: SparkSession, path: str, factory: Callable[[str], Any]):
        self._build = factory
        self._slot = spark.sparkContext.broadcast(
            {"file": Path(path).read_text(encoding="utf-8")}
        )

    def get(self) -> Any:
        """Return the current process's instance, building it on first use."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(cache["file"])
        return cache["built"]
