"""Read tokenizer files on the driver and broadcast them, so executors do not need a local copy."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

MAX_FILE_BYTES = 64 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file, raising ``ValueError`` if it is too large to broadcast."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} is larger than the {MAX_FILE_BYTES} bytes that a tokenizer may have"
        )
    return Path(path).read_bytes()


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file to the executors."""
    return spark.sparkContext.broadcast(read_tokenizer(path))
