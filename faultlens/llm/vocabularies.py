"""Locate pretrained tokenizer files."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path to a file in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver reads the file; its contents are broadcast to the executors.
    """
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)
