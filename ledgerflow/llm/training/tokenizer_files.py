"""Path resolution for tokenizer vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver needs the file; executors receive its contents as a broadcast.
    """
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return Path(directory, filename)
