"""Helpers shared by the tests."""

import os
from pathlib import Path

DATA = Path(__file__).parent / "data"


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd copy beside them)."""
    return Path(os.environ["TEST_DATA_DIR"])


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
