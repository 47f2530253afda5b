"""The folders of sample tables that the tests read."""

from __future__ import annotations

import os


def data_folder(name: str) -> str:
    """A sample folder (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
