"""Lets the tests import the plain-Python versions beside them."""

import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parent))
