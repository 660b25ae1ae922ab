"""Every library module imports without a Spark session (nothing is built at import time)."""

from __future__ import annotations

import os
import pkgutil
import subprocess
import sys

import costbook


def test_modules_import_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(costbook.__path__, "costbook.")]
    code = "import importlib\nfor n in %r:\n    importlib.import_module(n)\n" % names
    root = os.path.dirname(os.path.dirname(os.path.abspath(costbook.__file__)))
    done = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert len(names) > 20
