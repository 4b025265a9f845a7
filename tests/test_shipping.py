"""Executor-side Python code travels with the task, not as an installed package."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from pyspark import cloudpickle

from wordmouth.functions.porter import stem
from wordmouth.operators import lda_math


def test_functions_unpickle_where_the_package_is_missing():
    payload = cloudpickle.dumps((stem, lda_math.top_labels))
    script = (
        "import pickle, sys\n"
        "import numpy as np\n"
        "stem, top = pickle.loads(sys.stdin.buffer.read())\n"
        "assert stem('ponies') == 'poni'\n"
        "assert top(np.array([[0.05, 0.5, 0.45]])).tolist() == [[1, 2, -1]]\n"
        "try:\n"
        "    import wordmouth\n"
        "    sys.exit('package importable')\n"
        "except ImportError:\n"
        "    pass\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    with tempfile.TemporaryDirectory() as cwd:
        done = subprocess.run([sys.executable, "-c", script], input=payload, cwd=cwd, env=env,
                              capture_output=True, timeout=120)
    assert done.returncode == 0, done.stderr.decode()
