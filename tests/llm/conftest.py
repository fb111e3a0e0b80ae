from __future__ import annotations

import os
import sys
from pathlib import Path

# Spark's Python workers import the library as well.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])
sys.path.insert(0, str(Path(__file__).resolve().parent))
