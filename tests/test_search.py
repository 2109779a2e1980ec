"""Tests for the random forest hyperparameter search: trial proposals, model fits and restarts."""

from __future__ import annotations

import inspect
import math
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest
from tillroll.cli import find_jobs
from tillroll.plans import labels
from tillroll.plans.steps import models


def test_search_can_resume_at_late_trial_after_process_fork():
    resume_script = """
import subprocess, sys
from tillroll.models.search import ForestSearch
subprocess.run([sys.executable, "-V"], preexec_fn=lambda: None)  # This is how a session starts its JVM.
search = ForestSearch()
search.propose(18, [([10 + 20 * n, 10 + n, 2, 2], n % 7 / 10) for n in range(17)])
"""
    subprocess.run(
        [sys.executable, "-c", resume_script],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=60,
    )
