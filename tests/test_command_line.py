import os
import subprocess
import sys
import tempfile

from tests.helpers import data_root


def test_runs_a_job_into_a_new_folder():
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "headcount")
    env = {**os.environ, "PYTHONPATH": os.path.dirname(os.path.dirname(__file__))}
    command = [sys.executable, "-m", "staffwise", "reporting.headcount_report",
               data_root("sf0.001"), out, "--master", "local[2]"]
    subprocess.run(command, check=True, env=env, capture_output=True, timeout=600)
    assert any(name.endswith(".parquet") for name in os.listdir(out))
    again = subprocess.run(command, env=env, capture_output=True, timeout=600)
    assert again.returncode != 0
