"""The command line lists every job and runs one."""

from __future__ import annotations

import os
import tempfile

from conftest import tables_dir
from ledgerview.__main__ import job_names, main


def test_every_job_is_listed():
    names = job_names()
    assert "publish_reports" in names and "category_sales_for_year" in names
    assert not any(n.startswith("_") for n in names)


def test_a_job_writes_its_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="ledgerview-cli-"), "result")
    assert main(["current_products", tables_dir("sf0.001"), "--output", out]) == 0
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    # the shared session is still usable afterwards
    assert spark.range(3).count() == 3
