"""The command-line runner finds the jobs and writes a result that reads back unchanged."""

import pytest

from pitwall import cli
from pitwall.plans import device_jobs
from pitwall.sources.workspace import fresh_dir
from tests.compare import rows_of_spark


def test_run_writes_the_result(spark, sf001):
    out = fresh_dir(spark, "cli")
    got = cli.run(spark, "device_channel_stats", sf001, out)
    assert rows_of_spark(got) == rows_of_spark(device_jobs.device_channel_stats(spark, sf001))
    with pytest.raises(SystemExit):
        cli.run(spark, "no_such_job", sf001, fresh_dir(spark, "cli"))
