"""The command-line runner finds the jobs that need nothing but (spark, source_dir)."""

import inspect

from sprintlake import cli


def test_cli_lists_runnable_jobs(capsys):
    found = cli.jobs()
    for name in ("status_counts_per_project", "load_warehouse", "stream_status_counts_per_project",
                 "ingest_task_snapshots", "constraint_violations"):
        assert name in found
    for fn in found.values():
        params = list(inspect.signature(fn).parameters.values())
        assert all(p.default is not inspect.Parameter.empty for p in params[2:])
    cli.main(["--list"])
    assert "status_counts_per_project" in capsys.readouterr().out.split()


def test_recommended_conf_scales_shuffle_partitions():
    from sprintlake.session import recommended_conf

    small = recommended_conf(10 * 2**30)
    large = recommended_conf(100 * 2**40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 2**40 // 10 // (128 * 2**20)
    assert large["spark.sql.adaptive.enabled"] == "true"
