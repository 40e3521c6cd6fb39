"""Where jobs put checkpoints and scratch tables."""

from __future__ import annotations

from ledgerline import session


class _Context:
    def __init__(self, current=None):
        self.current = current
        self.set_to = None

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path):
        self.set_to = path
        self.current = path


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Session:
    def __init__(self, current=None, conf=None):
        self.sparkContext = _Context(current)
        self.conf = _Conf(conf or {})


def test_existing_checkpoint_folder_is_kept():
    fake = _Session(current="hdfs://shared/ckpt/app-1")
    assert session.checkpoint_dir(fake) == "hdfs://shared/ckpt/app-1"
    assert fake.sparkContext.set_to is None


def test_configured_folder_is_used_when_the_context_has_none():
    fake = _Session(conf={"spark.checkpoint.dir": "s3a://bucket/ckpt", "spark.sql.warehouse.dir": "s3a://bucket/wh"})
    assert session.checkpoint_dir(fake) == "s3a://bucket/ckpt"


def test_warehouse_folder_is_the_last_resort():
    fake = _Session(conf={"spark.sql.warehouse.dir": "s3a://bucket/wh/"})
    assert session.checkpoint_dir(fake) == "s3a://bucket/wh/_checkpoints"


def test_scratch_paths_are_new_each_time(spark):
    a, b = session.scratch_path(spark, "x"), session.scratch_path(spark, "x")
    assert a != b and a.startswith(session.checkpoint_dir(spark).rstrip("/"))


def test_command_line_runs_a_job(spark, sf_small, tmp_path, capsys):
    from ledgerline.__main__ import main

    assert main(["--list"]) == 0
    assert "star_revenue" in capsys.readouterr().out
    out = str(tmp_path / "result")
    assert main(["calendar_coverage", sf_small, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["year", "lines"]
