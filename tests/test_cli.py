import pytest

from chatsieve import cli
from chatsieve.catalog import all_jobs
from tests.support import load


@pytest.fixture
def run(spark, monkeypatch, awkward_dir, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    path_args = [awkward_dir, "--output-dir", str(tmp_path)]
    return lambda job, *options: cli.main([job, *path_args, *options])


def test_every_job_has_a_help_page(capsys):
    parser = cli.build_parser()
    for name in all_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_report_accepts_parameters_and_writes_output(run, tmp_path):
    assert run("most_blocked_users", "--size", "3") == 0
    assert sorted(row.place for row in load(tmp_path, "most_blocked_users")) == [
        1,
        2,
        3,
    ]


@pytest.mark.parametrize(
    ("arguments", "table"),
    [
        (["moderate_asof", "--day", "2025-03-02"], "history"),
        (["moderate_topics", "--clock", "snapshot"], "topic_records"),
        (["stream_inbox", "--files-per-batch", "1", "--show", "0"], "inbox"),
    ],
)
def test_job_writes_to_output_dir(run, tmp_path, arguments, table):
    assert run(*arguments) == 0
    assert load(tmp_path, table)


def test_validation_failure_returns_nonzero_exit_code(run):
    assert run("strict_ingest", "--fail") == 1
