"""Tests for the command-line interface."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from starweave import cli
from starweave.operators.model import FactorModel, Settings
from starweave.sources.store import VersionedStore


def parse_cli_args(*args):
    return cli.build_parser().parse_args(map(str, args))


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out
        assert name in parser.format_help()


def test_options_are_parsed_as_job_parameter_types():
    assert parse_cli_args(
        "extend_id_index", "data", "--cutoff", "2023-06-01"
    ).cutoff == date(2023, 6, 1)
    args = parse_cli_args("recommend_tuned_model", "data", "--preview")
    assert (args.preview, args.half_sample, args.out_dir) == (True, False, None)


def test_job_writes_result_and_saves_model(spark, odd_site, tmp_path):
    path_args = ["--out-dir", tmp_path / "out", "--result", tmp_path / "result"]
    options = ["--k", 5, "--rank", 2, "--sweeps", 2, "--nonnegative"]
    cli.run(
        spark, parse_cli_args("recommend_all_users", odd_site, *path_args, *options)
    )

    users = [
        row
        for row in pq.read_table(tmp_path / "result").to_pylist()
        if row["side"] == "user"
    ]
    assert {len(user["recommendations"]) for user in users} == {5}
    model = FactorModel.load(VersionedStore(spark, f"{tmp_path}/out/model").latest())
    assert model.settings == Settings(rank=2, sweeps=2, nonnegative=True)
    assert model.users.count() == len(users)


def test_prints_result_when_no_result_path_is_given(spark, odd_site, capsys):
    cli.run(spark, parse_cli_args("target_users", odd_site, "--count", 2))
    assert "busy" in capsys.readouterr().out
