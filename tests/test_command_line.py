from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from fitloom.cli import discover_jobs, build_parser, main
from fitloom.storage import get_checkpoint_dir
from tests.support import read_csv


def test_cli_runs_job_on_files_and_saves_result(spark, tmp_path, out):
    (tmp_path / "prices").mkdir()
    (tmp_path / "prices" / "a.txt").write_text("1 2\n6\n")
    main(
        [
            "summarise_price_files",
            "--input-dir",
            f"{tmp_path}/prices",
            "--output-dir",
            f"{out}/csv",
            "--save",
            f"{out}/table",
        ]
    )
    assert pq.read_table(f"{out}/table").to_pylist() == [
        {"n": 3, "mean_price": 3.0, "var_price": pytest.approx(14 / 3)}
    ]
    assert read_csv(f"{out}/csv")[0]["mean_price"] == "3.0"


def test_option_types_match_job_parameter_types():
    parser = build_parser()
    assert all(name in parser.format_help() for name in discover_jobs())
    assert parser.parse_args(
        ["scan_flip_crop_pad", "--data-dir", "d", "--shape", "1", "2", "3"]
    ).shape == [1, 2, 3]
    assert (
        parser.parse_args(
            ["embedding_linear_map", "--data-dir", "d", "--no-intercept"]
        ).intercept
        is False
    )
    argv = [
        "throttle_message_files",
        "--input-path",
        "i",
        "--output-dir",
        "o",
        "--gap-by-handler",
        '{"help": 2}',
    ]
    assert parser.parse_args(argv).gap_by_handler == {"help": 2}


def test_cluster_requires_explicit_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))
