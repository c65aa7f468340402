import pytest

from scrimmage.__main__ import discover_jobs, main
from tests.support import records


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_report_accepts_options_and_writes_to_named_directory(
    spark, small_dir, output_dir
):
    option = 'split={"train": [2019], "val": 2020}'
    main(
        [
            "split_position_mix",
            "--input",
            small_dir,
            "--output",
            output_dir,
            "--set",
            option,
        ]
    )
    output_df = (
        spark.read.parquet(f"{output_dir}/split_position_mix")
        .select("split", "seasons")
        .distinct()
    )
    assert records(output_df) == [("test", "2024"), ("train", "2019"), ("val", "2020")]


def test_rejects_unknown_option(capsys):
    with pytest.raises(SystemExit):
        main(["bye_weeks", "--input", "anywhere", "--set", "colour=1"])
    assert "no option colour" in capsys.readouterr().err
