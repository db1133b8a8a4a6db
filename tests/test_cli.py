import os

import pytest

from feedmerge import cli
from tests.test_files import MERGED, write_folder
from tests.compare import assert_same_rows, rows_of_spark
from feedmerge.sinks.publish import read_table


def test_both_locations_are_required():
    with pytest.raises(SystemExit):
        cli.parse_args(["--input", "/somewhere"])
    with pytest.raises(SystemExit):
        cli.parse_args(["--output", "/somewhere"])


def test_cli_refresh_from_delivered_files(spark, tmp_path):
    src, out = tmp_path / "in", tmp_path / "out"
    src.mkdir()
    write_folder(str(src))
    cli.main(["--delivered-files", "--no-preview", "--input", str(src), "--output", str(out)])
    assert_same_rows(rows_of_spark(read_table(spark, str(out))), MERGED)
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
