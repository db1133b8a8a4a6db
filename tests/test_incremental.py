"""Loading waiting files onto the feeds and republishing, checked row by row."""

import os
import shutil

import pytest

from feedmerge.plans import incremental as I
from feedmerge.plans.unified import current_unified_view
from feedmerge.schemas import UNIFIED_COLUMNS
from feedmerge.sources.feeds import read_feeds, read_landing
from feedmerge.sources.landing import loaded_rows
from tests.brute_force import current_view
from tests.compare import assert_same_rows, rows_of_spark


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_republished_from_old_and_new_deliveries(spark, request, folder, tmp_path):
    source = request.getfixturevalue(folder)
    new = loaded_rows(read_landing(spark, source))
    feeds = {name: df.unionByName(new[name]) for name, df in read_feeds(spark, source).items()}
    got = I.incremental_refresh(spark, source, f"{tmp_path}/loads", f"{tmp_path}/out")
    assert got.columns == UNIFIED_COLUMNS
    first = rows_of_spark(got)
    assert_same_rows(first, current_view(feeds))
    again = I.incremental_refresh(spark, source, f"{tmp_path}/loads", f"{tmp_path}/out")
    assert_same_rows(rows_of_spark(again), first)
    loaded = I.extended_feeds(spark, source, f"{tmp_path}/loads")
    assert {n: df.count() for n, df in loaded.items()} == {n: df.count() for n, df in feeds.items()}


def test_a_stopped_load_counts_for_nothing(spark, odd, tmp_path):
    loads = f"{tmp_path}/loads"
    feeds, files = read_feeds(spark, odd), read_landing(spark, odd)
    I.load_files(spark, files, feeds, loads)
    whole = {n: df.count() for n, df in I.extended_feeds(spark, odd, loads).items()}
    # The same folder without its completion marker is what a stopped write leaves.
    done = os.path.join(loads, os.listdir(loads)[0])
    shutil.copytree(done, f"{tmp_path}/stopped/part", ignore=shutil.ignore_patterns("_SUCCESS", "._SUCCESS.crc"))
    stopped = f"{tmp_path}/stopped"
    assert {n: df.count() for n, df in I.extended_feeds(spark, odd, stopped).items()} == {n: df.count() for n, df in feeds.items()}
    I.load_files(spark, files, I.extended_feeds(spark, odd, stopped), stopped)
    assert {n: df.count() for n, df in I.extended_feeds(spark, odd, stopped).items()} == whole


def test_without_waiting_files_nothing_changes(spark, odd, tmp_path):
    feeds = read_feeds(spark, odd)
    I.load_files(spark, read_landing(spark, odd).where("false"), feeds, f"{tmp_path}/loads")
    view = I.current_unified(I.extended_feeds(spark, odd, f"{tmp_path}/loads"))
    assert_same_rows(rows_of_spark(view), rows_of_spark(current_unified_view(spark, odd)))
