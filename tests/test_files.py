"""Reading delivered files from an input folder, checked on small made-up files."""

import json
import os

from feedmerge.plans.published import full_refresh
from feedmerge.plans.unified import unified
from feedmerge.sources.files import read_csv_feed, read_feed_files, read_json_feed
from tests.compare import assert_same_rows, rows_of_spark

# Made-up files for the test: three films in every feed. CSV headers differ from the declared schema,
# since columns bind by position.
CSV = {
    "critics.csv": "film,released,press,best,reviews\nGlass Orchard,1988,52,5.9,61\n\"The Tin, the Moth\",2006,81,7.7,140\nUnder Ember,2017,33,4.2,29\n",
    "box_domestic.csv": "film,released,home\nGlass Orchard,1988,4100200\n\"The Tin, the Moth\",2006,18800000\nUnder Ember,2017,77\n",
    "box_international.csv": "film,released,abroad\nGlass Orchard,1988,350\n\"The Tin, the Moth\",2006,9400011\nUnder Ember,2017,1200000\n",
    "financials.csv": "film,released,cost,ads\nGlass Orchard,1988,2500000,90000\n\"The Tin, the Moth\",2006,14000000,6000000\nUnder Ember,2017,800000,12\n",
}
AUDIENCE = [
    {"title": "Glass Orchard", "year": 1988, "audience_avg": 5.1, "audience_count": 3004, "domestic_gross": 4000999},
    {"title": "The Tin, the Moth", "year": 2006, "audience_avg": 8.3, "audience_count": 70215, "domestic_gross": 18800000},
    {"title": "Under Ember", "year": 2017, "audience_avg": 3.9, "audience_count": 818, "domestic_gross": 77},
]
MERGED = [
    ("glass orchard", 1988, 52, 5.9, 61, 5.1, 3004, 4100200, 350, 2500000, 90000),
    ("the tin the moth", 2006, 81, 7.7, 140, 8.3, 70215, 18800000, 9400011, 14000000, 6000000),
    ("under ember", 2017, 33, 4.2, 29, 3.9, 818, 77, 1200000, 800000, 12),
]


def write_folder(root):
    for name, text in CSV.items():
        with open(os.path.join(root, name), "w") as fh:
            fh.write(text)
    os.makedirs(os.path.join(root, "audience"))
    with open(os.path.join(root, "audience", "audience.json"), "w") as fh:
        json.dump(AUDIENCE, fh, indent=2)


def test_providers_from_files(spark, tmp_path):
    write_folder(str(tmp_path))
    feeds = read_feed_files(spark, str(tmp_path))
    assert feeds["critic"].where("movie_title = 'Glass Orchard'").first().critic_score_percentage == "52"
    audience = feeds["audience"].where("title = 'Glass Orchard'").first()
    assert audience.audience_count == 3004 and audience.domestic_gross == 4000999 and audience.year == "1988"
    assert all(df.count() == 3 for df in feeds.values())


def test_unified_view_from_files(spark, tmp_path):
    write_folder(str(tmp_path))
    assert_same_rows(rows_of_spark(unified(read_feed_files(spark, str(tmp_path)))), MERGED)


def test_refresh_from_files(spark, tmp_path):
    src, out = tmp_path / "in", tmp_path / "out"
    src.mkdir()
    write_folder(str(src))
    published = full_refresh(spark, str(src), str(out), show=False, delivered_files=True)
    assert_same_rows(rows_of_spark(published.select(*[c for c in published.columns])), MERGED)
    assert sorted(d for d in os.listdir(out) if d.startswith("year=")) == ["year=1988", "year=2006", "year=2017"]


def test_an_odd_element_costs_no_other_row(spark, tmp_path):
    path = tmp_path / "odd.json"
    path.write_text(json.dumps([AUDIENCE[0], 5, AUDIENCE[1]]))
    titles = [r.title for r in read_json_feed(spark, str(path)).collect()]
    assert titles == [AUDIENCE[0]["title"], None, AUDIENCE[1]["title"]]


def test_file_readers_agree_with_landing_parsers(spark, odd, tmp_path):
    # Each delivered body written as a file and read by the file readers gives the rows the body parsers give.
    from feedmerge.plans import landing as J
    from feedmerge.sources.feeds import FEEDS_BY_NAME

    files = spark.read.parquet(f"{odd}/landing_files.parquet").collect()
    for i, f in enumerate(files):
        path = os.path.join(str(tmp_path), f"f{i}")
        with open(path, "w", newline="") as fh:
            fh.write(f.body)
        if f.feed == "audience":
            got = rows_of_spark(read_json_feed(spark, path))
            want = rows_of_spark(J.json_feed_scan(spark, odd).where(f"path = '{f.path}'").drop("path"))
        else:
            feed = FEEDS_BY_NAME[f.feed]
            got = rows_of_spark(read_csv_feed(spark, path, feed))
            cols = {"critic": ["title", "year", "critic_score_percentage", "top_critic_score", "total_critic_reviews_counted"],
                    "budget": ["title", "year", "budget", "marketing"]}.get(f.feed, ["title", "year", "box_office_gross_usd"])
            want = rows_of_spark(J.csv_feed_scan(spark, odd).where(f"path = '{f.path}'").select(*cols))
        assert_same_rows(got, want)
