"""File formats: explicit-schema reads, CSV round trips and published snapshots."""

import os
import tempfile

import pytest

from courtside.operators.clean import clean_matches, union_match_files
from courtside.sources.snapshots import publish, read_current
from courtside.sources.tables import read_match_layouts


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_files_align_by_name_with_missing_columns(spark):
    d = scratch()
    with open(os.path.join(d, "a.csv"), "w") as f:
        f.write("tourney_id,match_num,winner_name,loser_name,tourney_date,surface\nT1,1,Ann,Bob,20200106,Hard\n")
    with open(os.path.join(d, "b.csv"), "w") as f:
        f.write("loser_name,surface,match_num,tourney_id,winner_name,tourney_date,w_ace\nCid,Clay,2,T2,Dan,20200113.0,NA\n")
    tour, _ = read_match_layouts(spark, [os.path.join(d, "a.csv"), os.path.join(d, "b.csv")], fmt="csv")
    got = {r.tourney_id: r for r in clean_matches(tour).collect()}
    assert got["T1"].winner_name == "Ann" and got["T2"].loser_name == "Cid" and got["T2"].surface == "Clay"
    assert str(got["T2"].match_date) == "2020-01-13" and got["T2"].winner_ace is None


def test_no_match_file_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        read_match_layouts(spark, [], [])
    with pytest.raises(FileNotFoundError):
        union_match_files([])


def test_snapshots_publish_complete_versions(spark):
    root = os.path.join(scratch(), "players")
    one = spark.createDataFrame([(1, "A")], "id long, name string")
    two = spark.createDataFrame([(1, "B"), (2, "C")], "id long, name string")
    publish(one, root)
    assert read_current(spark, root).count() == 1
    publish(two, root)
    assert sorted(r.name for r in read_current(spark, root).collect()) == ["B", "C"]
