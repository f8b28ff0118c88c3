"""Audits of landed files on hand-made manifests."""

import datetime as dt

from feedrank.plans.audits import catalog_file_order_check
from feedrank.plans.runs import first_seeing_run


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_files_older_than_their_names_say(spark):
    files = spark.createDataFrame(
        [
            ("/kev/a_2024-01-01.csv", at(9)),  # changed after the files of the 2nd and the 3rd
            ("/kev/b_2024-01-02.csv", at(5)),  # changed after the file of the 3rd
            ("/kev/c_2024-01-03.csv", at(4)),
            ("/kev/d_2024-01-03.csv", at(9)),  # same day as the one before, so in order
            ("/kev/undated.csv", at(1)),
            ("/kev/notes_2024-01-04.txt", at(1)),
        ],
        "source_file string, modified_at timestamp",
    )
    rows = {r.source_file[5]: (r.out_of_order, r.newer_named_files) for r in catalog_file_order_check(files).collect()}
    assert rows == {"a": (True, 2), "b": (True, 1), "c": (False, 0), "d": (False, 0), "u": (False, 0)}


def test_first_run_that_sees_a_file(spark):
    runs = spark.createDataFrame([(at(2), 1), (at(3), 2), (at(5), 3)], "started_at timestamp, run_seq int")
    files = spark.createDataFrame(
        [("early", at(1)), ("on the dot", at(3)), ("between", at(3, 1)), ("too late", at(6))],
        "source_file string, landed_at timestamp",
    )
    seen = {r.source_file: r.first_seq for r in first_seeing_run(files, runs).collect()}
    assert seen == {"early": 1, "on the dot": 2, "between": 3}
