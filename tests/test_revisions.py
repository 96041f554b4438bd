"""Revised exports of the register against the severity of the tables they add up to."""

from __future__ import annotations

import os
import tempfile

import pytest

from roadrisk.plans import revisions
from roadrisk.plans.severity import severity_by_street
from roadrisk.sources.ingest import SOURCE_SCHEMAS

from .compare import spark_rows


def _export(spark, reports, people):
    """Made-up rows: (id, parish, street) and (id, injury) of drivers."""
    report = "accident_id long, parish string, street string"
    person = "accident_id long, injury string"
    made = {"accident_reports": spark.createDataFrame(reports, report),
            "accident_drivers": spark.createDataFrame(people, person),
            "accident_passengers": spark.createDataFrame([], person)}
    return {t: spark.createDataFrame([], SOURCE_SCHEMAS[t]).unionByName(df, allowMissingColumns=True)
            for t, df in made.items()}


def _rows(df):
    return sorted(spark_rows(df), key=repr)


def test_revisions_replace_whole_accidents(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="revisions-"), "store")
    with pytest.raises(FileNotFoundError):
        revisions.current_severity(spark, store)
    first = _export(spark, [(1, "P", "A"), (1, "P", "A"), (2, "P", "B"), (3, None, "C"), (4, "P", None)],
                    [(1, None), (2, "Morto"), (3, "Ferido leve"), (9, "Morto")])
    second = _export(spark, [(2, "P", "A"), (4, None, "C")], [(2, "Ferido grave"), (1, "Morto")])
    third = _export(spark, [(1, "P", "A")], [])
    # Accident 1 is named by the second export's drivers only, so its report goes until the third.
    states = [[(1, "P", "A"), (1, "P", "A"), (2, "P", "B"), (3, None, "C"), (4, "P", None)],
              [(2, "P", "A"), (3, None, "C"), (4, None, "C")],
              [(1, "P", "A"), (2, "P", "A"), (3, None, "C"), (4, None, "C")]]
    people = [[(1, None), (2, "Morto"), (3, "Ferido leve"), (9, "Morto")],
              [(1, "Morto"), (2, "Ferido grave"), (3, "Ferido leve"), (9, "Morto")],
              [(2, "Ferido grave"), (3, "Ferido leve"), (9, "Morto")]]
    for export, reports, injured in zip((first, second, third), states, people):
        whole = _export(spark, reports, injured)
        expected = _rows(severity_by_street(*[whole[t] for t in revisions.REGISTER_TABLES]))
        for _ in range(2):  # taking in the same export again changes nothing
            revisions.apply_revision(spark, export, store)
            assert _rows(revisions.current_severity(spark, store)) == expected
            for table in revisions.REGISTER_TABLES:
                assert _rows(revisions.current_table(spark, store, table)) == _rows(whole[table])


def test_a_failed_revision_does_not_count(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="revisions-"), "store")
    revisions.apply_revision(spark, _export(spark, [(1, "P", "A")], [(1, "Morto")]), store)
    before = _rows(revisions.current_severity(spark, store))
    broken = _export(spark, [(1, "P", "B")], [])
    del broken["accident_passengers"]
    with pytest.raises(KeyError):
        revisions.apply_revision(spark, broken, store)
    assert _rows(revisions.current_severity(spark, store)) == before
