"""People registered more than once; all names and numbers are made up for the test."""

import random

from landfall.plans import people
from landfall.session import run_folder
from tests import made_tables

SCHEMA = "session_id string, name string, email string, date_of_birth string, mobile_number string"


def found(spark, rows):
    forms = spark.createDataFrame(rows, SCHEMA)
    return sorted(map(tuple, people.same_person(forms, run_folder(spark, "people")).collect()))


def test_forms_are_linked_by_name_and_one_more_value(spark):
    assert found(spark, [
        ("s1", "Ann  Bee", "A@x.example", "1990-01-01", "+44 7700 900001"), ("s2", "ann bee", "a@X.example", "1991-01-01", "none"),
        ("s3", "ANN BEE", "c@x.example", "1992-01-01", "07700900001"), ("s4", "Ann Bee", "d@x.example", "1993-01-01", "none"),
        ("s5", "Ann Bée", "a@x.example", "1990-01-01", "07700900001"), ("s6", "Cy Dee", "a@x.example", "1990-01-01", None),
        ("s7", "Cy Dee", "e@x.example", "1990-01-01", None)]) == [("s1", "s1", 3), ("s2", "s1", 3), ("s3", "s1", 3), ("s6", "s6", 2), ("s7", "s6", 2)]
    assert found(spark, [("s1", "Ann Bee", "a@x.example", "1990-01-01", None)]) == []


def test_long_chains_end_in_one_person(spark):
    order = random.Random(5).sample(range(100, 160), 60)
    # Neighbours in the chain share an email address or a date of birth in turns.
    rows = [(f"s{s}", "Ann Bee", f"{(k + 1) // 2}@x.example", f"day {k // 2}", None) for k, s in enumerate(order)]
    assert found(spark, rows) == [(f"s{s}", "s100", 60) for s in range(100, 160)]


def test_held_and_new_forms_are_compared(spark, tmp_path):
    folder = made_tables.write(spark, tmp_path / "tables")
    got = sorted(map(tuple, people.repeat_registrations(spark, folder).collect()))
    # All valid bodies there name the same person.
    sessions = ["a", "c", "dead", "mail", "new", "ready", "storm", "stuck", "told", "worn"]
    assert got == [(s, "a", len(sessions)) for s in sessions]
