"""Stored bodies judged anew, compared with later ones and masked, on a small source folder."""

import json

import pytest
from pyspark.sql import functions as F

import brute
from landfall.functions import jsonbody as jb
from landfall.functions import masking
from landfall.operators import lifecycle as lc
from landfall.plans import service, stored
from landfall.session import run_folder
from landfall.sources import batches, tables
from tests import made_tables
from tests.made_tables import day


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return made_tables.write(spark, tmp_path_factory.mktemp("made") / "tables")


def test_a_rebuilt_target_replaces_the_old_one(spark, folder):
    root = run_folder(spark, "rebuild")
    service.run_service(spark, folder, root)
    now = lambda table: service.as_it_stands(spark, folder, root, table)
    before = {r.form_id for r in batches.read_committed(spark, root, "target").collect()}
    ready = {r.form_id for r in lc.fold(now("held"), now("attempts")).filter("status = 'READY'").collect()}
    assert before < ready  # forms that were ready before the service ran have no row here yet
    # The lookup provider corrected its reply, which is made up for the test: no postcode is found any more.
    replies = spark.createDataFrame([(9, "AA1 1AA", 404, None, None, day(30))], made_tables.SCHEMAS["geocode_replies"])
    for batch, answers, passing in ((1, tables.geocode_replies(spark, folder), ready), (1, replies, set()), (2, tables.geocode_replies(spark, folder), ready)):
        report = stored.run_rebuild(now("held"), now("attempts"), answers, root, batch).collect()
        assert {r.form_id for r in report} == ready and {r.form_id for r in report if r.new_status == "READY"} == passing
        assert {(r.error_code, r.last_name) for r in report} == ({(None, "Bee")} if passing else {("GEOCODE_REJECTED", None)})
        target = batches.read_committed(spark, root, "target").collect()
        assert len(target) == len(passing) and {r.form_id for r in target} == passing


def test_masked_bodies_keep_all_else(spark, small_dir):
    keep = {"session_id", "application_reference", "gender"}
    got = {r.form_id: (brute.canonical(json.loads(r.body)), r.masked) for r in stored.redact_stored_bodies(spark, small_dir).collect()}
    held = tables.held_forms(spark, small_dir).collect()
    assert len(got) == len(held)
    for form in held:
        body = json.loads(form.raw_payload)
        hide = [k for k, v in body.items() if k not in keep and v is not None] if isinstance(body, dict) else None
        want = "[redacted]" if hide is None else body | dict.fromkeys(hide, "[redacted]")
        assert got[form.form_id] == (brute.canonical(want), 1 if hide is None else len(hide))


# Bodies made up for the test.
@pytest.mark.parametrize("body, want, count", [
    ('{"a":1,"a":2,"c":{"d":[1],"e":null,"f":5},"A":1.50,"b":null}', {"a": "[redacted]", "c": {"d": "[redacted]", "e": None, "f": 5}, "A": 1.5, "b": None}, 2),
    ('{"c":"text"}', {"c": "text"}, 0), ('{"c":{}}', {"c": {}}, 0), ("{}", {}, 0), ("[1]", "[redacted]", 1), ("null", "[redacted]", 1)])
def test_values_are_masked_by_path(spark, body, want, count):
    parsed = spark.createDataFrame([(body,)], "body string").select(jb.parse_exactly_one(F.col("body")).alias("p"))
    paths = ["a", "c.d", "c.e"]
    row = parsed.select(F.to_json(masking.masked(F.col("p"), paths)), masking.masked_count(F.col("p"), paths)).first()
    assert (json.loads(row[0]), row[1]) == (want, count)
