import datetime as dt
import os

import pytest

import brute
from landfall.operators import forms as fo
from landfall.operators import intake as op
from landfall.plans import forms as plans
from landfall.session import AS_OF
from landfall.sources import tables

# Forms made up for the test, one rule broken (or kept) at a time.
GOOD = ('{"session_id":"s","application_reference":"R","name":"Ann Bee","email":"a@b.co","gender":"male",'
        '"date_of_birth":"1990-01-02","mobile_number":"07700900123","address":{"address_line_1":"1 A St",'
        '"address_line_2":"Town","postcode":" ab1 2cd ","country":"UK"}}')
ODD_FORMS = [
    GOOD,
    GOOD.replace('"Ann Bee"', '"  Ann\\u00a0 de  la\\tBee "'),
    GOOD.replace('"Ann Bee"', '"Cher"'),
    GOOD.replace('"a@b.co"', '"a@b"'),
    GOOD.replace('"a@b.co"', '"a@b.co\\n"'),
    GOOD.replace('"male"', '"Male"'),
    GOOD.replace('"1990-01-02"', '"2023-02-30"'),
    GOOD.replace('"1990-01-02"', '"0050-01-01"'),
    GOOD.replace('"1990-01-02"', '"1899-12-31"'),
    GOOD.replace('"1990-01-02"', '"2026-03-30"'),
    GOOD.replace('"1990-01-02"', '"2026-03-29"'),
    GOOD.replace('"1990-01-02"', '"01/02/1990"'),
    GOOD.replace('"07700900123"', '7700900123'),
    GOOD.replace('"07700900123"', '"   "'),
    GOOD.replace('"mobile_number":"07700900123",', ''),
    GOOD.replace('"mobile_number"', '"phone_number":null,"mobile_number"'),
    GOOD.replace('"mobile_number"', '"phone_number":"","mobile_number"'),
    GOOD.replace('"mobile_number"', '"phone_number":"+44 (1234) 567-890","mobile_number"'),
    GOOD.replace('"address":{', '"nhs_number":"1","address":{"post_code":"X",'),
    GOOD.replace('"address":{"address_line_1":"1 A St","address_line_2":"Town","postcode":" ab1 2cd ","country":"UK"}',
                 '"address":["a","b"]'),
    GOOD.replace('"session_id":"s",', ''),
]


@pytest.fixture(scope="module")
def odd_accepted(spark):
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i + 1, base, b) for i, b in enumerate(ODD_FORMS)]
    df = spark.createDataFrame(rows, "delivery_id long, received_at timestamp, body string")
    return df


def _frames(spark, data_root, odd_accepted):
    return [odd_accepted] + [tables.deliveries(spark, os.path.join(data_root, d)) for d in ("sf0.001", "odd")]


def test_validation_issues_match_rules(spark, data_root, odd_accepted):
    for df in _frames(spark, data_root, odd_accepted):
        acc = op.accepted(df).select("delivery_id", "received_at", "parsed")
        got = {}
        for r in fo.validation_issues(acc).collect():
            got.setdefault(r.delivery_id, []).append((r.field, r.code))
        want = {}
        for r in df.collect():
            if brute.door(r.body)[0] == "ACCEPTED":
                iss = brute.issues(brute.parse(r.body))
                if iss:
                    want[r.delivery_id] = iss
        assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}
        checked = {r.delivery_id: r for r in fo.validate_contract(acc).collect()}
        for did, iss in want.items():
            assert checked[did].failed_fields == "; ".join(f for f, _ in iss)
            assert checked[did].issue_count == len(iss)


def test_too_small_message_names_the_leaf(spark, odd_accepted):
    acc = op.accepted(odd_accepted).select("delivery_id", "received_at", "parsed")
    msgs = {(r.field, r.message) for r in fo.validation_issues(acc).filter("code = 'too_small'").collect()}
    assert ("mobile_number", "mobile_number must not be empty") in msgs


def test_reshaping_rules(spark, odd_accepted):
    acc = op.accepted(odd_accepted).select("delivery_id", "received_at", "parsed")
    proj = fo.contract_projection(acc)
    names = {r.delivery_id: r for r in fo.name_split(proj).collect()}
    assert (names[1].first_name, names[1].last_name, names[1].is_mononym, names[1].middle_count) == ("Ann", "Bee", False, 0)
    assert (names[2].first_name, names[2].last_name, names[2].middle_count) == ("Ann de la", "Bee", 2)
    assert (names[3].first_name, names[3].last_name, names[3].is_mononym) == ("Cher", "", True)
    dob = {r.delivery_id: r.reason for r in fo.dob_parse(proj, AS_OF).collect()}
    assert dob[1] is None and dob[11] is None
    assert (dob[7], dob[8], dob[9], dob[10], dob[12]) == ("NOT_REAL", "NOT_REAL", "TOO_EARLY", "FUTURE", "FORMAT")
    phones = {r.delivery_id: (r.phone_plausible, r.mobile_plausible) for r in fo.phone_plausibility(proj).collect()}
    assert phones[1] == (None, True)
    assert phones[17] == (False, True)
    assert phones[18] == (True, True)
    warns = [(r.delivery_id, r.seq, r.code, r.field) for r in fo.quality_warnings(proj).collect()]
    assert (3, 1, "MONONYM", "name") in warns and (2, 1, "MIDDLE_NAME_MERGED", "name") in warns
    assert (17, 1, "IMPLAUSIBLE_PHONE_NUMBER", "phone_number") in warns


def test_drift_fields(spark, odd_accepted):
    acc = op.accepted(odd_accepted).select("delivery_id", "received_at", "parsed")
    got = {(r.delivery_id, r.field) for r in fo.drift_fields(acc).collect()}
    assert got == {(19, "nhs_number"), (19, "address.post_code"), (20, "address.0"), (20, "address.1")}


def test_geocode_never_drops_a_form(spark, small_dir):
    enriched = plans.geocode_enrich(spark, small_dir)
    assert enriched.count() == plans.contract_projection(spark, small_dir).count()
    for r in enriched.collect():
        assert (r.longitude is not None) == (r.geocode_status == "OK")
