"""A small source folder whose every row is made up for the tests, so that results can be written out by hand."""

import datetime as dt
import json

from landfall.session import AS_OF

SCHEMAS = {
    "deliveries": "delivery_id long, received_at timestamp, body string",
    "geocode_replies": "reply_id long, postcode string, status_code int, longitude double, latitude double, replied_at timestamp",
    "held_forms": "form_id string, session_id string, application_reference string, raw_payload string, received_at timestamp",
    "form_attempts": "attempt_id long, form_id string, ts timestamp, kind string, error_code string, claimed_at timestamp",
    "form_events": "event_id long, form_id string, event_type string, error_code string, detail string, created_at timestamp",
    "email_attempts": "send_id long, form_id string, kind string, ts timestamp, error string",
    "email_replies": "reply_id long, form_id string, status_code int, replied_at timestamp",
    "bot_handoffs": "handoff_id long, form_id string, delivered_at timestamp, consumer string",
    "retry_requests": "request_id long, requested_at timestamp, form_ids array<string>, session_ids array<string>, statuses array<string>, "
                      "process_now boolean, requested_by string",
}


def day(n, minute=0):
    """Midnight of a day in March 2026 plus some minutes."""
    return dt.datetime(2026, 3, n, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def body(session, postcode="AA1 1AA", **changes):
    form = {"session_id": session, "application_reference": "R-" + session, "name": "Ann Bee", "email": "ann@example.com", "gender": "female",
            "date_of_birth": "1990-01-02", "mobile_number": "07700900123",
            "address": {"address_line_1": "1 Road", "address_line_2": "Town", "postcode": postcode, "country": "UK"}} | changes
    return json.dumps({k: v for k, v in form.items() if v is not None})


def tables():
    """Forms: ``ready`` and ``told`` are done, ``invalid`` and ``dead`` parked, ``new`` waits, ``stuck`` is with a crashed worker."""
    held = [("ready", 1, {}), ("told", 2, {}), ("invalid", 3, {"email": "none"}), ("dead", 4, {}), ("new", 5, {}), ("stuck", 6, {}), ("mail", 7, {}), ("worn", 7, {})]
    attempts = []

    def log(form, n, minute, kind, code=None, claimed=None):
        attempts.append((len(attempts) + 1, form, day(n, minute), kind, code, claimed))

    log("told", 2, 0, "CLAIM")
    log("told", 2, 0, "FAILURE", "GEOCODE_UNAVAILABLE", day(2))
    log("told", 2, 0, "RETRY")
    for form, n in (("ready", 1), ("told", 2), ("mail", 7), ("worn", 7)):
        log(form, n, 1, "CLAIM")
        log(form, n, 2, "SUCCESS", None, day(n, 1))
    log("invalid", 3, 1, "CLAIM")
    log("invalid", 3, 2, "FAILURE", "SCHEMA_VALIDATION_FAILED", day(3, 1))
    for k in range(5):
        log("dead", 4, 10 * k + 1, "CLAIM")
        log("dead", 4, 10 * k + 2, "FAILURE", "GEOCODE_UNAVAILABLE", day(4, 10 * k + 1))
    log("stuck", 6, 1, "CLAIM")
    sends = [("ready", 1, 3, "CLAIM", None), ("ready", 1, 4, "SENT", None), ("told", 2, 3, "CLAIM", None), ("told", 2, 4, "FAILED", "timeout")]
    sends += [("mail", 8, 10 * k + j, kind, error) for k in range(5) for j, kind, error in ((1, "CLAIM", None), (2, "FAILED", "timeout"))]
    sends += [("worn", 9, 10 * k, "CLAIM", None) for k in range(5)]
    events = [("ready", "RECEIVED", None, 0), ("ready", "NAME_SPLIT_AMBIGUOUS", "MONONYM", 2), ("ready", "TRANSFORMED", None, 2),
              ("invalid", "RECEIVED", None, 0), ("invalid", "VALIDATION_FAILED", "SCHEMA_VALIDATION_FAILED", 2)]
    events = [(k, form, kind, code, None, day(1 if form == "ready" else 3, minute)) for k, (form, kind, code, minute) in enumerate(events, 1)]
    deliveries = [body("ready"), body("ready", name="Other Name"), body("a"), body("a"), body("a", email="no mail"), "not json",
                  body("b", date_of_birth=None, dob="1990-01-02"), body("c", "zz9 9zz "), *[body("storm")] * 10]
    return {
        "deliveries": [(k, day(10 + (k > 4), k), text) for k, text in enumerate(deliveries, 1)],
        "geocode_replies": [(1, "aa1 1aa", 200, 0.5, 51.5, day(1))],
        "held_forms": [(form, form, f"R-{form}", body(form, **changes), day(n)) for form, n, changes in held],
        "form_attempts": attempts,
        "form_events": events + events[:1],
        "email_attempts": [(k, form, kind, day(n, minute), error) for k, (form, n, minute, kind, error) in enumerate(sends, 1)],
        "email_replies": [(1, "told", 500, AS_OF), (2, "told", 200, AS_OF), (3, "mail", None, AS_OF)],
        "bot_handoffs": [(1, "ready", day(2), "bot")] * 2,
        "retry_requests": [(1, day(20), None, None, ["DEAD_LETTER"], True, "ops")],
    }


def write(spark, folder):
    for name, rows in tables().items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
