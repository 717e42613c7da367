"""Rules that reshape a valid form: name split, date of birth, phone checks,
gender mapping and postcode normalisation. All native Column expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.text import WS_CLASS, js_trim, split_ws

# Reasons a date of birth is refused, in the order they are checked.
DOB_FORMAT = "FORMAT"
DOB_NOT_REAL = "NOT_REAL"
DOB_TOO_EARLY = "TOO_EARLY"
DOB_FUTURE = "FUTURE"

# Gender as sent -> gender as stored.
GENDER_MAP = {"male": "male", "female": "female", "other": "prefer-not-to-say"}

# A UK number after dropping white space, parentheses and hyphens: +44 or 0,
# then 9 or 10 ASCII digits and nothing else.
PHONE_PATTERN = r"^(\+44[0-9]{9,10}|0[0-9]{9,10})\z"
_PHONE_NOISE = "[" + WS_CLASS[1:-1] + r"()\-]"


def name_parts(name: Column) -> Column:
    """struct(first_name, last_name, is_mononym, middle_count) of a trimmed name.

    One token: first name is it, last name ''. Otherwise the last token is the
    last name and all earlier tokens, joined by one space, the first name.
    """
    return parts_of_tokens(name_tokens(name))


def name_tokens(name: Column) -> Column:
    return split_ws(js_trim(name))


def parts_of_tokens(tokens: Column) -> Column:
    n = F.size(tokens)
    first = F.when(n == 1, F.element_at(tokens, 1)).otherwise(
        F.array_join(F.slice(tokens, 1, F.greatest(n - 1, F.lit(1))), " "))
    last = F.when(n == 1, F.lit("")).otherwise(F.element_at(tokens, -1))
    return F.struct(first.alias("first_name"), last.alias("last_name"),
                    (n == 1).alias("is_mononym"),
                    F.greatest(n - 2, F.lit(0)).cast("int").alias("middle_count"))


def dob_check(raw: Column, as_of: _dt.datetime) -> Column:
    """struct(date_of_birth date, reason string) of a date-of-birth text.

    Checked in order: FORMAT (exactly dddd-dd-dd), NOT_REAL (a real calendar
    date with year at least 100), TOO_EARLY (before 1900), FUTURE (after the
    UTC date of ``as_of``). The date is null unless every check passes.
    """
    s = js_trim(raw)
    d = as_date(s)
    reason = dob_refusal(s, d, as_of)
    return F.struct(F.when(reason.isNull(), d).alias("date_of_birth"), reason.alias("reason"))


def as_date(trimmed: Column) -> Column:
    return F.try_to_date(trimmed, "yyyy-MM-dd")


def dob_refusal(s: Column, d: Column, as_of: _dt.datetime) -> Column:
    """Why a trimmed date-of-birth text ``s``, read as date ``d``, is refused; null if it is not."""
    today = F.lit(as_of.astimezone(_dt.timezone.utc).date())
    shaped = F.coalesce(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.lit(False))
    real = (d.isNotNull() & (F.date_format(d, "yyyy-MM-dd") == s)
            & (F.substring(s, 1, 4).cast("int") >= 100))
    return (F.when(~shaped, F.lit(DOB_FORMAT))
            .when(~F.coalesce(real, F.lit(False)), F.lit(DOB_NOT_REAL))
            .when(F.year(d) < 1900, F.lit(DOB_TOO_EARLY))
            .when(d > today, F.lit(DOB_FUTURE)))


def phone_plausible(number: Column) -> Column:
    """True/false for a present number, null when missing. '' is implausible."""
    cleaned = F.regexp_replace(number, _PHONE_NOISE, "")
    return F.when(number.isNotNull(), F.coalesce(cleaned.rlike(PHONE_PATTERN), F.lit(False)))


def mapped_gender(gender: Column) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in GENDER_MAP.items() for x in kv]), gender)


def normalised_postcode(postcode: Column) -> Column:
    """Trimmed of white space and upper-cased; shared by lookup and storage."""
    return F.upper(js_trim(postcode))
