"""Parsing of raw request bodies and their canonical content hash.

A body is parsed once into a VARIANT and carried through every later rule.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.text import JSON_WS_CLASS

# Largest accepted body in UTF-8 bytes (1 MiB).
MAX_BODY_BYTES = 1_048_576

# Door verdicts, in the order they are checked.
OVERSIZE = "OVERSIZE"
MALFORMED = "MALFORMED"
NOT_OBJECT = "NOT_OBJECT"
ACCEPTED = "ACCEPTED"
REJECT_VERDICTS = (OVERSIZE, MALFORMED, NOT_OBJECT)

# Spark's JSON parser stops after the first complete value and ignores what
# follows. To accept only bodies that are exactly one value, the body is
# parsed as the first element of an array whose second element is a marker
# string no sender writes; trailing text either breaks the parse or displaces
# the marker.
_END_MARK = "\u0000landfall:end-of-body"
_END_MARK_JSON = '"\\u0000landfall:end-of-body"'


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it.

    Spark computes an expression again in each branch of a condition that reads it.
    """
    return F.transform(F.array(value), use)[0]


def body_too_large(body: Column) -> Column:
    return F.octet_length(body) > F.lit(MAX_BODY_BYTES)


def parse_exactly_one(body: Column) -> Column:
    """VARIANT of a body that is exactly one JSON value, else null.

    Surrounding JSON white space is allowed; a repeated object key keeps its
    last value (needs ``spark.sql.variant.allowDuplicateKeys``).
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit("\n," + _END_MARK_JSON + "]")))
    intact = lambda w: ((F.try_variant_get(w, "$[1]", "string") == F.lit(_END_MARK))
                        & F.try_variant_get(w, "$[2]", "variant").isNull())
    return once(wrapped, lambda w: F.when(intact(w), F.try_variant_get(w, "$[0]", "variant")))


def json_kind(body: Column) -> Column:
    """Kind of an already-parsed body from its first significant character."""
    first = F.regexp_extract(body, rf"^{JSON_WS_CLASS}*+(.)", 1)
    return (F.when(first == "{", F.lit("object"))
            .when(first == "[", F.lit("array"))
            .when(first == '"', F.lit("string"))
            .when(first.isin("t", "f"), F.lit("boolean"))
            .when(first == "n", F.lit("null"))
            .otherwise(F.lit("number")))


def door_verdict(body: Column, parsed: Column) -> Column:
    return (F.when(body_too_large(body), F.lit(OVERSIZE))
            .when(parsed.isNull(), F.lit(MALFORMED))
            .when(json_kind(body) != "object", F.lit(NOT_OBJECT))
            .otherwise(F.lit(ACCEPTED)))


# Tokens of compact JSON text: a string (kept whole), a number, or a run of
# other characters (punctuation and literals). Possessive quantifiers keep
# long strings from recursing.
_JSON_TOKEN = r'("[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+\-]*+|[^"0-9\-]++)'
# A number token outside any string is preceded by '[', ':' or ','.
_HAS_NUMBER = r"[\[:,]-?[0-9]"


def _number_as_double(token: Column) -> Column:
    d = token.try_cast("double")
    return (F.when(~token.rlike(r"^-?[0-9]"), token)
            .when(d == 0, F.lit("0"))
            .otherwise(d.cast("string")))


def canonical_json(parsed: Column) -> Column:
    """Canonical text of a parsed JSON value.

    Object keys come out sorted at every depth with no insignificant white
    space, escapes are rendered one way, and a repeated key has its last value.
    Numbers are compared as doubles: every number token is rendered from its
    double value (zero as 0), so 100, 100.0, 1e2 and 1.0E2 agree. Texts with
    no number outside a string are used as they are.
    """
    def renumbered(text: Column) -> Column:
        tokens = F.regexp_extract_all(text, F.lit(_JSON_TOKEN), 1)
        return F.when(text.rlike(_HAS_NUMBER), F.array_join(F.transform(tokens, _number_as_double), "")).otherwise(text)

    return once(F.to_json(parsed), renumbered)


def content_hash(canonical: Column) -> Column:
    """Lower-case hex SHA-256 of the canonical text's UTF-8 bytes."""
    return F.sha2(canonical, 256)


def field(parsed: Column, path: str) -> Column:
    """Sub-value at a JSON path as VARIANT; SQL null when the path is missing."""
    return F.try_variant_get(parsed, path, "variant")


def json_type(sub: Column) -> Column:
    """Type name of a sub-value: STRING, OBJECT<...>, ARRAY<...>, VOID (JSON null), ...;
    null when missing."""
    return F.schema_of_variant(sub)


def is_string(sub: Column) -> Column:
    return F.coalesce(json_type(sub) == F.lit("STRING"), F.lit(False))


def is_object(sub: Column) -> Column:
    return F.coalesce(json_type(sub).startswith("OBJECT"), F.lit(False))


def as_string(sub: Column) -> Column:
    """The string value of a sub-value that is a JSON string, else null."""
    return F.when(is_string(sub), F.try_variant_get(sub, "$", "string"))


def object_keys(sub: Column) -> Column:
    """Distinct keys of a JSON object sub-value, sorted; null when not an object."""
    return F.map_keys(F.try_variant_get(sub, "$", "map<string,variant>"))


def array_length(sub: Column) -> Column:
    return F.size(F.try_variant_get(sub, "$", "array<variant>"))
