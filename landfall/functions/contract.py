"""The agreed input contract, held as data and compiled to Column expressions.

A body is checked field by field in contract order; each failing field gives
one issue ``struct(field, code, message)``. Everything is a native Spark
expression over the parsed VARIANT, so validation runs inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.jsonbody import array_length, field, object_keys
from landfall.functions.text import js_trim

REQUIRED = "required"      # a string, non-empty after trimming; trimmed on output
EMAIL = "email"            # a string matching EMAIL_PATTERN as sent
ENUM = "enum"              # exactly one of the allowed strings
OPTIONAL = "optional"      # may be missing; else a string (JSON null fails)
OBJECT = "object"          # an object whose own fields are checked in turn

# Email shape: no leading dot, no two dots in a row, a local part of letters,
# digits and _'+.- not ending in a dot, and a dotted domain whose last label
# has at least two letters. \z anchors at the very end (Java's $ would also
# match before a trailing newline).
EMAIL_PATTERN = (r"^(?!\.)(?!.*\.\.)[A-Za-z0-9_'+.-]*[A-Za-z0-9_+-]"
                 r"@([A-Za-z0-9][A-Za-z0-9-]*\.)+[A-Za-z]{2,}\z")

# Allowed values of gender.
GENDERS = ("male", "female", "other")


@dataclass(frozen=True)
class Rule:
    name: str
    kind: str
    allowed: tuple = ()
    fields: tuple = dc_field(default_factory=tuple)


# The contract in its declared field order; issues are reported in this order.
CONTRACT = (
    Rule("session_id", REQUIRED),
    Rule("application_reference", REQUIRED),
    Rule("name", REQUIRED),
    Rule("email", EMAIL),
    Rule("gender", ENUM, allowed=GENDERS),
    Rule("date_of_birth", REQUIRED),
    Rule("phone_number", OPTIONAL),
    Rule("mobile_number", REQUIRED),
    Rule("address", OBJECT, fields=(
        Rule("address_line_1", REQUIRED),
        Rule("address_line_2", REQUIRED),
        Rule("address_line_3", OPTIONAL),
        Rule("postcode", REQUIRED),
        Rule("country", REQUIRED),
    )),
)

INVALID_TYPE = "invalid_type"
TOO_SMALL = "too_small"
INVALID_FORMAT = "invalid_format"
INVALID_VALUE = "invalid_value"


def _issue(path: str, code: str, message) -> Column:
    msg = message if isinstance(message, Column) else F.lit(message)
    return F.struct(F.lit(path).alias("field"), F.lit(code).alias("code"), msg.alias("message"))


def _col_name(kind: str, path: str) -> str:
    return f"_{kind}_" + path.replace(".", "__")


def _leaves(contract, prefix=""):
    """(path, rule, parent object path or None) of every scalar rule, in contract order."""
    for rule in contract:
        if rule.kind == OBJECT:
            for inner in rule.fields:
                yield prefix + rule.name + "." + inner.name, inner, rule.name
        else:
            yield prefix + rule.name, rule, None


def _struct_of(rules, extra=()) -> str:
    names = [r.name for r in rules] + [e for e in extra if e not in {r.name for r in rules}]
    return "struct<" + ",".join(f"`{n}`:variant" for n in names) + ">"


def with_contract_fields(df: DataFrame, parsed: str = "parsed", contract=CONTRACT,
                         fallbacks: dict | None = None) -> DataFrame:
    """Extract every contract field once, for the rules and the projection.

    Each object is read with one cast to a struct of VARIANT fields (so each
    key is looked up once per row); then each leaf's JSON type and string value
    become plain columns. A missing field may come from a fallback key.
    Adds ``_obj_<object>`` (the object's struct, null unless an object),
    ``_type_<path>`` (JSON type name, null when missing) and ``_str_<path>``
    (string value, null unless a JSON string).
    """
    fallbacks = fallbacks or {}
    top_extra = [a for p, a in fallbacks.items() if "." not in p]
    step0 = df.withColumn("_top", F.try_variant_get(F.col(parsed), "$", _struct_of(contract, top_extra)))
    top = F.col("_top")
    subs = {}
    objects = []
    for rule in contract:
        v = top[rule.name]
        if rule.name in fallbacks:
            v = F.coalesce(v, top[fallbacks[rule.name]])
        if rule.kind == OBJECT:
            extra = [a for p, a in fallbacks.items() if p.startswith(rule.name + ".")]
            cast = F.try_variant_get(v, "$", _struct_of(rule.fields, extra))
            objects.append((_col_name("obj", rule.name), cast))
            objects.append((_col_name("objtype", rule.name), F.when(cast.isNull(), F.schema_of_variant(v))))
        else:
            subs[rule.name] = v
    step1 = step0.select("*", *[c.alias(name) for name, c in objects],
                         *[v.alias(_col_name("val", k)) for k, v in subs.items()]).drop("_top")
    leaf_cols = []
    for path, rule, parent in _leaves(contract):
        if parent is None:
            v = F.col(_col_name("val", path))
        else:
            obj = F.col(_col_name("obj", parent))
            v = obj[rule.name]
            alt = fallbacks.get(path)
            if alt:
                v = F.coalesce(v, obj[alt])
        t = F.schema_of_variant(v)
        leaf_cols.append(t.alias(_col_name("type", path)))
        leaf_cols.append(F.when(t == "STRING", F.try_variant_get(v, "$", "string")).alias(_col_name("str", path)))
    step2 = step1.select("*", *leaf_cols)
    return step2.drop(*[_col_name("val", k) for k in subs])


def _received(path: str) -> Column:
    return F.coalesce(F.lower(F.col(_col_name("type", path))), F.lit("undefined"))


def _leaf_issue(rule: Rule, path: str) -> Column:
    """Issue struct for one scalar rule over the extracted columns, or null."""
    t, text = F.col(_col_name("type", path)), F.col(_col_name("str", path))
    is_str = text.isNotNull()
    expected = _issue(path, INVALID_TYPE, F.concat(F.lit("Invalid input: expected string, received "),
                                                   _received(path)))
    if rule.kind == REQUIRED:
        return F.when(~is_str, expected).when(js_trim(text) == "", _issue(path, TOO_SMALL, f"{rule.name} must not be empty"))
    if rule.kind == EMAIL:
        return (F.when(~is_str, expected)
                .when(~text.rlike(EMAIL_PATTERN), _issue(path, INVALID_FORMAT, f"{rule.name} must be a valid email address")))
    if rule.kind == ENUM:
        allowed = " | ".join(f'"{a}"' for a in rule.allowed)
        return F.when(~F.coalesce(text.isin(*rule.allowed), F.lit(False)),
                      _issue(path, INVALID_VALUE, f"Invalid option: expected one of {allowed}"))
    if rule.kind == OPTIONAL:
        return F.when(t.isNotNull() & ~is_str, expected)
    raise ValueError(f"unknown rule kind {rule.kind}")


def contract_issues(contract=CONTRACT) -> Column:
    """array<struct<field, code, message>> of failing fields, in contract order.

    Reads the columns added by ``with_contract_fields``. An object that is not
    an object gives one issue at its own path and none for its fields.
    """
    parts = []
    for rule in contract:
        if rule.kind == OBJECT:
            obj = F.col(_col_name("obj", rule.name))
            kind = F.coalesce(F.lower(F.col(_col_name("objtype", rule.name))), F.lit("undefined"))
            nested = [_leaf_issue(inner, f"{rule.name}.{inner.name}") for inner in rule.fields]
            parts.append(F.when(obj.isNull(), F.array(_issue(
                rule.name, INVALID_TYPE, F.concat(F.lit("Invalid input: expected object, received "), kind))))
                .otherwise(F.array(*nested)))
        else:
            parts.append(F.array(_leaf_issue(rule, rule.name)))
    return F.array_compact(F.flatten(F.array(*parts)))


def failure_message(issues: Column) -> Column:
    """'Payload does not match the agreed schema: f1 m1; f2 m2'."""
    return F.concat(F.lit("Payload does not match the agreed schema: "),
                    F.array_join(F.transform(issues, lambda i: F.concat_ws(" ", i["field"], i["message"])), "; "))


def _names(contract) -> list[str]:
    return [r.name for r in contract]


def unknown_fields(parsed: Column, contract=CONTRACT) -> Column:
    """Keys outside the contract: top level first, then ``address.<key>``.

    An address given as an array reports its indexes (``address.0`` ...).
    Keys compare exactly; a repeated key appears once.
    """
    known_top = F.array(*[F.lit(n) for n in _names(contract)])
    top = F.filter(F.coalesce(object_keys(parsed), F.array().cast("array<string>")),
                   lambda k: ~F.array_contains(known_top, k))
    nested = []
    for rule in contract:
        if rule.kind != OBJECT:
            continue
        sub = field(parsed, f"$.{rule.name}")
        known = F.array(*[F.lit(n) for n in _names(rule.fields)])
        # Null unless an object.
        keys = F.filter(object_keys(sub), lambda k: ~F.array_contains(known, k))
        as_obj = F.transform(keys, lambda k: F.concat(F.lit(rule.name + "."), k))
        n = array_length(sub)
        as_arr = F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1),
                                           lambda i: F.concat(F.lit(rule.name + "."), i.cast("string"))))
        nested.append(F.coalesce(as_obj, as_arr, F.array().cast("array<string>")))
    return F.concat(top, *nested)


def contract_record(contract=CONTRACT) -> list[Column]:
    """Flat projection of a valid body from the extracted columns.

    Required strings are trimmed; email and optional strings are kept as sent;
    nested object fields take their own names; missing optional fields are null.
    """
    cols = []
    for path, rule, _ in _leaves(contract):
        text = F.col(_col_name("str", path))
        cols.append((js_trim(text) if rule.kind == REQUIRED else text).alias(rule.name))
    return cols


def contract_columns(contract=CONTRACT) -> list[str]:
    """Names of the helper columns ``with_contract_fields`` adds."""
    out = []
    for path, _, _ in _leaves(contract):
        out += [_col_name("type", path), _col_name("str", path)]
    for rule in contract:
        if rule.kind == OBJECT:
            out += [_col_name("obj", rule.name), _col_name("objtype", rule.name)]
    return out


def contract_field_names(contract=CONTRACT) -> list[str]:
    out = []
    for rule in contract:
        if rule.kind == OBJECT:
            out.extend(r.name for r in rule.fields)
        else:
            out.append(rule.name)
    return out


# Renamed fields a revised contract accepts when the agreed name is missing.
RENAMED_FIELDS = {"date_of_birth": "dob", "address.postcode": "post_code"}
