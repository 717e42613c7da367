"""Masking values inside JSON bodies, by path, without leaving the JVM.

A path names a key of the object or, with dots, one of an object inside it:
``email``, ``address.postcode``. Keys compare exactly.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions import jsonbody as jb

MARK = "[redacted]"


def _grouped(paths: Iterable[str]) -> dict[str, list[str]]:
    """First key of each path, with what follows it; nothing follows a key that is masked as a whole."""
    inner: dict[str, list[str]] = {}
    whole = set()
    for path in paths:
        key, _, rest = path.partition(".")
        inner.setdefault(key, []).append(rest)
        if not rest:
            whole.add(key)
    return {key: [] if key in whole else rests for key, rests in inner.items()}


def _is_null(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value)


def _values(value: Column) -> Column:
    """The members of a JSON object; null for any other value."""
    return F.when(jb.is_object(value), F.try_variant_get(value, "$", "map<string,variant>"))


def _hidden(key: Column, grouped: dict[str, list[str]], known: Iterable[str] | None) -> Column:
    """Whether a key's value is masked as a whole: by its path or, if ``known`` is given, as an unknown key."""
    listed = key.isin([k for k, rests in grouped.items() if not rests])
    return listed if known is None else listed | ~key.isin(list(known))


def masked(value: Column, paths: Iterable[str], known: Iterable[str] | None = None) -> Column:
    """``value`` (VARIANT) with the values at ``paths`` replaced by a mark, whatever their type.

    With ``known``, so are those of all keys that it doesn't name. JSON null stays,
    as do all keys. A value that is no object is masked as a whole.
    """
    grouped, mark = _grouped(paths), F.parse_json(F.lit(f'"{MARK}"'))

    def member(key: Column, old: Column) -> Column:
        new = F.when(_is_null(old), F.parse_json(F.lit("null"))).when(_hidden(key, grouped, known), mark)
        for name, rests in grouped.items():
            if rests:
                new = new.when((key == name) & jb.is_object(old), masked(old, rests))
        return new.otherwise(old)

    return F.coalesce(F.to_variant_object(F.transform_values(_values(value), member)), mark)


def masked_count(value: Column, paths: Iterable[str], known: Iterable[str] | None = None) -> Column:
    """How many values ``masked`` replaces."""
    grouped = _grouped(paths)
    whole = F.size(F.map_filter(_values(value), lambda key, old: _hidden(key, grouped, known) & ~_is_null(old)))
    count = F.when(jb.is_object(value), whole).otherwise(1)
    for name, rests in grouped.items():
        if rests:
            inner = F.element_at(_values(value), name)
            count = count + F.when(jb.is_object(inner), masked_count(inner, rests)).otherwise(0)
    return count
