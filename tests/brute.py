"""Plain-Python statement of how delivered lines are typed, for cross-checking."""

from __future__ import annotations

import datetime as dt
import re

from strata.schemas import BRONZE, SOURCE_FILES

_INT = re.compile(r"[+-]?[0-9]+")
_ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
_COMPACT = re.compile(r"[0-9]{8}")
_RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def _date(text: str):
    try:
        if _ISO.fullmatch(text):
            return dt.date(int(text[:4]), int(text[5:7]), int(text[8:10]))
        if _COMPACT.fullmatch(text):
            return dt.date(int(text[:4]), int(text[4:6]), int(text[6:8]))
    except ValueError:
        return None
    return None


def type_line(line: str, table: str):
    """(reason or None, typed values or None)."""
    schema = BRONZE[table]
    fields = line.split(",")
    if len(fields) != len(schema.fields):
        return "field_count", None
    values = []
    for text, field in zip(fields, schema.fields):
        kind = field.dataType.simpleString()
        if text == "":
            values.append(None)
        elif kind == "string":
            if len(text) > 50:
                return "too_long", None
            values.append(text)
        elif kind in _RANGES:
            lo, hi = _RANGES[kind]
            if not _INT.fullmatch(text) or not lo <= int(text) <= hi:
                return "bad_integer", None
            values.append(int(text))
        else:
            d = _date(text)
            if d is None:
                return "bad_date", None
            values.append(d)
    return None, tuple(values)


def type_delivery(rows):
    """rows: (file_name, line_no, line). Returns (accepted per table, rejects)."""
    by_file = {}
    for f, n, line in rows:
        by_file.setdefault(f, []).append((n, line))
    accepted, rejects = {}, []
    for file_name, table in SOURCE_FILES:
        lines = sorted(by_file.get(file_name, []))
        accepted[table] = []
        for n, line in lines[1:]:
            reason, values = type_line(line, table)
            if reason:
                rejects.append((file_name, n, line, reason))
            else:
                accepted[table].append((n,) + values)
    return accepted, rejects
