"""A plain-Python reading of delivered CSV lines, the brute-force check of the parser."""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import defaultdict

import numpy as np

from epipanel.schema import PANEL_FIELDS

DAY = re.compile(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}")
PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
WHOLE = re.compile(r"[+-]?[0-9]+(\.0*)?")
INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def clean(text: str, first: bool) -> str:
    if text.endswith("\r"):
        text = text[:-1]
    if first and text.startswith("﻿"):
        text = text[1:]
    return text


def split(text: str) -> list[str]:
    return next(csv.reader([text], quotechar='"', doublequote=True))


def parse_day(text):
    if text is None or not DAY.fullmatch(text):
        return None
    m, d, y = (int(x) for x in text.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def typed(value, name, kind):
    if value is None or value == "":
        return None
    if name == "date":
        return parse_day(value)
    if name == "population":
        return int(value.split(".")[0]) if WHOLE.fullmatch(value) else None
    if kind == "double":
        return float(value) if PLAIN.fullmatch(value) else None
    if kind == "float":
        return float(np.float32(float(value))) if PLAIN.fullmatch(value) else None
    return value


def files(rows):
    by_file = defaultdict(dict)
    for file_id, line_no, line in rows:
        by_file[file_id][line_no] = clean(line, line_no == 1)
    return by_file


def panel_rows(rows, by_name=False):
    out = []
    names = [n for n, _ in PANEL_FIELDS]
    for file_id, lines in files(rows).items():
        if 1 not in lines:
            continue
        header = split(lines[1]) if lines[1] else [""]
        if by_name:
            trimmed = [h.strip() for h in header]
            if not all(n in trimmed for n in names):
                continue
            index = [trimmed.index(n) for n in names]
        else:
            if len(header) != 21:
                continue
            index = list(range(21))
        for line_no, text in lines.items():
            if line_no == 1 or text == "":
                continue
            f = split(text)
            out.append(
                tuple(
                    typed(f[i] if i < len(f) else None, n, t.simpleString())
                    for i, (n, t) in zip(index, PANEL_FIELDS)
                )
            )
    return out


def bad_lines(rows):
    out = []
    for file_id, lines in files(rows).items():
        header_ok = 1 in lines and len(split(lines[1]) if lines[1] else [""]) == 21
        for line_no, text in lines.items():
            if text == "":
                continue
            if not header_ok:
                out.append((file_id, line_no, "header"))
                continue
            if line_no == 1:
                continue
            f = split(text)
            if len(f) != 21:
                out.append((file_id, line_no, "width"))
            elif f[3] != "" and parse_day(f[3]) is None:
                out.append((file_id, line_no, "date"))
            elif any(
                v != "" and not (WHOLE if i == 13 else PLAIN).fullmatch(v) for i, v in enumerate(f[4:], start=4)
            ):
                out.append((file_id, line_no, "number"))
    return out


def inferred_types(rows):
    out = []
    for file_id, lines in files(rows).items():
        if 1 not in lines:
            continue
        header = split(lines[1]) if lines[1] else [""]
        values = defaultdict(list)
        for line_no, text in lines.items():
            if line_no == 1 or text == "":
                continue
            for i, v in enumerate(split(text)[: len(header)]):
                if v != "":
                    values[i].append(v)
        for i, name in enumerate(header):
            vs = values[i]
            if not vs:
                kind = "string"
            elif all(INT.fullmatch(v) and -(2**31) <= int(v) < 2**31 for v in vs):
                kind = "int"
            elif all(INT.fullmatch(v) and -(2**63) <= int(v) < 2**63 for v in vs):
                kind = "bigint"
            elif all(DEC.fullmatch(v) for v in vs):
                kind = "double"
            else:
                kind = "string"
            out.append((file_id, i + 1, name, kind))
    return out
