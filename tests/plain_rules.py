"""A plain-Python statement of the request text rules, used to check the
Spark jobs row by row on small tables."""

from __future__ import annotations

import datetime as dt
import json

import regex

TOKEN = regex.compile(r"[\p{L}\p{N}]+")
MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august",
          "september", "october", "november", "december"]
SUFFIXES = ("st", "nd", "rd", "th")


def tokens(text):
    if text is None:
        return None
    return [t.lower() for t in TOKEN.findall(text)]


def normalize(text, lexicon):
    t = tokens(text)
    return None if t is None else [lexicon.get(x, x) for x in t]


def places(cities):
    out = {}
    for c in cities:
        if c is None:
            continue
        tk = tokens(c)
        if 1 <= len(tk) <= 3:
            out[" ".join(tk)] = len(tk)
    return out


def mentions(query_tokens, place_set):
    found = []
    for p in range(len(query_tokens or [])):
        for n in (3, 2, 1):
            if p + n <= len(query_tokens):
                cand = " ".join(query_tokens[p:p + n])
                if place_set.get(cand) == n:
                    found.append((p, cand, n))
                    break
    return found


def route(query_tokens, found):
    if query_tokens is None:
        return None, None
    marks = [(i, t) for i, t in enumerate(query_tokens) if t in ("from", "to")]
    origin = destination = None
    for k, (i, kind) in enumerate(marks):
        nxt = marks[k + 1][0] if k + 1 < len(marks) else len(query_tokens)
        inside = [m for m in found if i < m[0] < nxt]
        if inside:
            if kind == "from":
                origin = inside[0][1]
            else:
                destination = inside[0][1]
    return origin, destination


def _num(tok, lo, hi, suffix=False):
    body = tok
    if suffix:
        for s in SUFFIXES:
            if tok.endswith(s) and tok[: -len(s)].isdigit():
                body = tok[: -len(s)]
                break
    if body.isascii() and body.isdigit() and lo <= len(body) <= hi:
        return int(body)
    return None


def _year(tok):
    return int(tok) if tok.isascii() and tok.isdigit() and len(tok) == 4 else None


def _month(tok):
    return MONTHS.index(tok) + 1 if tok in MONTHS else None


def date_parts(date_tokens):
    """Scans the tokens with the four forms; returns (day, month, year)."""
    t = date_tokens or []
    day = month = year = None
    p = 0
    while p < len(t):
        got = None

        def g(k, p=p):
            return t[p + k] if p + k < len(t) else None

        # YYYY M D
        if g(2) is not None and _year(g(0)) and _num(g(1), 1, 2) is not None and _num(g(2), 1, 2) is not None:
            got = (_num(g(2), 1, 2), _num(g(1), 1, 2), _year(g(0)), 3)
        # D M YYYY
        elif g(2) is not None and _num(g(0), 1, 2) is not None and _num(g(1), 1, 2) is not None and _year(g(2)):
            got = (_num(g(0), 1, 2), _num(g(1), 1, 2), _year(g(2)), 3)
        # D [of] MONTH [YYYY]
        elif _num(g(0) or "", 1, 2, True) is not None and (
            _month(g(1) or "") or (g(1) == "of" and _month(g(2) or ""))
        ):
            k = 2 if g(1) == "of" and _month(g(2) or "") else 1
            y = _year(g(k + 1) or "")
            got = (_num(g(0), 1, 2, True), _month(g(k)), y, k + 1 + (1 if y else 0))
        # MONTH D [YYYY]
        elif _month(g(0) or "") and g(1) is not None and _num(g(1), 1, 2, True) is not None:
            y = _year(g(2) or "")
            got = (_num(g(1), 1, 2, True), _month(g(0)), y, 2 + (1 if y else 0))
        if got:
            d, m, y, used = got
            day = d if d is not None else day
            month = m if m is not None else month
            year = y if y is not None else year
            p += used
        else:
            p += 1
    return day, month, year


def calendar_date(day, month, year):
    if None in (day, month, year):
        return None
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def json_object(body):
    try:
        v = json.loads(body)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, dict) else None
