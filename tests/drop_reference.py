"""A plain-Python reading of drop-file lines, line by line, to check the Spark parser against."""

from __future__ import annotations

import re
from collections import defaultdict

from parcelframe.schema import SALE_RECORD_COLUMNS, SALE_RECORD_FIELDS

RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}
INT_RE = re.compile(r"^[+-]?[0-9]+$")


def strip_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def split_fields(text: str) -> list[str]:
    fields, current, inside = [], [], False
    for ch in text:
        if ch == '"':
            inside = not inside
        if ch == "," and not inside:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    return fields


def unquote(field: str) -> str | None:
    if field == "":
        return None
    if len(field) >= 2 and field.startswith('"') and field.endswith('"'):
        return field[1:-1].replace('""', '"')
    return field


def typed(value: str | None, kind: str):
    if value is None or kind == "string":
        return value, True
    if not INT_RE.match(value):
        return None, False
    n = int(value)
    lo, hi = RANGES[kind]
    return (n, True) if lo <= n <= hi else (None, False)


def classify(rows):
    """rows: iterable of (source_file, line_no, line).  Returns (loaded, quarantined, summary)."""
    files = defaultdict(list)
    for f, n, line in rows:
        files[f].append((n, line))
    loaded, quarantined, summary = [], [], {}
    kinds = dict(SALE_RECORD_FIELDS)
    for f, lines in files.items():
        lines.sort()
        header_line = dict(lines).get(1)
        if header_line is None:
            continue
        header = strip_cr(header_line)
        names = header.split(",")
        counts = dict(n_lines=len(lines), n_blank=0, n_header_repeats=0, n_loaded=0, n_quarantined=0, n_repeated_lines=0)
        seen = set()
        for n, line in lines:
            if n == 1:
                continue
            text = strip_cr(line)
            if text == "":
                counts["n_blank"] += 1
                continue
            if text == header:
                counts["n_header_repeats"] += 1
                continue
            reason, column = None, None
            fields = split_fields(text)
            if text.count('"') % 2 == 1:
                reason = "unclosed_quote"
            elif len(fields) != len(names):
                reason = "field_count"
            values = [unquote(x) for x in fields]
            by_name = {}
            for i, name in enumerate(names):
                if name not in by_name and i < len(values):
                    by_name[name] = values[i]
            if reason is None and by_name.get("Id") is None:
                reason = "missing_id"
            record = {}
            if reason is None:
                for name in names:
                    if name in kinds:
                        _, ok = typed(by_name.get(name), kinds[name])
                        if not ok:
                            reason, column = "bad_value", name
                            break
            if reason is not None:
                counts["n_quarantined"] += 1
                quarantined.append((f, n, reason, column, text))
                continue
            for name in SALE_RECORD_COLUMNS:
                record[name] = typed(by_name.get(name), kinds[name])[0]
            counts["n_loaded"] += 1
            if text in seen:
                counts["n_repeated_lines"] += 1
            seen.add(text)
            loaded.append((f, n, *[record[c] for c in SALE_RECORD_COLUMNS]))
        summary[f] = counts
    return loaded, quarantined, summary
