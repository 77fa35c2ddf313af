"""A plain-Python statement of the refined layer, used to check the Spark plans row by row.

It follows the rule language directly (positional mapping, quote-aware split, per-unit gate,
column checks, date normalisation) on rows fetched with DuckDB, independent of the Spark code.
"""

from __future__ import annotations

import datetime as dt
import decimal
import re

import duckdb

WS = "".join(chr(i) for i in range(0x21))
JAVA_DOUBLE = re.compile(r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))")


def jtrim(s):
    return s.strip(WS)


def split(line, delim):
    return re.split(re.escape(delim) + r'(?=(?:[^"]*+"[^"]*+")*+[^"]*+\Z)', line)


def tokens(pattern):
    out, i = [], 0
    while i < len(pattern):
        j = i
        while j < len(pattern) and pattern[j] == pattern[i]:
            j += 1
        out.append(("field" if pattern[i].isalpha() else "lit", pattern[i:j]))
        i = j
    return out


def _build(values):
    y, mo, d = values.get("y", 1970), values.get("M", 1), values.get("d", 1)
    h, mi, s = values.get("H", 0), values.get("m", 0), values.get("s", 0)
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def legacy_prefix(value, pattern):
    """Read like a non-lenient SimpleDateFormat: blanks before numbers, trailing text ignored."""
    toks, pos, values = tokens(pattern), 0, {}
    for k, (kind, text) in enumerate(toks):
        if kind == "lit":
            if value[pos:pos + len(text)] != text:
                return None
            pos += len(text)
            continue
        while pos < len(value) and value[pos] in " \t":
            pos += 1
        abut = k + 1 < len(toks) and toks[k + 1][0] == "field"
        start = pos
        if abut:
            pos += len(text)
            if not value[start:pos].isdigit() or len(value[start:pos]) != len(text) or not value[start:pos].isascii():
                return None
        else:
            while pos < len(value) and value[pos].isascii() and value[pos].isdigit():
                pos += 1
            if pos == start:
                return None
        values[text[0]] = int(value[start:pos])
    return _build(values)


def whole(value, pattern):
    """Whole-string reading with unpadded numbers (1-2 digits, years up to 9)."""
    toks, pos, values = tokens(pattern), 0, {}
    for k, (kind, text) in enumerate(toks):
        if kind == "lit":
            if value[pos:pos + len(text)] != text:
                return None
            pos += len(text)
            continue
        abut = k + 1 < len(toks) and toks[k + 1][0] == "field"
        limit = len(text) if abut else (9 if text[0] == "y" else max(2, len(text)))
        start = pos
        while pos < len(value) and pos - start < limit and value[pos].isascii() and value[pos].isdigit():
            pos += 1
        if pos == start or (abut and pos - start != len(text)):
            return None
        values[text[0]] = int(value[start:pos])
    if pos != len(value):
        return None
    return _build(values)


def fails(check, arg, c):
    t = jtrim(c) if c is not None else None
    if check == "NULL":
        return c is None or t == "" or c.lower() in ("null", "nul")
    if check == "LENGTH":
        return c is None or t == "" or len(t) != int(arg)
    if check in ("INT", "BIGINT"):
        if c is None or c == "" or c.lower() == "null":
            return False
        return not (t.isascii() and t.isdigit())
    if check == "DECIMAL":
        return c is None or not JAVA_DOUBLE.fullmatch(t)
    if check == "DATE":
        if c is None:
            return True
        return c != "00000000" and legacy_prefix(c, arg) is None
    raise ValueError(check)


MESSAGES = {"NULL": "column is null", "LENGTH": "column length is not matching", "DATE": "column has Date format mismatch",
            "INT": "column is Not an Integer", "BIGINT": "column is Not an Integer", "DECIMAL": "column is Not a Double"}


def refined(data_dir):
    con = duckdb.connect()
    q = lambda sql: con.execute(sql.replace("T(", f"read_parquet('{data_dir}/").replace(")T", ".parquet')")).fetchall()
    cfg = {r[0]: r for r in q("SELECT object_name, delimiter, threshold_limit, upper(file_mode), refined_schema FROM T(feed_config)T")}
    maps, quality = {}, {}
    for o, m in q("SELECT object_name, tag_mapping FROM T(source_mappings)T"):
        maps.setdefault(o, set()).add(m)
    for o, dq, dfc in q("SELECT obj_nm, dq_checks, date_fmt_columns FROM T(quality_rules)T"):
        quality.setdefault(o, set()).add((dq, dfc))
    lines = q("SELECT object_name, file_path, line_no, value FROM T(landing_lines)T")
    out = {}
    feeds = {}
    for o, (_, delim, thr, mode, rschema) in cfg.items():
        if len(maps.get(o, ())) != 1 or len(quality.get(o, ())) > 1:
            continue
        cols = [e.split("|")[1] for e in next(iter(maps[o])).split(",")]
        refined_cols = [c.strip().split(" ")[0] for c in rschema.split(",")] if rschema else cols
        rules, dates = {}, {}
        if quality.get(o):
            dq, dfc = next(iter(quality[o]))
            for e in dq.split(","):
                col, checks = e.split("|")[0], e.split("|")[1].split(";")
                parsed = []
                for ch in checks:
                    i = ch.rfind("=")
                    name, arg = (ch[:i], ch[i + 1:]) if i > 0 else (ch, None)
                    if name.upper() in MESSAGES:
                        parsed.append((name.upper(), arg))
                rules[col] = parsed
            for e in (dfc or "").split(","):
                if "|" in e:
                    dates[e.split("|")[0]] = e.split("|", 1)[1]
        feeds[o] = (delim, thr, mode, cols, [c for c in cols if c in refined_cols], rules, dates)
    units = {}
    recs = []
    for o, path, no, value in lines:
        if o not in feeds:
            continue
        delim, thr, mode, cols, scope, rules, dates = feeds[o]
        fields = split(value, delim)
        valid = len(fields) == len(cols) and re.search("[0-9]", value) is not None
        unit = (o, path if mode == "SEQ" else "")
        n, v = units.get(unit, (0, 0))
        units[unit] = (n + 1, v + int(valid))
        if valid:
            recs.append((o, path, no, unit, dict(zip(cols, fields))))
    for o, path, no, unit, rec in recs:
        n, v = units[unit]
        delim, thr, mode, cols, scope, rules, dates = feeds[o]
        if not (n > 0 and 100 * v >= thr * n):
            continue
        ecol, edesc = [], []
        for col, checks in rules.items():
            if col not in scope:
                continue
            for name, arg in checks:
                if fails(name, arg, rec.get(col)):
                    ecol.append(col)
                    edesc.append(f"{col} {MESSAGES[name]}")
        clean = not ecol
        values = {}
        for c in scope:
            x = rec[c]
            if clean and c in dates:
                p = whole(x, dates[c])
                x = f"{p.year:04d}-{p:%m-%d %H:%M:%S}" if p else None
            values[c] = x
        out[(path, no)] = (o, clean, "|".join(ecol), "|".join(edesc) if ecol else "VALID", values)
    return out


def amount(text):
    try:
        d = decimal.Decimal(jtrim(text))
    except (decimal.InvalidOperation, TypeError):
        return None
    if not d.is_finite():
        return None
    q = d.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return q if abs(q) < decimal.Decimal("1e16") else None


def raw_records(data_dir):
    """Valid lines of every mapped feed without a gate, with the feed's parsed rules.

    Returns (records, feeds): records are (object, file_path, line_no, {column: text}); feeds map a
    feed to (columns, rules or None when its quality rows conflict).
    """
    con = duckdb.connect()
    q = lambda sql: con.execute(sql.replace("T(", f"read_parquet('{data_dir}/").replace(")T", ".parquet')")).fetchall()
    cfg = {r[0]: r[1] for r in q("SELECT object_name, delimiter FROM T(feed_config)T")}
    maps, quality = {}, {}
    for o, m in q("SELECT object_name, tag_mapping FROM T(source_mappings)T"):
        maps.setdefault(o, set()).add(m)
    for o, dq, dfc in q("SELECT obj_nm, dq_checks, date_fmt_columns FROM T(quality_rules)T"):
        quality.setdefault(o, set()).add((dq, dfc))
    feeds = {}
    for o, delim in cfg.items():
        if len(maps.get(o, ())) != 1:
            continue
        cols = [e.split("|")[1] for e in next(iter(maps[o])).split(",")]
        rules = None
        if len(quality.get(o, ())) <= 1:
            rules = {}
            for dq, _ in quality.get(o, ()):
                for e in dq.split(","):
                    col, checks = e.split("|")[0], e.split("|")[1].split(";")
                    parsed = []
                    for ch in checks:
                        i = ch.rfind("=")
                        name, arg = (ch[:i], ch[i + 1:]) if i > 0 else (ch, None)
                        if name.upper() in MESSAGES:
                            parsed.append((name.upper(), arg))
                    rules[col] = parsed
        feeds[o] = (delim, cols, rules)
    recs = []
    for o, path, no, value in q("SELECT object_name, file_path, line_no, value FROM T(landing_lines)T"):
        if o not in feeds:
            continue
        delim, cols, _ = feeds[o]
        fields = split(value, delim)
        if len(fields) == len(cols) and re.search("[0-9]", value):
            recs.append((o, path, no, dict(zip(cols, fields))))
    return recs, feeds
