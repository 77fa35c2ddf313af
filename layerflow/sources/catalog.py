"""The rule catalog: per-feed run parameters and rule strings, resolved into ``FeedSpec`` objects.

The catalog tables are configuration: a few rows per feed that do not grow with the data. They are
read once on the driver (behind a hard row limit) because the rules become Spark expressions; the
feeds' data itself never leaves the executors.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from layerflow.sources.tables import read_table

KNOWN_CHECKS = ("NULL", "LENGTH", "DATE", "INT", "BIGINT", "DECIMAL")


@dataclass(frozen=True)
class Check:
    name: str  # upper-cased check name
    arg: str | None


@dataclass(frozen=True)
class ColumnRule:
    column: str
    checks: tuple[Check, ...]


@dataclass(frozen=True)
class FeedSpec:
    """Everything needed to load one feed ("object") through the layers."""

    name: str
    delimiter: str
    threshold: int = 0
    file_mode: str = "ALL"
    load_type: str = "RAW"
    refined_table: str | None = None
    error_table: str | None = None
    enriched_table: str | None = None
    refined_schema: tuple[tuple[str, str], ...] = ()
    enriched_schema: tuple[tuple[str, str], ...] = ()
    partition_cols: tuple[str, ...] = ()
    labels: tuple[str, ...] | None = None
    columns: tuple[str, ...] | None = None
    mapping_problem: str | None = None
    rules: tuple[ColumnRule, ...] = ()
    date_formats: tuple[tuple[str, str], ...] = ()
    quality_problem: str | None = None
    derivations: tuple[tuple[str, str], ...] = ()
    derivation_problem: str | None = None
    quality_rows: int = 0
    derivation_rows: int = 0

    @property
    def width(self) -> int:
        return len(self.columns or ())

    @property
    def mapped(self) -> bool:
        return self.mapping_problem is None and bool(self.columns)

    def position(self, column: str) -> int | None:
        """0-based position of a mapped column, or None."""
        if not self.columns or column not in self.columns:
            return None
        return self.columns.index(column)

    @property
    def refined_columns(self) -> tuple[str, ...]:
        return tuple(n for n, _ in self.refined_schema)

    @property
    def layers(self) -> tuple[str, ...]:
        return layers_of(self.load_type)


LAYER_NAMES = ("raw_load", "ref_load", "enr_load")
_LOAD_TYPES = {
    "RAW": ("raw_load",),
    "RAW_REF": ("raw_load", "ref_load"),
    "RAW_REF_ENR": ("raw_load", "ref_load", "enr_load"),
    "REF": ("ref_load",),
    "REF_ENR": ("ref_load", "enr_load"),
    "ENR": ("enr_load",),
}


def layers_of(load_type: str | None) -> tuple[str, ...]:
    """Layers named by a load type, in run order (any case). Unknown types raise."""
    if load_type is None:
        return ()
    key = load_type.strip().upper()
    if key not in _LOAD_TYPES:
        raise ValueError(f"unknown load type {load_type!r}")
    return _LOAD_TYPES[key]


# ---------------------------------------------------------------------------------------------
# Rule-string readers. Tokens are used as written (no trimming), as the rule language defines.
# ---------------------------------------------------------------------------------------------


def parse_mapping(tag_mapping: str) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """``label|column,...`` into (labels, columns), positional."""
    labels, columns = [], []
    for entry in tag_mapping.split(","):
        parts = entry.split("|")
        labels.append(parts[0])
        columns.append(parts[1] if len(parts) > 1 else parts[0])
    return tuple(labels), tuple(columns)


def split_check(token: str) -> Check:
    """``NAME[=arg]``: the name is what precedes the last '=' (when that is not the first char)."""
    idx = token.rfind("=")
    if idx > 0:
        return Check(token[:idx].upper(), token[idx + 1:])
    return Check(token.upper(), None)


def parse_checks(dq_checks: str) -> tuple[tuple[ColumnRule, ...], list[tuple[str, str]]]:
    """``column|CHECK[=arg];...,...`` into ordered column rules and a list of (problem, detail).

    A column named twice keeps its first position and its last check list. Unknown checks are
    reported and skipped.
    """
    ordered: dict[str, tuple[Check, ...]] = {}
    problems: list[tuple[str, str]] = []
    for entry in dq_checks.split(","):
        if entry == "":
            continue
        parts = entry.split("|")
        column = parts[0]
        tokens = parts[1].split(";") if len(parts) > 1 else []
        if column in ordered:
            problems.append(("repeated_rule_column", column))
        checks = []
        for tok in tokens:
            check = split_check(tok)
            if check.name not in KNOWN_CHECKS:
                problems.append(("unknown_check", tok.split("=")[0] if "=" in tok else tok))
                continue
            if check.name == "LENGTH":
                arg = (check.arg or "").strip()
                if not (arg.isdigit() and arg.isascii()):
                    problems.append(("bad_length_arg", tok))
                    continue
            checks.append(check)
        ordered[column] = tuple(checks)
    return tuple(ColumnRule(c, ch) for c, ch in ordered.items()), problems


def parse_date_formats(text: str | None) -> tuple[tuple[str, str], ...]:
    """``column|pattern,...``; a column listed twice keeps its last pattern."""
    if not text:
        return ()
    out: dict[str, str] = {}
    for entry in text.split(","):
        if entry == "":
            continue
        parts = entry.split("|", 1)
        if len(parts) == 2:
            out[parts[0]] = parts[1]
    return tuple(out.items())


def parse_derivations(dt_list: str) -> tuple[tuple[str, str], ...]:
    """``name=sql_expression#...``, each entry split at its first '='."""
    out = []
    for entry in dt_list.split("#"):
        if entry.strip() == "":
            continue
        name, _, expr = entry.partition("=")
        out.append((name.strip(), expr))
    return tuple(out)


def parse_schema(ddl: str | None) -> tuple[tuple[str, str], ...]:
    """``name type, ...`` column DDL into pairs; commas inside parentheses stay with their type."""
    if not ddl:
        return ()
    cols, depth, cur = [], 0, []
    for ch in ddl:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            cols.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    cols.append("".join(cur))
    out = []
    for c in cols:
        c = c.strip()
        if not c:
            continue
        name, _, typ = c.partition(" ")
        out.append((name.strip(), typ.strip()))
    return tuple(out)


@dataclass(frozen=True)
class Catalog:
    feeds: dict[str, FeedSpec] = field(default_factory=dict)
    orphan_rules: tuple[tuple[str, str], ...] = ()  # (rule kind, object) for objects not configured

    def mapped(self) -> list[FeedSpec]:
        """Feeds that have exactly one distinct mapping."""
        return [f for f in self.feeds.values() if f.mapped]

    def checked(self) -> list[FeedSpec]:
        """Mapped feeds whose quality rules are not in conflict."""
        return [f for f in self.mapped() if f.quality_problem is None]

    def __getitem__(self, name: str) -> FeedSpec:
        return self.feeds[name]


def catalog_from_frames(
    feed_config: DataFrame,
    source_mappings: DataFrame,
    quality_rules: DataFrame | None = None,
    derivation_rules: DataFrame | None = None,
    objects: Iterable[str] | None = None,
) -> Catalog:
    """Resolve the catalog tables into one ``FeedSpec`` per configured object, or per one of ``objects``.

    With ``objects``, only their rows are read: a load of a few feeds need not read a large catalog.

    Several rule rows for one object are used when they agree and reported as a conflict when they
    differ; absent quality or derivation rows mean "no rules".
    """
    wanted = None if objects is None else list(objects)

    def rows_of(table: DataFrame | None, key: str) -> list[Row]:
        if table is None:
            return []
        return (table if wanted is None else table.where(F.col(key).isin(wanted))).collect()

    cfg_rows = rows_of(feed_config, "object_name")
    map_rows = rows_of(source_mappings, "object_name")
    q_rows = rows_of(quality_rules, "obj_nm")
    d_rows = rows_of(derivation_rules, "obj_nm")

    mappings: dict[str, list[str]] = {}
    for r in map_rows:
        mappings.setdefault(r["object_name"], []).append(r["tag_mapping"])
    quality: dict[str, list[tuple[str, str | None]]] = {}
    for r in q_rows:
        quality.setdefault(r["obj_nm"], []).append((r["dq_checks"], r["date_fmt_columns"]))
    derivs: dict[str, list[str]] = {}
    for r in d_rows:
        derivs.setdefault(r["obj_nm"], []).append(r["dt_list"])

    feeds: dict[str, FeedSpec] = {}
    for r in cfg_rows:
        name = r["object_name"]
        kw: dict = dict(
            name=name,
            delimiter=r["delimiter"],
            threshold=int(r["threshold_limit"]),
            file_mode=(r["file_mode"] or "ALL").upper(),
            load_type=r["load_type"] or "RAW",
            refined_table=r["refined_table"],
            error_table=r["error_table"],
            enriched_table=r["enriched_table"],
            refined_schema=parse_schema(r["refined_schema"]),
            enriched_schema=parse_schema(r["enriched_schema"]),
            partition_cols=tuple(p.strip() for p in (r["partition_cols"] or "").split(",") if p.strip()),
        )
        distinct_maps = sorted(set(mappings.get(name, [])))
        if not distinct_maps:
            kw["mapping_problem"] = "no_mapping"
        elif len(distinct_maps) > 1:
            kw["mapping_problem"] = "conflicting_mapping"
        else:
            kw["labels"], kw["columns"] = parse_mapping(distinct_maps[0])
        q = quality.get(name, [])
        kw["quality_rows"] = len(q)
        distinct_q = sorted(set(q), key=lambda x: (x[0], x[1] or ""))
        if len(distinct_q) > 1:
            kw["quality_problem"] = "conflicting_quality"
        elif distinct_q:
            rules, _ = parse_checks(distinct_q[0][0])
            kw["rules"] = rules
            kw["date_formats"] = parse_date_formats(distinct_q[0][1])
        d = derivs.get(name, [])
        kw["derivation_rows"] = len(d)
        distinct_d = sorted(set(d))
        if len(distinct_d) > 1:
            kw["derivation_problem"] = "conflicting_derivation"
        elif distinct_d:
            kw["derivations"] = parse_derivations(distinct_d[0])
        feeds[name] = FeedSpec(**kw)

    orphans = sorted(
        {("mapping", o) for o in mappings if o not in feeds}
        | {("quality", o) for o in quality if o not in feeds}
        | {("derivation", o) for o in derivs if o not in feeds}
    )
    return Catalog(feeds=feeds, orphan_rules=tuple(orphans))


def load_catalog(spark: SparkSession, data_dir: str, objects: Iterable[str] | None = None) -> Catalog:
    """Read the four catalog tables from ``data_dir`` and resolve them, for all feeds or for ``objects``."""
    return catalog_from_frames(
        read_table(spark, data_dir, "feed_config"),
        read_table(spark, data_dir, "source_mappings"),
        read_table(spark, data_dir, "quality_rules"),
        read_table(spark, data_dir, "derivation_rules"),
        objects,
    )
