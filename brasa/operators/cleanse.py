"""Cleansing policies over a declarative column spec.

One spec says how each column is parsed; the policy says what a failure means:

* `strict_clean`   – drop exact repeats, drop rows with any NULL, then drop a row on any parse
                     failure, negative number or placeholder slug (marketing silver).
* `lenient_clean`  – drop exact repeats, then keep every row; failures become NULL (finance silver).
* `required_clean` – drop exact repeats, drop rows whose required columns are NULL after parsing, and
                     strip the sign of amounts (the strict ledger).

Each policy is one `select` and at most one `filter`, so Catalyst fuses the work into a single stage
around the de-duplication shuffle.  De-duplication is a hash aggregate with map-side combining, so a
large group of identical copies collapses before it is shuffled.

Whether a row is valid depends only on the row, so the strict and required policies drop invalid rows
*before* de-duplicating: only surviving rows are shuffled.  When the source guarantees that rows
sharing a key are copies (`ColumnSpec.copy_key`), the shuffle carries only the key and the columns that a
job asks for instead of every raw column.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brasa.functions.parse import COMMERCE_DATE_FORMATS, parse_date, parse_decimal, parse_int, parse_timestamp
from brasa.functions.text import SLUG_NULL_TOKENS_MARKETING, null_tokens, slugify


@dataclass(frozen=True)
class ColumnSpec:
    """How each listed column is parsed; columns not listed pass through unchanged."""

    dates: tuple[str, ...] = ()
    timestamps: tuple[str, ...] = ()
    ints: tuple[str, ...] = ()
    decimals: tuple[str, ...] = ()
    slugs: tuple[str, ...] = ()
    date_formats: tuple[str, ...] = tuple(COMMERCE_DATE_FORMATS)
    slug_null_tokens: tuple[str, ...] = tuple(SLUG_NULL_TOKENS_MARKETING)
    int_type: str = "int"
    decimal_precision: int = 18
    decimal_scale: int = 2
    overrides: dict[str, Column] = field(default_factory=dict)
    copy_key: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        parsed = set(self.dates) | set(self.timestamps) | set(self.ints) | set(self.decimals) | set(self.slugs) | set(self.overrides)
        if parsed & set(self.copy_key):
            raise ValueError("copy-key columns must pass through unparsed")

    def parsed(self, name: str) -> Column | None:
        if name in self.overrides:
            return self.overrides[name]
        if name in self.dates:
            return parse_date(name, list(self.date_formats))
        if name in self.timestamps:
            return parse_timestamp(name)
        if name in self.ints:
            return parse_int(name, self.int_type)
        if name in self.decimals:
            return parse_decimal(name, self.decimal_precision, self.decimal_scale)
        if name in self.slugs:
            return slugify(name)
        return None


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a whole row (as JSON, so NULL and '' differ): equal rows, equal digests."""
    return F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns])), 256)


def dedup_exact(df: DataFrame, copy_key: tuple[str, ...] = (), columns: list[str] | None = None) -> DataFrame:
    """Remove rows identical in every column, and return `columns` (all by default).

    A job that needs a few columns names them; only those are then shuffled, with the copy key, whose
    rows the source guarantees to be identical, or else with a digest of the whole row.  All columns
    are grouping keys, so Spark hashes the rows and never sorts them.
    """
    if columns is None:
        return df.distinct()
    if copy_key:
        return df.select(*copy_key, *[c for c in columns if c not in copy_key]).distinct().select(*columns)
    return df.select(row_digest(df.columns).alias("__row"), *columns).distinct().drop("__row")


def stamp(df: DataFrame, run_ts: dt.datetime, name: str = "ingest_timestamp") -> DataFrame:
    """Add one load time for the whole run."""
    return df.withColumn(name, F.lit(run_ts).cast("timestamp"))


def _ok_column(name: str) -> str:
    return f"__ok_{name}"


def _parsed_and_checks(base: DataFrame, spec: ColumnSpec) -> tuple[list[Column], list[Column]]:
    cols, oks = [], []
    for name in base.columns:
        value = spec.parsed(name)
        if value is None:
            cols.append(F.col(name))
            continue
        if name in spec.slugs:
            ok = ~value.isin(list(spec.slug_null_tokens))
        elif name in spec.ints or name in spec.decimals:
            ok = value.isNotNull() & (value >= 0)
        else:
            ok = value.isNotNull()
        cols.append(value.alias(name))
        oks.append(ok)
    return cols, oks


def strict_clean(
    df: DataFrame,
    spec: ColumnSpec,
    run_ts: dt.datetime | None,
    extra_checks: dict[str, Column] | None = None,
    deduplicate: bool = True,
    columns: list[str] | None = None,
) -> DataFrame:
    """Drop repeats, rows with any NULL, and rows whose listed columns fail to parse.

    A number fails when it is negative, a slug when it is a placeholder token ('' passes).
    `extra_checks` are further named predicates over the parsed row that must hold.  A stream that
    de-duplicates on its own passes `deduplicate=False`; `run_ts=None` adds no load time;
    `columns` limits the result to the columns a job needs (see `dedup_exact`).
    """
    base = df.na.drop(how="any")
    cols, oks = _parsed_and_checks(base, spec)
    flags = [f"__ok{i}" for i in range(len(oks))]
    exact = deduplicate and not spec.copy_key
    raw = [F.col(c).alias(f"__raw_{c}") for c in df.columns] if exact else []
    staged = base.select(*raw, *cols, *[ok.alias(f) for ok, f in zip(oks, flags)])
    cond = F.lit(True)
    for f in flags:
        cond = cond & F.col(f)
    for check in (extra_checks or {}).values():
        cond = cond & check
    valid = staged.filter(cond)
    if not deduplicate:
        out = valid.select(*(columns or df.columns))
    elif spec.copy_key:
        # Key columns are ids that pass through unparsed, so the parsed key equals the raw key.
        out = dedup_exact(valid.select(*df.columns), spec.copy_key, columns)
    else:
        survivors = dedup_exact(valid.select(*[F.col(f"__raw_{c}").alias(c) for c in df.columns]), columns=columns)
        out = survivors.select(*_parsed_and_checks(survivors, spec)[0])
    return out if run_ts is None else stamp(out, run_ts)


def lenient_clean(
    df: DataFrame, spec: ColumnSpec, run_ts: dt.datetime, null_negatives: bool = False, columns: list[str] | None = None
) -> DataFrame:
    """Drop repeats and keep every row; a value that fails to parse (or a placeholder slug) is NULL."""
    base = dedup_exact(df, spec.copy_key, columns)
    cols = []
    for name in base.columns:
        value = spec.parsed(name)
        if value is None:
            cols.append(F.col(name))
            continue
        if name in spec.slugs:
            value = F.when(~value.isin(list(spec.slug_null_tokens)), value)
        elif null_negatives and (name in spec.ints or name in spec.decimals):
            value = F.when(value >= 0, value)
        cols.append(value.alias(name))
    return stamp(base.select(*cols), run_ts)


def required_clean(
    df: DataFrame, spec: ColumnSpec, required: list[str], unsigned: list[str], columns: list[str]
) -> DataFrame:
    """Drop repeats, parse, drop rows with a NULL required column, and make `unsigned` columns absolute.

    Rows failing a required column are dropped before de-duplication, and the survivors are parsed
    again after it, so only rows that will be kept are shuffled.
    """

    def parse(frame: DataFrame) -> list[Column]:
        out = []
        for name in frame.columns:
            value = spec.parsed(name)
            if value is None:
                value = F.col(name)
            elif name in spec.slugs:
                value = F.when(~value.isin(list(spec.slug_null_tokens)), value)
            if name in unsigned:
                value = F.abs(value)
            out.append(value.alias(name))
        return out

    raw_cols = df.columns
    staged = df.select(*[F.col(c).alias(f"__raw_{c}") for c in raw_cols], *parse(df))
    cond = F.lit(True)
    for name in required:
        cond = cond & F.col(name).isNotNull()
    survivors = staged.filter(cond).select(*[F.col(f"__raw_{c}").alias(c) for c in raw_cols])
    deduped = dedup_exact(survivors, spec.copy_key, columns)
    return deduped.select(*parse(deduped)).select(*columns)


def normalize_strings(df: DataFrame) -> DataFrame:
    """Trim every string column and turn placeholder tokens into NULL; other columns are unchanged."""
    return df.select(
        *[
            null_tokens(f.name).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def remap_values(c: str, mapping: dict[str, str | None], keep_unmatched: bool = True) -> Column:
    """Map synonyms and typos to a canonical value (or NULL); unmatched values stay unless told not to."""
    value = F.col(c)
    out = value if keep_unmatched else F.lit(None).cast("string")
    for old, new in mapping.items():
        out = F.when(value == old, F.lit(new).cast("string")).otherwise(out)
    return out
