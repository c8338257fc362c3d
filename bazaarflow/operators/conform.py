"""Declared table specifications, typing of raw text, and rule checks.

An :class:`Entity` describes one typed table once, as data: its columns,
how each is parsed from raw text, which columns must be present and how long
text may be, its key and its references. One loader then serves every table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import is_lineage
from ..functions.text import clean_text, exceeds_length

Parser = Callable[[Column], Column]

# Spark types by the SQL names the specifications use.
SPARK_TYPES: dict[str, T.DataType] = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


@dataclass(frozen=True)
class Field:
    """One typed column: its Spark type, parser of cleaned text and rules."""

    name: str
    data_type: str = "string"
    parser: Parser | None = None
    max_length: int | None = None
    required: bool = False


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Entity:
    """A declared typed table fed by one raw table."""

    name: str
    raw_name: str
    fields: tuple[Field, ...]
    key: str | None = None
    foreign_keys: tuple[ForeignKey, ...] = ()
    # Known columns the declaration lacks but the data carries; parsed when present.
    extra_fields: tuple[Field, ...] = ()
    # True when appends may widen the table with columns the input adds.
    widen: bool = False

    @property
    def column_names(self) -> list[str]:
        return [f.name for f in self.fields]

    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(f.name, SPARK_TYPES[f.data_type]) for f in self.fields]
        )

    def field(self, name: str) -> Field:
        for f in self.fields + self.extra_fields:
            if f.name == name:
                return f
        raise KeyError(name)


# Name of the column carrying the violated rules of a row.
VIOLATIONS = "_violations"


def _typed_column(df: DataFrame, f: Field) -> Column:
    if f.name not in df.columns:
        return F.lit(None).cast(f.data_type).alias(f.name)
    source_type = df.schema[f.name].dataType
    target = SPARK_TYPES[f.data_type]
    if source_type == target and not isinstance(target, T.StringType):
        # Already typed upstream (e.g. a numeric Parquet column): keep as given.
        return F.col(f.name).alias(f.name)
    cleaned = clean_text(F.col(f.name))
    if f.parser is not None:
        return f.parser(cleaned).cast(f.data_type).alias(f.name)
    return cleaned.try_cast(f.data_type).alias(f.name)


def type_rows(df: DataFrame, entity: Entity, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type raw rows into the entity's columns, in declaration order.

    Text is trimmed and empty text becomes null; each column then goes
    through its parser, so text that does not parse is null. Declared columns
    missing from the input are null. When the entity widens, input columns
    beyond the declaration follow: known extras typed by their parsers, any
    other column as cleaned text. Columns named in ``keep`` pass through
    untouched (lineage such as the source position).
    """
    cols = [_typed_column(df, f) for f in entity.fields]
    if entity.widen:
        declared = set(entity.column_names) | set(keep)
        extras = {f.name: f for f in entity.extra_fields}
        for name in df.columns:
            if name in declared or is_lineage(name):
                continue
            extra = extras.get(name, Field(name))
            cols.append(_typed_column(df, extra))
    cols.extend(F.col(k) for k in keep if k in df.columns)
    return df.select(*cols)


def rule_checks(entity: Entity) -> list[tuple[str, str, int | None, Column]]:
    """(rule, column, max_length, violated) for every blocking rule of the entity."""
    checks: list[tuple[str, str, int | None, Column]] = []
    for f in entity.fields:
        if f.required:
            checks.append(("not_null", f.name, None, F.col(f.name).isNull()))
    for f in entity.fields:
        if f.max_length is not None:
            checks.append(("max_length", f.name, f.max_length, exceeds_length(f.name, f.max_length)))
    return checks


def with_violations(typed: DataFrame, entity: Entity) -> DataFrame:
    """Add an array of ``rule:column`` texts naming every rule the row breaks."""
    flags = [F.when(cond, F.lit(f"{rule}:{col}")) for rule, col, _, cond in rule_checks(entity)]
    if not flags:
        return typed.withColumn(VIOLATIONS, F.array().cast("array<string>"))
    return typed.withColumn(VIOLATIONS, F.filter(F.array(*flags), lambda x: x.isNotNull()))


def accepted_rows(typed: DataFrame, entity: Entity) -> DataFrame:
    """Rows that break no blocking rule, without the violation column."""
    checks = rule_checks(entity)
    if not checks:
        return typed
    broken = checks[0][3]
    for _, _, _, cond in checks[1:]:
        broken = broken | cond
    return typed.where(~broken)


def rejected_rows(raw: DataFrame, entity: Entity) -> DataFrame:
    """Quarantine records: the raw values as JSON text plus the broken rules.

    ``rule`` and ``column`` name the first broken rule; ``violations`` lists
    them all.
    """
    raw_cols = [c for c in raw.columns if not is_lineage(c)]
    keep = tuple(c for c in raw.columns if is_lineage(c))
    staged = raw.select(
        "*", F.to_json(
            F.struct(*[F.col(f"`{c}`").cast("string").alias(c) for c in raw_cols]),
            {"ignoreNullFields": "false"},
        ).alias("_record")
    )
    typed = with_violations(type_rows(staged, entity, keep=keep + ("_record",)), entity)
    bad = typed.where(F.size(VIOLATIONS) > 0)
    first = F.split(F.col(VIOLATIONS)[0], ":", 2)
    extra = [F.col(c) for c in ("_source_file",) if c in raw.columns]
    return bad.select(
        F.lit(entity.name).alias("table_name"),
        first[0].alias("rule"),
        first[1].alias("column"),
        F.col(VIOLATIONS).alias("violations"),
        F.col("_record").alias("record"),
        *extra,
    )
