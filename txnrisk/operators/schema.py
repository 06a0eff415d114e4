"""Column-name and column-role operators.  None of these starts a Spark job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

KEY = "TransactionID"
LABEL = "isFraud"

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
CATEGORICAL_TYPES = (T.StringType, T.BooleanType)


def normalized_name(name: str) -> str:
    """'-' becomes '_' and outer white space goes; case is kept."""
    return name.replace("-", "_").strip()


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized name in one projection.

    Fails, naming both, when two columns would get the same name.  Applying it
    twice equals applying it once.
    """
    new = [normalized_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {old!r} both normalize to {n!r}")
        seen[n] = old
    if new == df.columns:
        return df
    return df.toDF(*new)


@dataclass(frozen=True)
class Alignment:
    column: str
    in_train: bool
    in_test: bool
    kept: bool
    train_type: str | None
    test_type: str | None


def align(train: DataFrame, test: DataFrame, keep: tuple[str, ...] = (LABEL,)) -> list[Alignment]:
    """Which columns train and test share (names compare exactly).

    A column is kept when both tables have it or it is listed in ``keep``
    (the label, which only train has).  Types are reported, not reconciled.
    """
    tr = {f.name: f.dataType.simpleString() for f in train.schema.fields}
    te = {f.name: f.dataType.simpleString() for f in test.schema.fields}
    out = []
    for name in sorted(set(tr) | set(te)):
        kept = (name in tr and name in te) or (name in keep and name in tr)
        out.append(Alignment(name, name in tr, name in te, kept, tr.get(name), te.get(name)))
    return out


def aligned_columns(train: DataFrame, test: DataFrame, keep: tuple[str, ...] = (LABEL,)) -> list[str]:
    """Kept column names in code-point order: the column order of aligned tables."""
    return [a.column for a in align(train, test, keep) if a.kept]


def role_of(data_type: T.DataType, name: str, key: str = KEY, label: str = LABEL) -> str:
    if name == key:
        return "key"
    if name == label:
        return "label"
    if isinstance(data_type, NUMERIC_TYPES):
        return "numeric"
    if isinstance(data_type, CATEGORICAL_TYPES):
        return "categorical"
    return "unused"


def column_roles(df: DataFrame, key: str = KEY, label: str = LABEL) -> list[tuple[str, str, str, int | None]]:
    """(column, type, role, rank) for every column; rank is the 0-based place
    among columns of the same role in code-point name order."""
    fields = sorted(df.schema.fields, key=lambda f: f.name)
    counters: dict[str, int] = {}
    out = []
    for f in fields:
        role = role_of(f.dataType, f.name, key, label)
        rank = None
        if role not in ("key", "label"):
            rank = counters.get(role, 0)
            counters[role] = rank + 1
        out.append((f.name, f.dataType.simpleString(), role, rank))
    return out
