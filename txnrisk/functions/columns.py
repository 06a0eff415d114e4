"""Column expressions used across the library."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent, outer white space allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

LONG_MIN = -(2 ** 63)
LONG_MAX = 2 ** 63 - 1


def positive_probability(probability: str | Column = "probability") -> Column:
    """Element 1 of a probability vector (the fraud class), NULL if there is none."""
    col = F.col(probability) if isinstance(probability, str) else probability
    arr = vector_to_array(col)
    return F.when(col.isNotNull() & (F.size(arr) > 1), F.get(arr, 1))


def fraud_flag(prediction: str | Column = "prediction") -> Column:
    """A 0/1 numeric decision as a boolean."""
    col = F.col(prediction) if isinstance(prediction, str) else prediction
    return col == 1


def split_uniform(key: str | Column, seed: int = 42) -> Column:
    """Uniform value in [0, 1) from the seeded MD5 of a key.

    The first eight hex digits of ``md5('<seed>:<key>')`` read as an unsigned
    32-bit integer, divided by 2^32.  It depends only on the key, so a split
    built on it is the same however the data is partitioned.
    """
    col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def decimal_text(text: Column) -> Column:
    """True when ``text`` holds a decimal number (see DECIMAL_TEXT)."""
    return text.rlike(DECIMAL_TEXT)


def whole_number(text: Column) -> Column:
    """True when decimal-number text has a whole value, however many decimals it is written with."""
    digits = F.regexp_replace(text, r"[eE].*|[^0-9]", "")
    zeros = F.length(F.regexp_extract(digits, "0*$", 0))
    decimals = F.length(F.regexp_extract(text, r"\.([0-9]*)", 1))
    exponent = F.coalesce(F.regexp_extract(text, r"[eE]([+-]?[0-9]+)", 1).try_cast("double"), F.lit(0.0))
    return (zeros == F.length(digits)) | (decimals - exponent <= zeros)


def text_to_long(text: Column) -> Column:
    """Decimal-number text as a long when its value is whole and fits 64 bits, else NULL.

    ``'1.0'`` and ``' 2e3 '`` convert; ``'1.7'``, ``'x'`` and values beyond the
    64-bit range give NULL.
    """
    dec = F.trim(text).try_cast("decimal(38,18)")
    ok = decimal_text(text) & whole_number(text) & dec.between(LONG_MIN, LONG_MAX)
    return F.when(ok, dec.cast("bigint"))


def text_to_double(text: Column) -> Column:
    """Decimal-number text as a double, else NULL (so 'NaN' and 'x' give NULL)."""
    return F.when(decimal_text(text), F.trim(text).try_cast("double"))


def csv_cells(line: Column) -> Column:
    """The cells of one CSV line as an array, NULL for an empty cell.  A quoted cell may hold commas, and "" for a quote."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'), F.lit(1))
    quoted = lambda c: c.startswith('"') & c.endswith('"') & (F.length(c) > 1)
    return F.transform(cells, lambda c: F.nullif(
        F.when(quoted(c), F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))).otherwise(c), F.lit("")))


def quote_name(name: str) -> str:
    """Backtick-quote a column name for SQL text and column references."""
    return "`" + name.replace("`", "``") + "`"


# SQL-text forms of the expressions above.  Wide projections (hundreds of
# columns) are written as SQL text and passed to one ``selectExpr`` call, which
# keeps plan construction to a single round trip to the JVM.

def sql_str(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_DEC = "try_cast(trim(%s) AS DECIMAL(38,18))"


def sql_text_to_long(x: str) -> str:
    """As :func:`text_to_long`: the digits after the point must be zeros, as far as the exponent doesn't shift them.

    Plain digits, by far the most common, are cast at once.
    """
    d = _DEC % x
    digits = f"regexp_replace({x}, '[eE].*|[^0-9]', '')"
    zeros = f"length(regexp_extract({digits}, '0*$', 0))"
    decimals = f"length(regexp_extract({x}, '[.]([0-9]*)', 1))"
    exponent = f"coalesce(try_cast(regexp_extract({x}, '[eE]([+-]?[0-9]+)', 1) AS DOUBLE), 0)"
    return (f"CASE WHEN {x} RLIKE '^-?[0-9]{{1,18}}$' THEN CAST({x} AS BIGINT) WHEN {x} RLIKE {sql_str(DECIMAL_TEXT)} AND ({zeros} = length({digits}) OR {decimals} - {exponent} <= {zeros}) "
            f"AND {d} BETWEEN {LONG_MIN} AND {LONG_MAX} THEN CAST({d} AS BIGINT) END")


def sql_text_to_double(x: str) -> str:
    return f"CASE WHEN {x} RLIKE {sql_str(DECIMAL_TEXT)} THEN try_cast(trim({x}) AS DOUBLE) END"


def sql_typed_value(x: str, spark_type: str) -> str:
    """SQL converting text ``x`` to ``spark_type`` (NULL when it does not convert)."""
    if spark_type in ("bigint", "int", "smallint", "tinyint"):
        return f"CAST({sql_text_to_long(x)} AS {spark_type})"
    if spark_type in ("double", "float") or spark_type.startswith("decimal"):
        return f"CAST({sql_text_to_double(x)} AS {spark_type})"
    return f"CAST({x} AS {spark_type})"


def sql_literal(value: object, spark_type: str) -> str:
    """A constant of ``spark_type`` from a Python value, via its text."""
    if value is None:
        return f"CAST(NULL AS {spark_type})"
    if spark_type == "string":
        return sql_str(str(value))
    if spark_type.endswith("int") and isinstance(value, float) and value.is_integer():
        value = int(value)
    return f"try_cast({sql_str(str(value))} AS {spark_type})"


def sql_unpivot(columns: list[str], cast: str) -> str:
    """``inline`` of (column, value) structs, one per column, values cast to ``cast``."""
    parts = [f"named_struct('column', {sql_str(c)}, 'value', CAST({quote_name(c)} AS {cast}))" for c in columns]
    return "inline(array(" + ", ".join(parts) + "))"
