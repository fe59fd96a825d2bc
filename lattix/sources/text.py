"""Text forms of a table, as a header CSV delivers them, and the CSV source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lattix.schema import RESERVED


def _timestamp_text(c: Column) -> Column:
    # 'yyyy-MM-dd HH:mm:ss' in UTC, with a fractional part only when non-zero,
    # independent of the session time zone.
    micros = F.unix_micros(c)
    seconds = F.floor(micros / F.lit(1_000_000))
    frac = micros - seconds * F.lit(1_000_000)
    day = F.floor(seconds / F.lit(86_400))
    left = seconds - day * F.lit(86_400)
    clock = [F.floor(left / F.lit(3600)), F.floor(left / F.lit(60)) % 60, left % 60]
    date = F.date_add(F.lit("1970-01-01").cast("date"), day.cast("int")).cast("string")
    base = F.concat(date, F.lit(" "), F.concat_ws(":", *[F.lpad(part.cast("string"), 2, "0") for part in clock]))
    frac_text = F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", "")
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        frac == 0, base
    ).otherwise(F.concat(base, F.lit("."), frac_text))


def _double_text(c: Column) -> Column:
    """The shortest decimal form that reads back to the same number, never with an exponent."""
    short = c.cast("string")
    digits = F.regexp_replace(F.regexp_replace(short, "E.*$", ""), "\\.0$|[-.]", "")
    power = F.regexp_extract(short, "E(-?[0-9]+)$", 1)
    power = F.when(power != "", power).otherwise("0").cast("int")
    sign = F.when(short.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(digits, F.greatest(power + 1, F.length(digits)), "0")
    large = F.concat(
        sign, F.substring(whole, F.lit(1), power + 1), F.lit("."),
        F.when(F.length(whole) > power + 1, F.substring(whole, power + 2, F.length(whole))).otherwise(F.lit("0")),
    )
    return F.when(~short.contains("E"), short).when(power < 0, small).otherwise(large)


def as_text(df: DataFrame) -> DataFrame:
    """Every column as a string, as a header CSV would carry it."""
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.TimestampType):
            out.append(_timestamp_text(c).alias(field.name))
        elif isinstance(field.dataType, T.DoubleType):
            out.append(_double_text(c).alias(field.name))
        else:
            out.append(c.cast("string").alias(field.name))
    return df.select(*out)


NULL_MARK = "\\N"

#: Rows of one CSV file: where values span lines, one task reads a whole file.
FILE_ROWS = 250_000


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, null_value: str = NULL_MARK,
    multi_line: bool = False, infer: bool = False,
) -> DataFrame:
    """Read a header CSV; every column a string unless a schema is given or ``infer`` is set.

    Columns are found by their header names: a ``schema`` may list them in any
    order, and a name that the header lacks is an error.  NULL is written as
    ``null_value`` (``\\N`` by default), so an empty field is an empty string,
    distinct from NULL.  Values that span lines need ``multi_line``; each file
    is then read by one task.
    """
    reader = (
        spark.read.option("header", True)
        .option("nullValue", null_value)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is None:
        return reader.option("inferSchema", infer).csv(path)
    named = reader.csv(path)
    missing = [f.name for f in schema.fields if f.name not in named.columns]
    if missing:
        raise ValueError(f"{path}: no column {', '.join(missing)} in the header")
    types = {f.name: f.dataType for f in schema.fields}
    in_file = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in named.columns])
    typed = reader.schema(in_file).option("mode", "FAILFAST").option("enforceSchema", False)
    return typed.csv(path).select(*[f"`{f.name}`" for f in schema.fields])


def write_csv(df: DataFrame, path: str, null_value: str = NULL_MARK, file_rows: int = FILE_ROWS) -> None:
    """Write a header CSV that :func:`read_csv` reads back unchanged.

    NULLs are written as ``null_value`` and empty strings as empty fields;
    white space is kept, quotes inside values are doubled and values may
    span lines.  No file has more than ``file_rows`` rows, however many a task writes.
    """
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", file_rows)
        .option("header", True)
        .option("nullValue", null_value)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def bind_outcome(
    df: DataFrame,
    outcome: str = "target",
    id_col: str = "id",
    features: Sequence[str] | None = None,
    reserved: Sequence[str] = RESERVED,
    drop_invalid: bool = True,
) -> DataFrame:
    """Keep the row key, the features and the outcome as a double ``p``.

    Features default to every column that is not reserved.  Rows whose
    outcome is not 0 or 1 are dropped when ``drop_invalid`` (the default);
    otherwise they raise.
    """
    if features is None:
        skip = set(reserved) | {outcome, id_col}
        features = [c for c in df.columns if c not in skip]
    features = list(features)
    if not features:
        raise ValueError("no feature columns to explain")
    for f in features:
        if f in {outcome, id_col}:
            raise ValueError(f"column {f!r} cannot be both a feature and the key or outcome")
    valid = F.col(outcome).isin(0, 1)
    if not drop_invalid:
        bad = df.where(~valid | F.col(outcome).isNull()).limit(1).count()
        if bad:
            raise ValueError(f"outcome {outcome!r} holds values other than 0 and 1")
    return df.where(valid).select(
        F.col(id_col), *[F.col(f) for f in features], F.col(outcome).cast("double").alias("p")
    )
