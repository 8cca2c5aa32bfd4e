"""Headerless, quoted CSV extracts: parsing raw lines under a declared schema, and quarantine.

The rules, applied to each stored line:

* one trailing carriage return is removed; a line that is then empty gives no row;
* fields are separated by commas outside double quotes; a quote opens quoting only at the
  start of a field, and inside quotes a doubled quote stands for one quote;
* a quoted field loses its quotes and a doubled quote inside it becomes one quote;
* an unquoted empty field is NULL, a quoted empty field is the empty string;
* fields map to the declared columns by position: missing fields are NULL, extra ones dropped;
* an integer column takes a field only if it is digits with an optional sign, no spaces,
  within 64 bits; anything else is NULL. Text is never trimmed.

Everything is built from Spark SQL string functions, so parsing runs inside whole-stage
code generation on the executors and keeps each line's ``file_name`` and ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Columns of a directory extract, in file order.
DIRECTORY_SCHEMA = T.StructType(
    [
        T.StructField("eid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("phone_num", T.StringType()),
    ]
)

# One field and the comma after it. A field that starts with a quote runs, commas included, to
# the first quote that is not part of a doubled pair, then on to the next comma (characters
# after the closing quote are plain text); if that quote never comes, the field runs to the
# end of the line. Any other field is a run of non-commas. A comma is appended to each line
# so that every field ends with one.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"[^,]*+|"[\s\S]*(?=,\z)|[^,]*+),'
_INTEGER = r"^[+-]?[0-9]+\z"
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

REASON_FIELD_COUNT = "field_count"
REASON_BAD_KEY = "bad_key"


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def raw_fields(line: Column) -> Column:
    """The fields of a line as written, quotes included: an array of strings."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1)


def field_value(token: Column) -> Column:
    """A field's value: unquoted, doubled quotes undone; an unquoted empty field is NULL."""
    quoted = token.startswith('"') & token.endswith('"') & (F.length(token) >= 2)
    inner = F.replace(token.substr(F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"'))
    return F.when(token == "", F.lit(None)).when(quoted, inner).otherwise(token)


def typed_field(value: Column, dtype: T.DataType) -> Column:
    """A field value as the declared type; NULL when it does not fit."""
    if isinstance(dtype, _INTEGRAL):
        return F.when(value.rlike(_INTEGER), value.try_cast(dtype))
    if isinstance(dtype, T.StringType):
        return value
    return value.try_cast(dtype)


def _tokenised(lines: DataFrame, line_col: str) -> DataFrame:
    line = strip_carriage_return(F.col(line_col))
    return lines.where(line != "").withColumn("_fields", raw_fields(line))


def parse_csv_lines(
    lines: DataFrame,
    schema: T.StructType = DIRECTORY_SCHEMA,
    line_col: str = "line",
    keep=("file_name", "line_no"),
) -> DataFrame:
    """One row per non-empty line: the ``keep`` columns, then the declared fields."""
    tok = _tokenised(lines, line_col)
    fields = [
        typed_field(field_value(F.get(F.col("_fields"), i)), f.dataType).alias(f.name)
        for i, f in enumerate(schema.fields)
    ]
    return tok.select(*[F.col(c) for c in keep], *fields)


def quarantine_csv_lines(
    lines: DataFrame,
    schema: T.StructType = DIRECTORY_SCHEMA,
    line_col: str = "line",
    keep=("file_name", "line_no"),
) -> DataFrame:
    """Malformed non-empty lines with a reason, the line kept exactly as stored.

    ``field_count``: not exactly one field per declared column. ``bad_key``: the right number
    of fields, but the first (key) field does not parse as the declared type; a header line
    is caught here.
    """
    tok = _tokenised(lines, line_col)
    n = len(schema.fields)
    key = typed_field(field_value(F.get(F.col("_fields"), 0)), schema.fields[0].dataType)
    reason = F.when(F.size("_fields") != n, F.lit(REASON_FIELD_COUNT)).when(key.isNull(), F.lit(REASON_BAD_KEY))
    return (
        tok.select(*[F.col(c) for c in keep], F.col(line_col), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def well_formed_csv_lines(
    lines: DataFrame,
    schema: T.StructType = DIRECTORY_SCHEMA,
    line_col: str = "line",
    keep=("file_name", "line_no"),
) -> DataFrame:
    """Parsed rows of the lines that :func:`quarantine_csv_lines` does not set aside."""
    tok = _tokenised(lines, line_col)
    key = typed_field(field_value(F.get(F.col("_fields"), 0)), schema.fields[0].dataType)
    good = tok.where((F.size("_fields") == len(schema.fields)) & key.isNotNull())
    fields = [
        typed_field(field_value(F.get(F.col("_fields"), i)), f.dataType).alias(f.name)
        for i, f in enumerate(schema.fields)
    ]
    return good.select(*[F.col(c) for c in keep], *fields)


def read_csv_feed(spark: SparkSession, path: str, schema: T.StructType = DIRECTORY_SCHEMA, **options) -> DataFrame:
    """Read headerless CSV files under a declared schema with Spark's CSV reader.

    Quoted strings may hold commas and doubled quotes; malformed fields become NULL and the
    row is kept. As in :func:`parse_csv_lines`, an unquoted empty field is NULL and a quoted one
    the empty string. No schema is inferred and no header is expected. ``options`` go to the
    reader and replace these settings where they name the same ones.
    """
    return (
        spark.read.schema(schema)
        .option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        # By default the reader takes both kinds of empty field for NULL; with a marker only missing values are.
        .option("nullValue", "\0")
        .options(**options)
        .csv(path)
    )
