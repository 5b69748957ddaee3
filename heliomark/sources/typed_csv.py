"""Read CSV files from external tools, with quoted fields, arbitrary columns and a schema inferred from all values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from heliomark.functions.numeric import quoted
from heliomark.functions.times import parse_any_time
from heliomark.operators.exports import NULL_VALUES

INTEGER_PATTERN = r"[-+]?\d+"
DECIMAL_PATTERN = r"[-+]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?|inf|Infinity)"

# RFC 4180 quoting: embedded quotes are doubled, and a quoted field may span lines.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Ordered from narrowest to widest. A column with mixed numeric types is promoted to the widest.
NUMERIC_TYPES = ("int", "bigint", "double")


def _infer_value_type(text: Column) -> Column:
    """Infer the narrowest type for a value. Integers that overflow 64 bits stay strings to avoid losing precision."""
    # A failed `try_cast` throws internally, so trying `int` would cost an exception for every long ID.
    number = text.try_cast("bigint")
    integer_type = F.when(number.between(-(1 << 31), (1 << 31) - 1), "int").when(
        number.isNotNull(), "bigint"
    )
    return (
        F.when(
            ~text.contains(".") & text.rlike(rf"\A{INTEGER_PATTERN}\z"),
            integer_type.otherwise("string"),
        )
        .when(text.rlike(rf"\A{DECIMAL_PATTERN}\z"), "double")
        .when(parse_any_time(text).isNotNull(), "timestamp_ntz")
        .when(text.isNotNull(), "string")
    )


def _common_type(found: list[str]) -> str:
    if set(found) <= set(NUMERIC_TYPES):
        return max(found, key=NUMERIC_TYPES.index, default="double")
    return found[0] if len(found) == 1 else "string"


def _infer_column_types(raw_df: DataFrame, text_columns: list[Column]) -> list[str]:
    """Infer each column's type from all of its values.

    The columns are unpivoted so that a single expression classifies every value. With one expression
    per column, the generated code grows too large for the JVM to compile.
    """
    values_df = raw_df.select(
        F.posexplode(F.array(*text_columns)).alias("place", "text")
    )
    observed_types: list[list[str]] = [[] for _ in text_columns]
    for index, dtype in (
        values_df.select("place", _infer_value_type(F.col("text"))).distinct().collect()
    ):
        if dtype:
            observed_types[index].append(dtype)
    return list(map(_common_type, observed_types))


def _cast_text(text: Column, dtype: str) -> Column:
    if dtype != "timestamp_ntz":
        return text.cast(dtype)
    # Binding `text` to a lambda argument evaluates it once instead of inlining it at each of its many uses.
    return F.transform(F.array(text), parse_any_time)[0]


def read_typed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, inferring each column's type from all its values.

    Columns are inferred as int, bigint, double, timestamp or string; an all-null column is double.
    Timestamps are returned in UTC, and those without a time zone are assumed to be UTC. Empty and `NaN`
    fields are null. Unnamed columns, such as a row index, are dropped. A mismatched header, or a record
    with too few or too many fields, raises an error.
    """
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, mode="FAILFAST", recursiveFileLookup=True
    )
    raw_df = reader.csv(str(path))
    header = [
        "" if name == f"_c{index}" else name
        for index, name in enumerate(raw_df.columns)
    ]
    column_names = list(filter(None, header))
    if not column_names:
        return raw_df.select()
    if len(raw_df.inputFiles()) > 1:
        expected_schema = StructType(
            [StructField(name, StringType()) for name in header]
        )
        raw_df = reader.schema(expected_schema).csv(str(path), enforceSchema=False)
    columns = {
        name: F.when(~F.col(quoted(name)).isin(*NULL_VALUES), F.col(quoted(name)))
        for name in column_names
    }
    dtypes = _infer_column_types(raw_df, list(columns.values()))
    return raw_df.select(
        *(
            _cast_text(columns[name], dtype).alias(name)
            for name, dtype in zip(columns, dtypes, strict=True)
        )
    )
