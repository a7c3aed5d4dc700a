"""Read CSV data with a header, keeping all columns as strings except the specified numeric columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    col,
    concat,
    explode,
    from_csv,
    get,
    lit,
    posexplode,
    raise_error,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    when,
)

from forecourt.schemas import COMMUNE_NUMERIC_COLUMNS, COMMUNES

# `from_csv` parses one record at a time. A record ends at the first line break outside a quoted field.
_FIELD = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"

# Stricter than Spark's cast, which also accepts `12f`, `0x1p3` and `NaN`.
_NUMBER = r"\A *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def scan_csv_typed(
    spark: SparkSession, path: str, numeric_columns: Sequence[str]
) -> DataFrame:
    """Read all columns of the CSV files at `path`. Mismatched headers fail the job."""
    df = spark.read.csv(
        path,
        header=True,
        multiLine=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
    )
    return _cast_numeric_columns(df, numeric_columns)


def parse_csv_texts(
    files: DataFrame, columns: Sequence[str], numeric_columns: Sequence[str]
) -> DataFrame:
    """Parse the file contents in csv_text into rows. Each file's own header determines its column order.

    A header that is missing any of `columns` fails the job.
    """
    text = regexp_replace("csv_text", _BYTE_ORDER_MARK, "")
    n_fields = 1 + (
        files.select(
            F.max(regexp_count(regexp_extract(text, _RECORD, 0), lit(",")))
        ).first()[0]
        or 0
    )
    records = files.select(regexp_extract_all(text, lit(_RECORD), 0).alias("records"))

    missing_columns = array_except(lit(list(columns)), "header")
    header_error = raise_error(
        concat(lit("Missing CSV columns: "), array_join(missing_columns, ", "))
    )
    rows = (
        records.select(_fields(get("records", 0), n_fields).alias("header"), "records")
        .filter(
            when(
                (size("records") > 0) & (size(missing_columns) > 0), header_error
            ).otherwise(True)
        )
        .select("header", posexplode("records"))
        .filter(col("pos") > 0)
        .select("header", _fields(col("col"), n_fields).alias("fields"))
    )
    projection = (
        get("fields", (array_position("header", name) - 1).cast("int")).alias(name)
        for name in columns
    )
    return _cast_numeric_columns(rows.select(*projection), numeric_columns)


def parse_communes(commune_files: DataFrame) -> DataFrame:
    return parse_csv_texts(commune_files, COMMUNES.names, COMMUNE_NUMERIC_COLUMNS)


def _fields(record: Column, n_fields: int) -> Column:
    """Parse a record into an array of fields, null where empty. The `explode` ensures it is parsed only once."""
    names = [f"field_{i}" for i in range(n_fields)]
    parsed = from_csv(
        record, ", ".join(f"{name} string" for name in names), {"escape": '"'}
    )
    return explode(
        transform(array(parsed), lambda row: array(*(row[name] for name in names)))
    )


def _cast_numeric_columns(df: DataFrame, numeric_columns: Sequence[str]) -> DataFrame:
    """Cast `numeric_columns` to double, failing on invalid values regardless of ANSI mode."""

    def cast_to_double(name: str) -> Column:
        cast_error = raise_error(
            concat(lit(f"Unreadable number in column {name}: "), col(name))
        )
        parsed = when(col(name).rlike(_NUMBER), col(name).try_cast("double"))
        return when(col(name).isNotNull(), parsed.otherwise(cast_error))

    return df.withColumns({name: cast_to_double(name) for name in numeric_columns})
