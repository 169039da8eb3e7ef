"""Declared schemas of the tables this library reads, and a strict reader.

Every job reads its inputs through ``read_table``. The file's own schema is
compared with the declared one first (only the Parquet footer is read), so a
changed upstream type fails the job at once instead of producing wrong rows.
Reading with the declared schema also lets Catalyst prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerkit.sources.snapshots import is_folder, matches, modified_at


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


MONEY = T.DecimalType(19, 4)

SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(
        ("category_id", T.IntegerType()), ("category_name", T.StringType()),
        ("description", T.StringType())),
    "suppliers": _schema(
        ("supplier_id", T.LongType()), ("company_name", T.StringType()),
        ("country", T.StringType()), ("phone", T.StringType())),
    "products": _schema(
        ("product_id", T.LongType()), ("product_name", T.StringType()),
        ("quantity_per_unit", T.StringType()), ("unit_price", MONEY),
        ("units_in_stock", T.IntegerType()), ("reorder_level", T.IntegerType()),
        ("supplier_id", T.LongType()), ("category_id", T.IntegerType()),
        ("discontinued", T.BooleanType())),
    "order_headers": _schema(
        ("order_id", T.LongType()), ("customer_id", T.LongType()),
        ("order_date", T.TimestampNTZType()), ("required_date", T.TimestampNTZType()),
        ("ship_city", T.StringType())),
    "order_lines": _schema(
        ("line_id", T.LongType()), ("order_id", T.LongType()), ("product_id", T.LongType()),
        ("quantity", T.IntegerType()), ("unit_price", MONEY), ("discount", T.DoubleType())),
    "order_actions": _schema(
        ("seq", T.LongType()), ("action", T.StringType()), ("order_id", T.LongType()),
        ("product_id", T.LongType()), ("unit_price", MONEY), ("quantity", T.IntegerType()),
        ("discount", T.DoubleType()), ("requested_at", T.TimestampNTZType()),
        ("channel", T.StringType())),
    "dim_customer": _schema(
        ("customer_id", T.LongType()), ("name", T.StringType()), ("email", T.StringType()),
        ("address", T.StringType()), ("previous_address", T.StringType()),
        ("start_date", T.DateType()), ("end_date", T.DateType()),
        ("is_current", T.BooleanType())),
    "staging_customer": _schema(
        ("customer_id", T.LongType()), ("name", T.StringType()), ("email", T.StringType()),
        ("address", T.StringType()), ("extracted_at", T.TimestampNTZType())),
    "subjects": _schema(
        ("subject_id", T.StringType()), ("subject_name", T.StringType()),
        ("remaining_seats", T.IntegerType())),
    "students": _schema(
        ("student_id", T.LongType()), ("student_name", T.StringType()),
        ("gpa", T.DecimalType(4, 2)), ("choices", T.ArrayType(T.StringType(), True))),
    "subject_allotments": _schema(
        ("student_id", T.StringType()), ("subject_id", T.StringType()),
        ("is_valid", T.BooleanType())),
    "subject_requests": _schema(
        ("student_id", T.StringType()), ("subject_id", T.StringType()),
        ("requested_at", T.TimestampNTZType())),
    # Shared tables used for the staff report.
    "customer": _schema(
        ("c_custkey", T.LongType()), ("c_name", T.StringType()),
        ("c_nationkey", T.IntegerType()), ("c_acctbal", T.DoubleType()),
        ("c_mktsegment", T.StringType())),
    "nation": _schema(
        ("n_nationkey", T.IntegerType()), ("n_name", T.StringType()),
        ("n_regionkey", T.IntegerType())),
}


_CHECKED: set[tuple[str, int]] = set()


class SchemaMismatch(ValueError):
    """The stored table does not have the declared columns and types."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _same_type(stored.elementType, declared.elementType)
    # Parquet timestamps without a zone may surface as either timestamp type,
    # depending on how the writer annotated them; both hold wall-clock values.
    stamps = (T.TimestampType, T.TimestampNTZType)
    if isinstance(declared, stamps) and isinstance(stored, stamps):
        return True
    return stored == declared


def check_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif not _same_type(have[field.name], field.dataType):
            problems.append(f"{field.name}: stored {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, base_dir: str, name: str, strict: bool = True) -> DataFrame:
    """Read ``name`` from ``base_dir`` with its declared schema.

    With ``strict`` the stored schema is checked first and a mismatch raises
    ``SchemaMismatch``.
    """
    path = table_path(base_dir, name)
    declared = SCHEMAS[name]
    if strict:
        # One check per table version: later reads of an unchanged table skip it.
        key = (path, modified_at(spark, path))
        if key not in _CHECKED:
            check_schema(spark.read.parquet(path).schema, declared, name)
            _CHECKED.add(key)
    return spark.read.schema(declared).parquet(path)


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``name`` as a file stream.

    The table is the folder ``base_dir/name.parquet`` of part files, as
    writers of large tables lay them down, or else every Parquet file in
    ``base_dir`` named after it. A table that is neither raises
    ``FileNotFoundError``.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder = table_path(base_dir, name)
    if is_folder(spark, folder):
        return reader.parquet(folder)
    if not matches(spark, f"{base_dir.rstrip('/')}/{name}*.parquet"):
        raise FileNotFoundError(f"no table {folder}")
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(base_dir)
