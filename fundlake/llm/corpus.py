"""Helpers for reading document tables, building row keys and deriving columns from text."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundlake.llm.batches import TextBatch

# Maps a batch of texts to one array per output column.
TextKernel = Callable[[TextBatch], Sequence[pa.Array | np.ndarray | list]]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def row_key() -> Column:
    """Build a compact row key from the document ID and text hash. It sorts by ID, nulls last."""
    doc_id = col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        xxhash64(text_or_empty()).alias("hash"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def nest_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and a `rest` struct that nests every column except `text` to avoid name collisions."""
    rest = F.struct(
        *[
            col("`" + name.replace("`", "``") + "`")
            for name in docs.drop("text").columns
        ]
    )
    return docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), rest.alias("rest")
    )


def restore_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore the original `columns` after `nest_columns`, keeping the current value of `text`."""
    exprs = {
        name: col("text") if name.lower() == "text" else col("rest")[name]
        for name in columns
    }
    return df.select(*[expr.alias(name) for name, expr in exprs.items()])


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add every field of a struct as a column, evaluating the struct once."""
    tmp_col = unique_column_name(df, "fields")
    tmp_df = df.withColumn(tmp_col, struct)
    return tmp_df.withColumns(
        {name: col(tmp_col)[name] for name in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def map_texts(
    df: DataFrame, input_col: Column, schema: str, make_kernel: Callable[[], TextKernel]
) -> DataFrame:
    """Add the columns in `schema`, computed from the non-null binary `input_col` in batches of similar byte size.

    `make_kernel` runs once per task. Only `input_col` is sent from the JVM to Python, and there is no shuffle.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    @arrow_udf(output_schema)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or make_kernel()
            for texts in TextBatch.of(batch).batches():
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(kernel(texts), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return with_struct_fields(df, apply_kernel(input_col))
