"""Export results for downstream tools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORMATS = ("parquet", "json", "csv")

# RFC 4180, preserving leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export(df: DataFrame, output_dir: str, file_format: str) -> None:
    """Write ``df`` to a new directory in one of ``FORMATS``. CSV has a header and JSON-encoded nested columns."""
    if file_format != "csv":
        df.write.format(file_format).save(output_dir)
        return
    nested_cols = [
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("struct", "array", "map"))
    ]
    serialized_df = df.withColumns(
        {name: F.to_json(name, {"ignoreNullFields": "false"}) for name in nested_cols}
    )
    serialized_df.write.options(**_CSV_OPTIONS).csv(output_dir)
