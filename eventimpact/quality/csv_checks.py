"""Count records, infer column types and validate raw CSV files before they are landed.

The checks take each feed's DataFrame of raw lines.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventimpact.functions.csv_text import (
    field_text,
    has_field_count,
    is_decimal,
    split_raw_fields,
    read_integer,
    read_time,
)
from eventimpact.operators.partitioning import repartition_for_parallelism
from eventimpact.scratch import materialize
from eventimpact.sources.feeds import COLUMN_TO_FIELD, Feed, is_record

# Candidate column types, narrowest first, each with its bit in a value's mask of compatible types.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8}

_QUARANTINE_COLUMNS = ("source", "line_id", "file_name", "line_no", "reason", "line")


def count_records(lines_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count the files and records in each feed."""
    totals = F.count("*").alias("files"), F.expr("coalesce(sum(records), 0) AS records")
    counts = (
        lines.groupBy("file_name")
        .agg(F.count_if(is_record()).alias("records"))
        .agg(F.lit(feed.name).alias("source"), *totals)
        for feed, lines in lines_by_feed.items()
    )
    return reduce(DataFrame.union, counts).withColumn(
        "records_text", F.format_number("records", 0)
    )


def infer_column_types(lines_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Infer the narrowest type for each column, per file and across all files in its feed.

    If the two differ, another file has widened the column's type. Files without a header are ignored.
    """
    lines = _union_with_source(lines_by_feed)
    records = _union_with_source(
        {feed: _filter_record_lines(df) for feed, df in lines_by_feed.items()}
    )
    file_keys = ["source", "file_name"]
    fields = F.posexplode(split_raw_fields("line")).alias("position", "field")

    headers = (
        lines.filter("line_no = 1")
        .groupBy(*file_keys)
        .agg(F.min_by("line", "line_id").alias("line"))
    )
    type_masks = (
        records.select(*file_keys, fields)
        .withColumn("field", field_text("field"))
        .groupBy(*file_keys, "position")
        .agg(F.bit_and(_compatible_type_mask("field")).alias("file_fits"))
    )
    per_file = materialize(
        headers.select(*file_keys, fields).join(
            type_masks, [*file_keys, "position"], "left"
        ),
        "column-types",
    )
    per_source = per_file.groupBy("source", "position").agg(
        F.bit_and("file_fits").alias("source_fits")
    )
    return per_file.join(per_source, ["source", "position"]).select(
        *file_keys,
        F.expr("position + 1 AS column_no"),
        F.coalesce(field_text("field"), F.lit("")).alias("column_name"),
        _narrowest_type("file_fits").alias("file_type"),
        _narrowest_type("source_fits").alias("source_type"),
    )


def validate_records(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse records into typed columns. Invalid records also get their first failure ``reason`` and raw ``line``.

    The ``unreadable`` struct holds, by column, the raw text of the fields that parsed to null.
    """
    raw_cols = {name: f"field_{position}" for position, name in enumerate(feed.header)}
    tokenized = (
        _filter_record_lines(lines)
        .withColumn("fields", split_raw_fields("line"))
        .withColumns(
            {
                raw_col: field_text(F.get("fields", position))
                for position, raw_col in enumerate(raw_cols.values())
            }
        )
    )
    unparsed_exprs = (
        f"IF({column} IS NULL, {raw_cols[name]}, NULL) AS {column}"
        for column, name in COLUMN_TO_FIELD.items()
    )
    parsed = tokenized.select(
        "*", *feed.typed_columns(lambda name: F.col(raw_cols[name]))
    )
    parsed = parsed.withColumn(
        "unreadable", F.expr(f"struct({', '.join(unparsed_exprs)})")
    )
    reason = (
        F.when(~has_field_count("line", len(feed.header)), "bad_shape")
        .when(F.expr("unreadable.severity IS NOT NULL"), "bad_severity")
        .when(
            F.expr("coalesce(unreadable.start_time, unreadable.end_time) IS NOT NULL"),
            "bad_time",
        )
        .when(
            F.expr(" OR ".join(f"{column} IS NULL" for column in feed.required)),
            "missing_value",
        )
        .when(F.expr("end_time < start_time"), "inverted")
    )
    return (
        parsed.withColumns({"source": F.lit(feed.name), "reason": reason})
        .withColumn("line", F.expr("IF(reason IS NULL, NULL, line)"))
        .drop("fields", *raw_cols.values())
    )


def quarantine_invalid_records(
    lines_by_feed: Mapping[Feed, DataFrame], output_dir: str
) -> DataFrame:
    """Write valid records to ``accepted_<feed>`` and invalid ones to ``quarantine`` under a new ``output_dir``.

    Returns the quarantine table.
    """
    validated = {
        feed: materialize(validate_records(lines, feed), "checked")
        for feed, lines in lines_by_feed.items()
    }
    for feed, records in validated.items():
        select_valid_records(records).write.parquet(
            f"{output_dir}/accepted_{feed.name}"
        )
    return write_quarantine(validated.values(), f"{output_dir}/quarantine")


def select_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the six typed columns of the records that passed validation."""
    return validated_df.filter("reason IS NULL").select(*COLUMN_TO_FIELD)


def write_quarantine(validated_dfs: Iterable[DataFrame], path: str) -> DataFrame:
    """Write the raw lines of the records that failed validation to a new table, and return it."""
    invalid_dfs = (
        df.filter("reason IS NOT NULL").select(*_QUARANTINE_COLUMNS)
        for df in validated_dfs
    )
    quarantine_df = reduce(DataFrame.union, invalid_dfs)
    quarantine_df.hint("rebalance").write.parquet(path)
    return quarantine_df.sparkSession.read.schema(quarantine_df.schema).parquet(path)


def _filter_record_lines(lines: DataFrame) -> DataFrame:
    return repartition_for_parallelism(lines.filter(is_record()), "line_id")


def _union_with_source(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (df.withColumn("source", F.lit(feed.name)) for feed, df in tables.items()),
    )


def _compatible_type_mask(text_col: str) -> Column:
    """Return the bitmask of types that a value can be parsed as, or null for a missing value, which excludes no type.

    Text that sorts after the digits, as all alphabetic text does, is rejected without any pattern matching.
    """
    int_bit, bigint_bit, double_bit, timestamp_bit = _TYPE_BITS.values()
    return (
        F.when(F.col(text_col) >= ":", 0)
        .when(read_integer(text_col).isNotNull(), int_bit | bigint_bit | double_bit)
        .when(read_integer(text_col, "bigint").isNotNull(), bigint_bit | double_bit)
        .when(is_decimal(text_col), double_bit)
        .when(read_time(text_col).isNotNull(), timestamp_bit)
        .when(F.col(text_col).isNotNull(), 0)
    )


def _narrowest_type(mask_col: str) -> Column:
    cases = " ".join(
        f"WHEN {mask_col} & {bit} > 0 THEN '{name}'" for name, bit in _TYPE_BITS.items()
    )
    return F.expr(f"CASE {cases} ELSE 'string' END")
