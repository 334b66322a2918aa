"""Permissive parsing of CSV and TSV exports with one record per line and RFC 4180 quoting.

Resumed or concatenated exports can contain headers and blank lines anywhere, and a malformed field
must not drop its row. Files are therefore read as text lines, which keeps them splittable across
tasks, parsed into string fields by Spark's CSV parser, and cast field by field.
"""

import re
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_csv, inline

from tallyworks.functions.parsing import is_full_match, strict_cast
from tallyworks.sources import schemas
from tallyworks.sources.text import read_text


@dataclass(frozen=True)
class Layout:
    """The schema (ordered column names and types) and field separator of a delimited file."""

    columns: schemas.Columns
    separator: str = ","

    def holds_record(self, line: Column) -> Column:
        """Check that the line is a data record rather than a header, empty or only spaces."""
        header_prefix = next(iter(self.columns)) + self.separator
        return (F.trim(line) != "") & ~line.startswith(header_prefix)

    def is_well_formed(self, line: Column) -> Column:
        """Check that the line has valid quoting and exactly one field per column."""
        separator = re.escape(self.separator)
        field_pattern = f'(?:"[^"]*+(?:""[^"]*+)*+"|[^"{separator}]*+)'
        return is_full_match(
            line,
            f"{field_pattern}(?:{separator}{field_pattern}){{{len(self.columns) - 1}}}",
        )

    def cells(self, line: Column) -> Column:
        """Parse a line into string columns. Empty or missing fields are null; extras are ignored.

        The fields are emitted by a generator expression to block predicate pushdown. Otherwise a
        filter on a field would reparse each line for every reference to that field.
        """
        string_schema = schemas.to_ddl(dict.fromkeys(self.columns, "string"))
        options = {"sep": self.separator, "escape": '"', "mode": "PERMISSIVE"}
        return inline(array(from_csv(line, string_schema, options)))

    def typed(self, raw_df: DataFrame, trim: bool = False) -> DataFrame:
        """Cast columns to their declared types. ``trim`` strips spaces around non-string values."""
        casts = {}
        for name, data_type in self.columns.items():
            if data_type != "string":
                column = col(schemas.quote_name(name))
                casts[name] = strict_cast(F.trim(column) if trim else column, data_type)
        return raw_df.withColumns(casts)

    def pinned(self, columns: schemas.Columns) -> "Layout":
        """Return a copy with types overridden by ``columns``, all of which must be in the layout.

        A layout inferred from empty files has no columns and uses ``columns`` as its schema.
        """
        if self.columns and (
            missing := [name for name in columns if name not in self.columns]
        ):
            raise ValueError(
                f"the header {list(self.columns)} lacks the columns {missing}"
            )
        return replace(self, columns={**self.columns, **columns})


def split_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Replace ``line_text`` with string columns, skipping headers and blanks. Supports streaming."""
    line = col("line_text")
    return (
        lines.filter(layout.holds_record(line))
        .select("*", layout.cells(line))
        .drop("line_text")
    )


def read_cells(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read delimited files with every column as a string."""
    return split_lines(read_text(spark, path), layout)


def read_records(
    spark: SparkSession, path: str, layout: Layout, trim: bool = False
) -> DataFrame:
    """Read delimited files using the layout's types. Values that fail to cast become null."""
    return layout.typed(read_cells(spark, path, layout), trim)


def infer_layout(spark: SparkSession, path: str, separator: str = ",") -> Layout:
    """Infer column names from the header and column types from one pass over the data."""
    inferred_df = spark.read.csv(
        path,
        header=True,
        inferSchema=True,
        sep=separator,
        escape='"',
        recursiveFileLookup=True,
    )
    return Layout(dict(inferred_df.dtypes), separator)
