"""CSV extracts in and out.

Statistics offices deliver CSV with a header row, quoted fields with doubled quotes, and a
zoo of missing-value markers. Spark's reader takes a single ``nullValue``, so the markers
are turned into NULL after the scan, from a list the caller can change. Everything is read
as text unless a schema is given; numbers are parsed later by the load pipelines.
"""

from __future__ import annotations

import csv
import io
import itertools
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from debtscope.functions.text import WHITESPACE

# The cell texts pandas' read_csv treats as missing by default (besides the empty cell).
MISSING_TOKENS = (
    "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

LINES = 2_000  # lines of a file that are handed on at a time


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    encoding: str = "UTF-8",
    schema: StructType | None = None,
    missing_tokens: Sequence[str] | None = MISSING_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header row; missing-value markers become NULL.

    ``encoding`` accepts Java charset names; 'latin-1' is mapped to ISO-8859-1. ``multi_line``
    allows line breaks inside quoted cells but stops Spark from splitting a file, so keep it
    for small metadata files. Short rows, such as footers, are padded with NULL.
    """
    if encoding.lower().replace("_", "-") in ("latin-1", "latin1", "iso-8859-1"):
        encoding = "ISO-8859-1"
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("encoding", encoding)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if not missing_tokens:
        return df
    tokens = list(missing_tokens)
    return df.select(
        *[
            F.when(F.col(f"`{f.name}`").isin(tokens), F.lit(None)).otherwise(F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def export_csv(df: DataFrame, path: str, headers: dict[str, str] | None = None) -> None:
    """Write ``df`` as UTF-8 CSV files with one header line each, replacing ``path``.

    ``headers`` maps column names to display headers. Fields holding a comma, quote or line
    break are quoted with doubled quotes; leading and trailing spaces are kept.
    """
    out = df
    if headers:
        out = df.select(*[F.col(c).alias(headers.get(c, c)) for c in df.columns])
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_contents(
    files: DataFrame, encoding: str = "UTF-8", content: str = "content", keep: Sequence[str] = (), headers: bool = False
) -> DataFrame:
    """The lines of CSV files that a table holds as bytes, one file in each row.

    Returns (header, cells), two lists of equal length for each line after the first of its file:
    trimmed column names and the cells below them. Files may differ in their columns. Missing-value
    markers, empty cells and those that a short line lacks are NULL. Quoted cells may hold line breaks.
    The columns ``keep`` of ``files`` come before them. With ``headers``, each file has one more line, of
    NULL cells, so that files without lines show their columns too.
    """
    missing, blanks = frozenset(["", *MISSING_TOKENS]), WHITESPACE
    schema = files.select(*keep).schema.add("header", ArrayType(StringType())).add("cells", ArrayType(StringType()))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        texts = pa.list_(pa.string())
        for batch in batches:
            for place, value in enumerate(batch[content]):
                lines = csv.reader(io.StringIO((value.as_py() or b"").decode(encoding), newline=""))
                header = [name.strip(blanks) for name in next(lines, [])]
                if headers:
                    lines = itertools.chain([[]], lines)
                while some := list(itertools.islice(lines, LINES)):
                    cells = [[None if c in missing else c for c in line[: len(header)]] + [None] * (len(header) - len(line)) for line in some]
                    kept = [batch[name].take(pa.array([place] * len(cells))) for name in keep]
                    yield pa.RecordBatch.from_arrays([*kept, pa.array([header] * len(cells), texts), pa.array(cells, texts)], schema.names)

    return files.select(*keep, content).mapInArrow(parse, schema)
