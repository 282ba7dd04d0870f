"""Semicolon-delimited text files, parsed and written with JVM-side expressions.

Format: ``;`` between fields, ``"`` around a field that holds ``;``, ``"`` or a line
break, ``""`` for one quote inside such a field, an empty unquoted field for NULL and
``""`` for the empty string. Nothing is trimmed. A final carriage return belongs to the
line break.

Parsing works on one row per physical line (``spark.read.text`` gives exactly that),
so it splits across any number of tasks. Each line is validated against a regular
expression for exactly the declared number of fields, then cut into fields and
unquoted with ``regexp_extract_all`` and ``transform``; typed and length checks are
ordinary column expressions. Lines that break a rule are kept apart with their
reasons instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.numbers import SIGNED_DIGITS, strict_int
from vitrina.specs import TableSpec

QUOTED = r'"(?:[^"]|"")*+"'
PLAIN = r'[^";]*+'
FIELD = f"(?:{QUOTED}|{PLAIN})"
TOKEN = f';({QUOTED}|{PLAIN})'


def _record_pattern(n_fields: int) -> str:
    return f"^{FIELD}(?:;{FIELD}){{{n_fields - 1}}}\\z" if n_fields > 1 else f"^{FIELD}\\z"


ANY_RECORD = f"^{FIELD}(?:;{FIELD})*\\z"


def strip_line_break(line: Column) -> Column:
    """Drop one final carriage return, which belongs to the line break."""
    return F.regexp_replace(line, "\\r\\z", "")


def parse_records(lines: DataFrame, spec: TableSpec, line_col: str = "line") -> DataFrame:
    """Parse delimited lines under ``spec``.

    Returns the input columns plus one typed column per declared field and
    ``reasons``: NULL for an accepted line, else the broken rules joined by ``,``
    (``fields`` for a wrong field count or misplaced quote, ``<col>:type``,
    ``<col>:length``, ``<col>:null``).
    """
    text = strip_line_break(F.col(line_col))
    n = len(spec.columns)
    shaped = text.rlike(_record_pattern(n))
    df = lines.withColumn("_text", text).withColumn("_ok", F.coalesce(shaped, F.lit(False)))
    df = df.withColumn("_f", F.when(F.col("_ok"), _unquoted_fields(F.col("_text"))))
    checks = [F.when(~F.col("_ok"), F.lit("fields"))]
    typed = []
    for i, col in enumerate(spec.columns):
        raw = F.col("_f")[i]
        if col.dtype == "int":
            value = strict_int(raw, SIGNED_DIGITS)
            checks.append(F.when(raw.isNotNull() & value.isNull(), F.lit(f"{col.name}:type")))
        elif col.dtype == "string":
            value = raw
        else:
            value = raw.try_cast(col.dtype)
            checks.append(F.when(raw.isNotNull() & value.isNull(), F.lit(f"{col.name}:type")))
        if col.max_len is not None:
            checks.append(F.when(F.char_length(raw) > col.max_len, F.lit(f"{col.name}:length")))
        if col.not_null:
            checks.append(F.when(F.col("_ok") & raw.isNull(), F.lit(f"{col.name}:null")))
        typed.append(value.alias(col.name))
    reasons = F.concat_ws(",", *checks)
    out = df.select(
        *[F.col(c) for c in lines.columns],
        *typed,
        F.when(reasons != "", reasons).alias("reasons"),
    )
    return out


def _unquoted_fields(text: Column) -> Column:
    """Array of field values of a well-formed record: quotes removed, NULL for empty."""
    tokens = F.regexp_extract_all(F.concat(F.lit(";"), text), F.lit(TOKEN), F.lit(1))

    def unquote(t: Column) -> Column:
        inner = F.call_function("substr", t, F.lit(2), F.length(t) - 2)
        return (
            F.when(t == "", F.lit(None).cast("string"))
            .when(t.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
            .otherwise(t)
        )

    return F.transform(tokens, unquote)


def format_field(col: Column, dtype: str) -> Column:
    """One field as text: plain decimal for numbers, quoted only when needed, '' for NULL."""
    if dtype == "string":
        needs_quotes = (col == "") | col.rlike('[;"\\r\\n]')
        quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when(needs_quotes, quoted).otherwise(col)
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def format_records(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One ``line`` per row, fields in the declared order joined by ``;``."""
    fields = [format_field(F.col(c.name), c.dtype) for c in spec.columns]
    return df.select(F.concat_ws(";", *fields).alias("line"))


def write_records(df: DataFrame, spec: TableSpec, path: str) -> None:
    """Write rows as headerless UTF-8 delimited text, in parts of up to a million records."""
    format_records(df, spec).write.mode("errorifexists").option("maxRecordsPerFile", 1_000_000).text(path)


def read_exported(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """The rows that ``write_records`` wrote, line breaks inside values included.

    A file whose values may hold line breaks is read by one task, hence the small parts.
    """
    return spark.read.csv(
        path, schema=spec.schema, sep=";", quote='"', escape='"', multiLine=True, lineSep="\n", mode="FAILFAST",
        nullValue="\x00", emptyValue="",
    )  # an empty unquoted field takes the null value, "" the empty one


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the delimited files at ``path`` as ``line_no`` and ``line``.

    ``line_no`` is 1 for the first line of each file; the other lines have larger numbers
    that tell them apart but need not follow on each other, as a file is read in parts.
    Folders named ``column=value`` on the way to a file add that column.
    """
    lines = spark.read.text(path, lineSep="\n").withColumns(
        {
            "line_id": F.monotonically_increasing_id(),
            "file": F.col("_metadata.file_path"),
            "offset": F.col("_metadata.file_block_start"),
        }
    )
    firsts = lines.where("offset = 0").groupBy(F.col("file").alias("of_file")).agg(F.min("line_id").alias("first_id"))
    numbered = lines.join(firsts, F.col("file") == F.col("of_file"))
    line_no = F.when(F.col("line_id") == F.col("first_id"), 1).otherwise(F.col("line_id") + 2)
    folders = [c for c in lines.columns if c not in ("value", "line_id", "file", "offset")]
    return numbered.select(*folders, line_no.alias("line_no"), F.col("value").alias("line"))


def read_records(
    spark: SparkSession, path: str, spec: TableSpec, header: bool = True
) -> DataFrame:
    """Read delimited files as parsed records with ``reasons`` (see ``parse_records``).

    ``spark.read.text`` yields one row per physical line, split across tasks. A
    header is recognised by its content (the declared column names), since line
    numbers are not known when a file is read in parallel splits.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    if header:
        head = ";".join(spec.names)
        lines = lines.where(strip_line_break(F.col("line")) != head)
    return parse_records(lines, spec)
