"""Reading ';'-separated catalog and rating files line by line.

Rules, applied to each line of a file:

* line 1 is a header whatever it holds; empty lines are skipped;
* fields split on ';', except inside a field enclosed in double quotes, where
  ';' is literal and ``""`` stands for one quote; the enclosing quotes go;
* a line with more fields than the table has is skipped, shorter lines are
  padded with nulls;
* an empty field, or one equal to a null token, is null;
* integer columns take an integer, or an integer followed by ``.0``; the
  rating takes a '.'-decimal number; anything else is null and is reported.

Lines are read as text (one row per line, no multi-line fields), so files are
split across tasks like any text input.  Everything is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Field texts that read as null (with the empty string).
NULL_TOKENS = (
    "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# One field: a quoted part (text after its closing quote up to ';' stays in the
# field), else a run of non-';'.  If only doubled quotes follow an opening one,
# the last pair closes the field.  Possessive quantifiers keep the matcher from
# recursing once per quote.
FIELD_PATTERN = r'(?s)(?<=^|;)("[^"]*+(?:""[^"]*+)*+"[^;]*+|".*"[^;]*+|[^;]*+)'
QUOTED_PATTERN = r'(?s)^"(?:([^"]*+(?:""[^"]*+)*+)"([^;]*+)|(.*)(""[^";]*+))$'
CSV_INT_PATTERN = r"^[+-]?[0-9]+(\.0)?$"
CSV_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

CATALOG_FIELDS = (("id", "int"), ("title", "text"), ("tags", "text"))
RATING_FIELDS = (("book_id", "int"), ("user_id", "int"), ("rating", "decimal"), ("status", "text"))

CATALOG_FILE = "book_names.csv"
RATINGS_FILE = "bookmarks.csv"


def split_fields(text: Column) -> Column:
    """Array of raw field texts of a line (enclosing quotes still on)."""
    return F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Drop enclosing quotes and undouble inner quotes; other text unchanged.

    Text after the closing quote is kept, appended to the unquoted part.
    """
    closed, after, unclosed, last = [F.regexp_extract(field, QUOTED_PATTERN, i) for i in (1, 2, 3, 4)]
    inner = F.replace(F.concat(closed, unclosed), F.lit('""'), F.lit('"'))
    return F.when(field.rlike(QUOTED_PATTERN), F.concat(inner, after, F.substring(last, 2, 2**31 - 1))).otherwise(field)


def null_if_token(field: Column) -> Column:
    return F.when(~(field.isin(*NULL_TOKENS) | (field == "")), field)


def typed_field(field: Column, kind: str) -> Column:
    if kind == "int":
        return F.when(field.rlike(CSV_INT_PATTERN), F.regexp_replace(field, r"\.0$", "").try_cast("bigint"))
    if kind == "decimal":
        return F.when(field.rlike(CSV_DECIMAL_PATTERN), field.try_cast("double"))
    return field


def parse_lines(lines: DataFrame, fields: tuple[tuple[str, str], ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows and per-line verdicts of a table of lines.

    ``lines`` has ``text`` and a boolean ``is_header``.  The result keeps
    ``keep`` columns and adds the typed fields, ``line_status`` (``kept`` or the
    reason a line is skipped: ``header``, ``blank``, ``too_many_fields``) and
    ``bad_number`` (a kept line holding a number field that did not parse).
    """
    raw = F.transform(split_fields(F.col("text")), lambda f: null_if_token(unquote(f)))
    staged = lines.select(*keep, "text", "is_header", raw.alias("_f"))
    n = len(fields)
    status = (
        F.when(F.col("is_header"), F.lit("header"))
        .when(F.col("text") == "", F.lit("blank"))
        .when(F.size("_f") > n, F.lit("too_many_fields"))
        .otherwise(F.lit("kept"))
    )
    values = []
    bad = F.lit(False)
    for i, (name, kind) in enumerate(fields):
        text = F.try_element_at(F.col("_f"), F.lit(i + 1))
        typed = typed_field(text, kind)
        values.append(typed.alias(name))
        if kind != "text":
            bad = bad | (text.isNotNull() & typed.isNull())
    return staged.select(*keep, "text", *values, status.alias("line_status"), bad.alias("bad_number"))


def upload_kind(file_name: Column) -> Column:
    """``catalog``, ``ratings`` or null, from an uploaded file's name."""
    return (
        F.when(file_name.endswith(CATALOG_FILE), F.lit("catalog"))
        .when(file_name.endswith(RATINGS_FILE), F.lit("ratings"))
    )


def uploaded_lines(uploads: DataFrame, kind: str) -> DataFrame:
    """Lines of uploaded files of one kind, with the header flag."""
    return uploads.where(upload_kind(F.col("file_name")) == kind).withColumn("is_header", F.col("line_no") == 1)


def read_uploaded_catalog(uploads: DataFrame) -> DataFrame:
    """``file_name, line_no, id, title, tags`` of kept catalog lines."""
    parsed = parse_lines(uploaded_lines(uploads, "catalog"), CATALOG_FIELDS, keep=("file_name", "line_no"))
    return parsed.where(F.col("line_status") == "kept").select("file_name", "line_no", "id", "title", "tags")


def read_uploaded_ratings(uploads: DataFrame) -> DataFrame:
    """``file_name, line_no, book_id, user_id, rating, status`` of kept rating lines."""
    parsed = parse_lines(uploaded_lines(uploads, "ratings"), RATING_FIELDS, keep=("file_name", "line_no"))
    kept = parsed.where(F.col("line_status") == "kept")
    return kept.select("file_name", "line_no", "book_id", "user_id", "rating", "status")


def upload_rejects(uploads: DataFrame) -> DataFrame:
    """Every uploaded line a reader skips or cannot type, with the first reason."""
    keep = ("file_name", "line_no")
    cat = parse_lines(uploaded_lines(uploads, "catalog"), CATALOG_FIELDS, keep)
    rat = parse_lines(uploaded_lines(uploads, "ratings"), RATING_FIELDS, keep)
    verdicts = [
        df.select(
            *keep,
            F.when(F.col("line_status") != "kept", F.col("line_status"))
            .when(F.col("bad_number"), F.lit("bad_number"))
            .alias("reason"),
            "text",
        )
        for df in (cat, rat)
    ]
    unknown = uploads.where(upload_kind(F.col("file_name")).isNull()).select(*keep, F.lit("unknown_file").alias("reason"), "text")
    return verdicts[0].unionByName(verdicts[1]).where(F.col("reason").isNotNull()).unionByName(unknown)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files under ``path`` with ``file_name``, ``is_header`` and ``ord``.

    ``ord`` orders lines by file, then position.  Line 1 of each file is the
    first line of the split starting at offset 0; it is found with one small
    aggregate per file, never by numbering whole files in one task.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("text"),
    )
    firsts = lines.where(F.col("block") == 0).groupBy("file_name").agg(F.min("pos").alias("first_pos"))
    return lines.join(firsts, "file_name", "left").select(
        "file_name",
        "text",
        F.coalesce(F.col("pos") == F.col("first_pos"), F.lit(False)).alias("is_header"),
        F.struct("file_name", "block", "pos").alias("ord"),
    )


def read_csv_file(spark: SparkSession, path: str, fields: tuple[tuple[str, str], ...]) -> DataFrame:
    """Typed rows of ';'-separated files under ``path``, with their file order ``ord``.

    The same rules as uploaded lines: line 1 of each file is a header, blank
    and over-long lines are skipped, number fields are checked.
    """
    parsed = parse_lines(read_text_files(spark, path), fields, keep=("file_name", "ord"))
    return parsed.where(F.col("line_status") == "kept").select("file_name", "ord", *[n for n, _ in fields])


def read_catalog_file(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, ord, id, title, tags`` from catalog CSV files (``id;title;tags``)."""
    return read_csv_file(spark, path, CATALOG_FIELDS)


def read_ratings_file(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, ord, book_id, user_id, rating, status`` from rating CSV files."""
    return read_csv_file(spark, path, RATING_FIELDS)
