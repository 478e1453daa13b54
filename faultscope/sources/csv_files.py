"""CSV files: uploaded ones (one file per row) and folders of files in storage.

Texts are split into lines once, and the lines are stored. Whether a file is readable, its layout and
its readings all come from those rows, by column expressions and aggregates per file, so a large file is
spread over tasks. Files are independent: a bad one is set aside with a reason and never stops the others.

* Lines end at LF; a CR before the LF is dropped. The header is the first line.
* The separator is ``;`` if the header has strictly more ``;`` than ``,``, else ``,``.
* Cells are split on the separator; surrounding double quotes are removed.
* Missing cells are empty, ``NA``, ``nan`` or ``NaN``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.plans.storage import stored
from faultscope.schemas import DEFAULT_SERIES_ID, LABEL_ALIASES, READING_COLUMNS, SIGNAL_ALIASES, TIME_ALIASES, VALUE_ALIASES

LINES_ROW_GROUP_BYTES = 1 << 20
MISSING_TOKENS = ["", "NA", "nan", "NaN"]
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER = r"^[+-]?[0-9]+$"
# Date and time as written in the files: date, space or T, time, optional fraction.
CSV_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"

STATUS_UNREADABLE, STATUS_EMPTY, STATUS_HEADER_ONLY, STATUS_MALFORMED, STATUS_OK = "unreadable", "empty", "header_only", "malformed", "ok"
READABLE_LAYOUTS = ["long", "semi_long", "wide"]
BAD_CELL = "bad_cell"
UPLOAD_READINGS = "file_id long, series_id string, timestamp timestamp_ntz, signal string, value double, label int"


class CsvFiles(NamedTuple):
    """``files``: ``file_id`` and, for files in storage, their ``size`` in bytes; ``lines``: ``file_id,
    line_no, line, size``. The smallest ``line_no`` of a file is its header; later ones may be NULL."""

    files: DataFrame
    lines: DataFrame


def _lines(raw: DataFrame) -> DataFrame:
    """Stored lines from ``file_id, line_no, raw``.

    A task reads whole row groups, and parsing takes long for its size, so these are small.
    """
    line = F.regexp_replace("raw", "\r$", "")
    lines = raw.select("file_id", F.col("line_no").cast("long"), line.alias("line"), F.octet_length("raw").alias("size"))
    return stored(lines, "csv_lines", row_group_bytes=LINES_ROW_GROUP_BYTES)


def uploaded_files(files: DataFrame) -> CsvFiles:
    """The files in ``files`` (``file_id, content``), one per row."""
    raw = files.select("file_id", F.posexplode(F.split("content", "\n", -1)).alias("line_no", "raw"))
    return CsvFiles(files.select("file_id", F.lit(None).cast("long").alias("size")), _lines(raw))


def folder_files(spark: SparkSession, folder: str) -> CsvFiles:
    """The uncompressed files directly in ``folder``, whose ``file_id`` is the file's name.

    Any storage that Spark reads will do. Large files are read in parts by several tasks. What can't be
    read of a file is skipped; its size then tells that lines are missing.
    """

    def decoded(uri: str) -> Column:
        # Spark names files as parts of URIs, where a plus sign stands for itself.
        return F.url_decode(F.replace(F.element_at(F.split(uri, "/"), -1), F.lit("+"), F.lit("%2B"))).alias("file_id")

    name = decoded("_metadata.file_name")
    listed = spark.read.format("binaryFile").load(folder)
    sizes = listed.select(name, F.col("length").alias("size"))
    # Spark plans no reads of empty files, so they are only in the list of names.
    names = spark.createDataFrame([(path,) for path in listed.inputFiles()], "path string").select(decoded("path"))
    files = names.join(sizes, "file_id", "left")
    tolerant = spark.read.options(lineSep="\n", ignoreCorruptFiles="true", ignoreMissingFiles="true")
    # Only the first part of a file holds its header, and rows of a part are numbered in order.
    line_no = F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id())
    return CsvFiles(files, _lines(tolerant.text(folder).select(name, line_no.alias("line_no"), F.col("value").alias("raw"))))


def _unquote(c: Column) -> Column:
    return F.when(F.startswith(c, F.lit('"')), F.regexp_replace(c, r'^"(.*)"$', "$1")).otherwise(c)


def _count_char(c: Column, ch: str) -> Column:
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def _with_first(csv: CsvFiles) -> DataFrame:
    """Lines with ``is_header``."""
    first = csv.lines.groupBy("file_id").agg(F.min("line_no").alias("_first"))
    return csv.lines.join(first, "file_id").withColumn("is_header", F.coalesce(F.col("line_no") == F.col("_first"), F.lit(False))).drop("_first")


def scanned(csv: CsvFiles) -> DataFrame:
    """Per file ``file_id, separator, header, n_data_lines, status``; the first status that fits wins:
    unreadable (lines are missing), empty, header_only, malformed, ok."""
    lines = _with_first(csv)
    first = F.col("line")
    separator = F.when(_count_char(first, ";") > _count_char(first, ","), F.lit(";")).otherwise(F.lit(","))
    headers = lines.where("is_header").select("file_id", separator.alias("separator"), F.col("line").alias("_head"))
    data = ~F.col("is_header") & (F.length("line") > 0)
    marks = lines.select("file_id", "size", F.col("line").rlike(r"\S").alias("_text"), _count_char(first, '"').alias("_quotes"), data.alias("_data"), *[_count_char(first, c).alias(n) for c, n in ((",", "_commas"), (";", "_semis"))])
    widths = [f(F.when(F.col("_data"), F.col(c))).alias(f"{c}_{n}") for c in ("_commas", "_semis") for f, n in ((F.min, "min"), (F.max, "max"))]
    per_file = marks.groupBy("file_id").agg(
        F.bool_or("_text").alias("_any_text"), F.sum("_quotes").alias("_quotes"), F.count_if("_data").alias("n_data_lines"), F.sum(F.col("size") + 1).alias("_read"), *widths
    )
    df = csv.files.join(per_file, "file_id", "left").join(headers, "file_id", "left")
    empty = ~F.coalesce("_any_text", F.lit(False))
    header = F.transform(F.split("_head", F.col("separator"), -1), _unquote)
    semis = F.col("separator") == ";"
    cuts = F.size("header") - 1
    ragged = (F.when(semis, F.col("_semis_min")).otherwise(F.col("_commas_min")) != cuts) | (F.when(semis, F.col("_semis_max")).otherwise(F.col("_commas_max")) != cuts)
    # The last line may lack its line end.
    incomplete = F.col("size").isNotNull() & ~(F.coalesce("_read", F.lit(0)) - F.col("size")).isin(0, 1)
    twins = F.size(F.array_distinct(F.transform("header", F.lower))) < F.size("header")
    df = df.withColumns({"separator": F.when(~empty, F.col("separator")), "header": F.when(~empty, header)})
    status = (
        F.when(incomplete, F.lit(STATUS_UNREADABLE))
        .when(empty, F.lit(STATUS_EMPTY))
        .when(F.col("n_data_lines") == 0, F.lit(STATUS_HEADER_ONLY))
        .when((F.col("_quotes") % 2 == 1) | ragged | twins, F.lit(STATUS_MALFORMED))
        .otherwise(F.lit(STATUS_OK))
    )
    return df.select("file_id", "separator", "header", F.coalesce("n_data_lines", F.lit(0)).cast("long").alias("n_data_lines"), status.alias("status"))


def csv_scan(files: DataFrame) -> DataFrame:
    """Per uploaded file: ``file_id, separator, header, n_data_lines, status``."""
    return scanned(uploaded_files(files))


def _is_missing(c: Column) -> Column:
    return c.isNull() | c.isin(MISSING_TOKENS)


def _first_alias(header: Column, aliases) -> Column:
    return F.coalesce(*[F.when(F.array_contains(header, a), F.lit(a)) for a in aliases], F.lit(None).cast("string"))


def _cells(csv: CsvFiles, facts: DataFrame) -> DataFrame:
    """``facts`` joined to each non-empty data line of its file, split into ``cells``."""
    lines = _with_first(csv).where(~F.col("is_header") & (F.length("line") > 0)).select("file_id", "line")
    return lines.join(facts, "file_id").withColumn("cells", F.split("line", F.col("separator"), -1)).drop("line")


def with_layout(csv: CsvFiles, scan: DataFrame) -> DataFrame:
    """Files of ``scan`` with status ``ok`` and their ``layout, time_column, label_column, signals`` and
    roles ``_signal_col, _value_col``.

    A column is numeric when every non-missing cell is a decimal number and at least one cell
    is present; only files without other roles are read for that.
    """
    header = F.col("header")
    roles = scan.where(F.col("status") == STATUS_OK).withColumns({
        "time_column": _first_alias(header, TIME_ALIASES),
        "label_column": _first_alias(header, LABEL_ALIASES),
        "_signal_col": _first_alias(header, SIGNAL_ALIASES),
        "_value_col": _first_alias(header, VALUE_ALIASES),
    })
    long = F.forall(F.array(*[F.lit(c) for c in READING_COLUMNS]), lambda c: F.array_contains(header, c))
    semi = F.col("time_column").isNotNull() & F.col("_signal_col").isNotNull() & F.col("_value_col").isNotNull()
    named = F.when(long, F.lit("long")).when(semi, F.lit("semi_long")).when(F.col("time_column").isNull(), F.lit("no_time"))
    roles = roles.withColumn("layout", named)

    cells = _cells(csv, roles.where("layout IS NULL").select("file_id", "separator")).select("file_id", F.posexplode("cells").alias("_column", "_raw"))
    cell = _unquote(F.col("_raw"))
    per_column = cells.groupBy("file_id", "_column").agg(
        F.bool_and(_is_missing(cell) | F.coalesce(cell.rlike(DECIMAL), F.lit(False))).alias("_all"), F.bool_or(~_is_missing(cell)).alias("_any")
    )
    numeric = per_column.where(F.col("_all") & F.col("_any")).groupBy("file_id").agg(F.array_sort(F.collect_list("_column")).alias("_numeric"))
    names = F.transform(F.coalesce("_numeric", F.array().cast("array<int>")), lambda i: F.get(header, i))
    time_c, label_c = (F.coalesce(c, F.lit("")) for c in ("time_column", "label_column"))
    df = roles.join(numeric, "file_id", "left").withColumn("signals", F.filter(names, lambda h: (h != time_c) & (h != label_c)))
    return df.withColumn("layout", F.coalesce("layout", F.when(F.size("signals") > 0, F.lit("wide")).otherwise(F.lit("no_numeric")))).drop("_numeric")


def csv_layouts(files: DataFrame) -> DataFrame:
    """Per readable uploaded file: ``file_id, layout, time_column, label_column, signals``."""
    csv = uploaded_files(files)
    return with_layout(csv, scanned(csv)).select("file_id", "layout", "time_column", "label_column", "signals")


def _parse_time(c: Column) -> Column:
    return F.when(F.coalesce(c.rlike(CSV_TIME), F.lit(False)), c.try_cast("timestamp_ntz"))


def _parse_double(c: Column) -> Column:
    return F.when(F.coalesce(c.rlike(DECIMAL), F.lit(False)), c.cast("double"))


def _parse_int(c: Column) -> Column:
    return F.when(F.coalesce(c.rlike(INTEGER), F.lit(False)), c.try_cast("int"))


def _cell(name: Column) -> Column:
    """The cell of the current line under header ``name``, unquoted; NULL if missing or without such a column."""
    pos = F.array_position(F.col("header"), name)
    cell = F.when(pos > 0, _unquote(F.get(F.col("cells"), (pos - 1).cast("int"))))
    return F.when(~_is_missing(cell), cell)


def _parsed(series: Column, time_text: Column, signal: Column, value_text: Column, label_text: Column) -> list:
    t, v, lab = _parse_time(time_text), _parse_double(value_text), _parse_int(label_text)
    ok = (time_text.isNull() | t.isNotNull()) & (value_text.isNull() | v.isNotNull()) & (label_text.isNull() | lab.isNotNull())
    return [
        series.cast("string").alias("series_id"),
        t.alias("timestamp"),
        signal.cast("string").alias("signal"),
        v.alias("value"),
        lab.alias("label"),
        ok.alias("_ok"),
    ]


def _line_readings(csv: CsvFiles, laid: DataFrame, series_id: str) -> DataFrame:
    """One row per reading of every line of the ``laid`` files, with ``_ok`` per reading."""
    lines = _cells(csv, laid)
    lab = _cell(F.col("label_column"))
    long = lines.where(F.col("layout") == "long").select("file_id", *_parsed(*[_cell(F.lit(c)) for c in READING_COLUMNS], _cell(F.lit("label"))))
    semi = lines.where(F.col("layout") == "semi_long").select(
        "file_id", *_parsed(F.lit(series_id), _cell(F.col("time_column")), _cell(F.col("_signal_col")), _cell(F.col("_value_col")), lab)
    )
    wide = (
        lines.where(F.col("layout") == "wide")
        .withColumn("_sig", F.explode("signals"))
        .select("file_id", *_parsed(F.lit(series_id), _cell(F.col("time_column")), F.col("_sig"), _cell(F.col("_sig")), lab))
    )
    return long.unionByName(semi).unionByName(wide)


def read_files(csv: CsvFiles, layouts: list = READABLE_LAYOUTS, series_id: str = DEFAULT_SERIES_ID) -> tuple[DataFrame, DataFrame]:
    """``(readings, outcomes)`` of files of any layout.

    ``readings``: ``file_id, series_id, timestamp, signal, value, label`` for every data line
    (and every signal column of wide files) of files that parse completely.
    ``outcomes``: one row per file, ``file_id, outcome``: its layout if it was read, else the reason why
    not: the scan's status, ``no_time``, ``no_numeric`` or ``bad_cell``. Files whose layout is not
    among ``layouts`` are left unread.
    """
    scan = stored(scanned(csv), "csv_scan")
    laid = stored(with_layout(csv, scan), "csv_layouts")
    parsed = stored(_line_readings(csv, laid.where(F.col("layout").isin(layouts)), series_id), "csv_parsed")
    broken = parsed.where(~F.col("_ok")).select("file_id").distinct()
    readings = parsed.join(broken, "file_id", "left_anti").drop("_ok")
    outcome = F.when(F.col("status") != STATUS_OK, F.col("status")).when(F.col("_broken"), F.lit(BAD_CELL)).otherwise(F.col("layout"))
    outcomes = scan.select("file_id", "status").join(laid.select("file_id", "layout"), "file_id", "left").join(broken.withColumn("_broken", F.lit(True)), "file_id", "left")
    return readings, outcomes.select("file_id", outcome.alias("outcome"))


def rejected(outcomes: DataFrame) -> DataFrame:
    """The files that were not read, with the ``reason``."""
    return outcomes.where(~F.col("outcome").isin(READABLE_LAYOUTS)).withColumnRenamed("outcome", "reason")


def read_uploads(files: DataFrame, series_id: str = DEFAULT_SERIES_ID) -> tuple[DataFrame, DataFrame]:
    """``(readings, rejected)`` from uploaded files of any layout; the latter are ``file_id, file_name, reason``."""
    readings, outcomes = read_files(uploaded_files(files), series_id=series_id)
    return readings, files.select("file_id", "file_name").join(rejected(outcomes), "file_id")


def csv_long_readings(files: DataFrame) -> DataFrame:
    """Readings of readable uploaded files already in the long layout, tagged with ``file_id``."""
    return read_files(uploaded_files(files), ["long"])[0]
