"""Loading raw text files dropped for ingestion (one table row per text line).

Three kinds of files arrive as lines (file_path, line_no, line):
  incoming/csv/*.csv       cluster files with a header (id first or id last);
  incoming/raw/*.txt       generator output: '#' header, then 7 numbers a line;
  results/E_TEST*/part-*   headerless energy-check results: name,E,targetE,difference.
Every line either becomes a typed row or is quarantined with a reason, so the
two outputs together account for every non-blank line. All work is per line
or per file key (joins and aggregations), so files of any size and number
are processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gravtab.functions.columns import STATE
from gravtab.functions.text import parse_decimal, strip_line
from gravtab.operators.ranking import row_positions
from gravtab.sources.typed_files import CSV_OPTIONS

CLUSTER_PREFIX = "incoming/csv/"
GENERATOR_PREFIX = "incoming/raw/"
CHECK_PREFIX = "results/E_TEST"
# Column orders a cluster file header may declare.
ID_FIRST = ("id", "x", "y", "z", "vx", "vy", "vz", "m")
ID_LAST = ("x", "y", "z", "vx", "vy", "vz", "m", "id")
POSITIVE_INT_PATTERN = r"^\+?[0-9]+$"
QUARANTINE_COLUMNS = ("file_path", "line_no", "line", "reason")


def under(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.where(F.col("file_path").startswith(prefix))


def _header_key(c: Column) -> Column:
    """Header names trimmed, lower-cased, joined by ','."""
    parts = F.split(F.lower(c), ",", -1)
    return F.array_join(F.transform(parts, lambda p: F.trim(p)), ",")


def _positive_int(c: Column) -> Column:
    v = F.when(c.rlike(POSITIVE_INT_PATTERN), c.try_cast("int"))
    return F.when(v > 0, v)


def parse_cluster_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed bodies and quarantined lines of landed cluster CSV files.

    Fields bind by the header's order (id first or id last, names trimmed and
    case ignored). A file with any other header is rejected whole. Blank
    lines and repeats of the header are skipped. A data line needs exactly 8
    fields, a positive integer id and 7 finite decimals; of lines repeating an
    id within a file only the first is kept. Reasons, first that applies:
    bad_header, field_count, bad_value, duplicate_id.
    """
    csv = under(lines, CLUSTER_PREFIX).select(
        "file_path", "line_no", "line", strip_line(F.col("line")).alias("_s"))
    headers = csv.where(F.col("line_no") == 1).select(
        "file_path", _header_key(F.col("_s")).alias("_hkey"))
    order = (F.when(F.col("_hkey") == ",".join(ID_FIRST), F.lit("id_first"))
             .when(F.col("_hkey") == ",".join(ID_LAST), F.lit("id_last")))
    headers = headers.withColumn("_order", order)
    body = csv.join(headers, on="file_path", how="left")
    blank = F.col("_s") == ""
    repeat_header = (F.col("line_no") > 1) & (_header_key(F.col("_s")) == F.col("_hkey"))
    bad_header = body.where(F.col("_order").isNull() & ~blank)
    data = body.where(F.col("_order").isNotNull() & (F.col("line_no") > 1) & ~blank & ~repeat_header)
    data = data.withColumn("_f", F.split(F.col("_s"), ",", -1))
    by_id_first = F.col("_order") == "id_first"

    def field(i_first: int, i_last: int) -> Column:
        return F.when(by_id_first, F.get(F.col("_f"), i_first)).otherwise(F.get(F.col("_f"), i_last))

    typed = data.select(
        "file_path", "line_no", "line", F.size("_f").alias("_n"),
        _positive_int(field(0, 7)).alias("id"),
        *[parse_decimal(field(i + 1, i)).alias(c) for i, c in enumerate(STATE)])
    count_ok = F.col("_n") == 8
    values_ok = F.col("id").isNotNull()
    for c in STATE:
        values_ok = values_ok & F.col(c).isNotNull()
    valid = typed.where(count_ok & values_ok)
    first = valid.groupBy("file_path", "id").agg(F.min("line_no").alias("_first"))
    valid = valid.join(first, on=["file_path", "id"])
    bodies = valid.where(F.col("line_no") == F.col("_first")).select("file_path", "id", *STATE)
    rejected = typed.where(~(count_ok & values_ok)).select(
        "file_path", "line_no", "line",
        F.when(~count_ok, F.lit("field_count")).otherwise(F.lit("bad_value")).alias("reason"))
    duplicates = valid.where(F.col("line_no") != F.col("_first")).select(
        "file_path", "line_no", "line", F.lit("duplicate_id").alias("reason"))
    quarantine = (bad_header.select("file_path", "line_no", "line", F.lit("bad_header").alias("reason"))
                  .unionByName(rejected).unionByName(duplicates))
    return bodies, quarantine


def parse_check_results(lines: DataFrame, prefix: str = CHECK_PREFIX) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantined lines of headerless energy-check results.

    A line (trailing CR and outer white space removed) must split into
    exactly 4 fields: a non-empty name and three finite decimals. Ragged
    lines, such as ones with a fifth field, are quarantined, not truncated.
    """
    res = under(lines, prefix).select(
        "file_path", "line_no", "line", strip_line(F.col("line")).alias("_s"))
    res = res.where(F.col("_s") != "").withColumn("_f", F.split(F.col("_s"), ",", -1))
    typed = res.select("file_path", "line_no", "line", F.size("_f").alias("_n"),
                       F.get(F.col("_f"), 0).alias("name"), parse_decimal(F.get(F.col("_f"), 1)).alias("e"),
                       parse_decimal(F.get(F.col("_f"), 2)).alias("target_e"),
                       parse_decimal(F.get(F.col("_f"), 3)).alias("difference"))
    count_ok = F.col("_n") == 4
    values_ok = ((F.col("name") != "") & F.col("e").isNotNull() & F.col("target_e").isNotNull()
                 & F.col("difference").isNotNull())
    rows = typed.where(count_ok & values_ok).select(
        "file_path", F.col("line_no").cast("int"), "name", "e", "target_e", "difference")
    quarantine = typed.where(~(count_ok & values_ok)).select(
        "file_path", "line_no", "line",
        F.when(~count_ok, F.lit("field_count")).otherwise(F.lit("bad_value")).alias("reason"))
    return rows, quarantine


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every landed cluster or result line that cannot become a row, with the reason."""
    _, q_csv = parse_cluster_files(lines)
    _, q_res = parse_check_results(lines)
    return q_csv.unionByName(q_res).select(
        "file_path", F.col("line_no").cast("int"), "line", "reason")


def convert_generator_text(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Numbered cluster rows from generator text output, as the converter writes them.

    Line 1 ('#' and column names) becomes the header and yields no row.
    Every later non-empty line takes the next number from 1 in line order;
    a line of only white space takes a number but yields no row. A numbered
    line yields a row when it splits on ',' into exactly 7 finite decimals
    (outer white space of each field ignored); others are quarantined and
    leave a gap in the ids. The output path ends in '.csv' instead of '.txt'.
    Numbering is a blocked position within each file (no file is sorted
    whole in a single task).
    """
    raw = under(lines, GENERATOR_PREFIX).where((F.col("line_no") > 1) & (F.col("line") != ""))
    numbered = row_positions(raw.select("file_path", "line_no", "line"), ["file_path"],
                             "line_no", name="id")
    numbered = numbered.withColumn("_s", strip_line(F.col("line")))
    content = numbered.where(F.col("_s") != "").withColumn(
        "_f", F.transform(F.split(F.col("_s"), ",", -1), lambda p: strip_line(p)))
    typed = content.select(
        "file_path", "line_no", "line", F.col("id").cast("int").alias("id"), F.size("_f").alias("_n"),
        *[parse_decimal(F.get(F.col("_f"), i)).alias(c) for i, c in enumerate(STATE)])
    ok = F.col("_n") == 7
    for c in STATE:
        ok = ok & F.col(c).isNotNull()
    csv_path = F.regexp_replace(F.col("file_path"), r"\.txt$", ".csv")
    rows = typed.where(ok).select(csv_path.alias("file_path"), "id", *STATE)
    quarantine = typed.where(~ok).select(
        "file_path", "line_no", "line",
        F.when(F.col("_n") != 7, F.lit("field_count")).otherwise(F.lit("bad_value")).alias("reason"))
    return rows, quarantine


def write_cluster_csv(rows: DataFrame, path: str, mode: str = "errorifexists",
                      key: str = "file_path") -> None:
    """One headed CSV (id,x,y,z,vx,vy,vz,m) per value of ``key``, rows by id.

    The rows of a file are brought to one task, as a file is one cluster.
    """
    (rows.select(key, "id", *STATE).repartition(key).sortWithinPartitions(key, "id")
     .write.mode(mode).option("partitionOverwriteMode", "static").options(**CSV_OPTIONS)
     .partitionBy(key).csv(path))


def read_cluster_csv(spark: SparkSession, path: str, key: str = "file_path string") -> DataFrame:
    """The rows of ``write_cluster_csv`` read back."""
    schema = "id int, " + ", ".join(f"{c} double" for c in STATE) + ", " + key
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path).select(key.split()[0], "id", *STATE)
