"""CSV files of any size, with quoted fields that run over several lines, as typed deliveries.

Files are read in splits, line by line. Whether a line starts a record depends on
all lines before it, but only by one bit: each line either says whether a quoted
field is open after it, or keeps that as it was, or turns it around. So this is
found for all splits at once, and handed on from split to split. Records of one
line, nearly all of them, are then complete; only the lines of longer ones meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions.csv_text import fields, leaves_open, stays_open
from crease.operators.running import attach_per_key, running_totals
from crease.schemas import DELIVERY_COLUMNS, DELIVERY_INT_COLUMNS
from crease.session import stored
from crease.sources.csv_export import parse_int


def file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file_path`` below the folder, ``split``, ``at`` (rising within a split) and ``line``, without the line feed."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toString()
    # Only how many slashes follow the scheme differs between the two.
    path = F.regexp_replace(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))), "^([a-z0-9]+):/+", "$1:/")
    root = F.regexp_replace(F.lit(root), "^([a-z0-9]+):/+", "$1:/")
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    return lines.select(
        F.substring(path, F.length(root) + 2, F.length(path)).alias("file_path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"),
    )


def _open_before(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The rows with what those before them say: ``said``, whether a field is open, null if none says it, and ``turned`` since.

    ``says`` (null: nothing) and ``turns`` (0 or 1) tell what each row does.
    """
    upto = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = upto.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_turns", F.sum("turns").over(upto))
    last = F.last(F.when(F.col("says").isNotNull(), F.struct("says", "_turns")), ignorenulls=True).over(before)
    rows = rows.withColumn("_last", last)
    turned = F.col("_turns") - F.col("turns") - F.coalesce("_last._turns", F.lit(0))
    return rows.withColumn("said", F.col("_last.says")).withColumn("turned", turned % 2).drop("_last", "_turns")


def _state(said: Column | str, turned: Column | str) -> Column:
    said, turned = (F.col(c) if isinstance(c, str) else c for c in (said, turned))
    return (said + turned) % 2


def file_records(lines: DataFrame) -> DataFrame:
    """``file_path``, ``record_no`` from 1 and the text of every record of ``file_lines``; blank lines are none.

    A record has to fit into memory. A quote that is never closed makes one record of the rest of its file.
    """
    opened, stayed = leaves_open(F.col("line")), stays_open(F.col("line"))
    told = lines.withColumns({"opens": opened, "stays": stayed})
    told = told.withColumn("says", F.when(F.col("opens") == F.col("stays"), F.col("opens").cast("int")))
    told = told.withColumn("turns", (F.col("opens") & ~F.col("stays")).cast("int"))
    inside = stored(_open_before(told, ["file_path", "split"], "at"), "csv-lines")
    # A row for each split: what its last line leaves, if anything in it says so, else how often it turns.
    after = F.when(F.col("says").isNotNull(), F.struct(F.col("says"), F.lit(0).alias("turned"))).otherwise(
        F.struct(F.col("said").alias("says"), ((F.col("turned") + F.col("turns")) % 2).alias("turned"))
    )
    splits = inside.groupBy("file_path", "split").agg(F.max_by(after, "at").alias("end"))
    says = _state("end.says", "end.turned")
    splits = splits.select("file_path", "split", says.alias("says"), F.when(says.isNull(), F.col("end.turned")).otherwise(0).alias("turns"))
    begins = _open_before(splits, ["file_path"], "split").select(
        "file_path", "split", _state(F.coalesce("said", F.lit(0)), "turned").alias("entered")
    )
    known = inside.join(begins, ["file_path", "split"])
    known = known.withColumn("within", _state(F.coalesce("said", "entered"), "turned") == 1)
    known = known.withColumn("goes_on", F.when(F.col("within"), F.col("stays")).otherwise(F.col("opens")))
    # A carriage return before the line feed that ends a record is no data.
    text = F.when(F.col("goes_on"), F.col("line")).otherwise(F.regexp_replace("line", r"\r$", ""))
    known = known.withColumn("line", text).where(F.col("within") | F.col("goes_on") | (F.trim("line") != ""))
    numbered = running_totals(
        known.withColumn("starts", (~F.col("within")).cast("int")), ["file_path"], ["split", "at"], ["starts"],
        carry=["line", "within", "goes_on"], unique=True,
    ).withColumnRenamed("run_starts", "record_no")
    numbered = stored(numbered.select("file_path", "record_no", "split", "at", "line", "within", "goes_on"), "csv-numbered")
    whole = numbered.where("NOT within AND NOT goes_on").select("file_path", "record_no", F.col("line").alias("record"))
    parts = numbered.where("within OR goes_on").groupBy("file_path", "record_no")
    joined = parts.agg(F.array_sort(F.collect_list(F.struct("split", "at", "line"))).alias("lines"))
    return whole.union(joined.select("file_path", "record_no", F.array_join("lines.line", "\n")))


def import_csv(spark: SparkSession, folder: str, quarantine: str) -> DataFrame:
    """Typed deliveries of all CSV files in a folder, with ``file_path`` and ``record_no``.

    A file's first record, and any equal to it, is a header. Other records that
    don't have 14 fields with integers in the right places are kept in the
    Parquet table ``quarantine``, with their fields as text.
    """
    records = file_records(file_lines(spark, folder))
    split = stored(records.select("file_path", "record_no", fields(F.col("record")).alias("fields")), "csv-records")
    headers = split.where("record_no = 1").select("file_path", F.col("fields").alias("header"))
    data = attach_per_key(split, headers, ["file_path"], "record_no").where("fields <> header")
    values = {name: F.get("fields", F.lit(i)) for i, name in enumerate(DELIVERY_COLUMNS)}
    typed = [(parse_int(values[n]) if n in DELIVERY_INT_COLUMNS else values[n]).alias(n) for n in DELIVERY_COLUMNS]
    checked = data.select("file_path", "record_no", "fields", *typed)
    good = F.size("fields") == len(DELIVERY_COLUMNS)
    for name in DELIVERY_INT_COLUMNS:
        good = good & F.col(name).isNotNull()
    checked = stored(checked.withColumn("good", good), "csv-checked")
    checked.where("NOT good").select("file_path", "record_no", "fields").write.mode("append").parquet(quarantine)
    return checked.where("good").select("file_path", "record_no", *DELIVERY_COLUMNS)
