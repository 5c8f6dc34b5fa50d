"""Report sinks: one folder per report, or one JSON/XML document of all reports.

A report bundle is a mapping of report name to DataFrame. The folder mode
writes every report with Spark's own JSON/XML/Parquet writers. The document
mode writes a JSON object of arrays, or XML ``results/<report>/item``, as
text lines: part files joined in name order are the document, so any number
of rows is written, and read back, by many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindle.session import ensure_checkpoint_dir


def round_measures(df: DataFrame, places: int = 2) -> DataFrame:
    """Round every floating-point and decimal column to ``places`` (for output only)."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            c = F.round(c, places)
        out.append(c.alias(f.name))
    return df.select(*out)


def write_report_folders(reports: Mapping[str, DataFrame], out_dir: str, fmt: str = "json") -> dict[str, int]:
    """Write each report to ``<out_dir>/<name>`` (replacing earlier output) and return its row count.

    Counts are read back from what was written, so they describe the files.
    """
    spark = next(iter(reports.values())).sparkSession
    counts = {}
    for name, df in reports.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        writer = df.write.mode("overwrite")
        if fmt == "xml":
            writer.option("rootTag", name.replace("_", "-")).option("rowTag", "item").xml(path)
            counts[name] = spark.read.option("rowTag", "item").schema(df.schema).xml(path).count()
        elif fmt == "json":
            writer.json(path)
            counts[name] = spark.read.schema(df.schema).json(path).count()
        else:
            writer.parquet(path)
            counts[name] = spark.read.parquet(path).count()
    return counts


def _xml_item(df: DataFrame) -> Column:
    """A row as one ``<item>`` line; fields that are null are left out."""
    fields = []
    for name in df.columns:
        text = F.col(f"`{name}`").cast("string")
        for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("\n", "&#10;"), ("\r", "&#13;")):
            text = F.replace(text, F.lit(char), F.lit(entity))
        fields.append(F.coalesce(F.concat(F.lit(f"<{name}>"), text, F.lit(f"</{name}>")), F.lit("")))
    return F.concat(F.lit("<item>"), *fields, F.lit("</item>"))


def write_report_document(reports: Mapping[str, DataFrame], path: str, fmt: str = "json") -> dict[str, int]:
    """Write all reports as one document under ``path``, replacing an earlier one; return their row counts.

    JSON: ``{"<report>": [{...}, ...], ...}``. XML: ``<results><report-name>
    <item>...</item></report-name></results>``, with ``_`` turned into ``-``
    in report tags only. Rows keep the order of their DataFrame, so sort
    ranked reports first. Empty reports stay as empty sections.
    """
    spark = next(iter(reports.values())).sparkSession
    ensure_checkpoint_dir(spark)

    def line(text: str) -> DataFrame:
        return spark.range(1, numPartitions=1).select(F.lit(text).alias("value"))

    counts, parts, closing = {}, [], "<results>" if fmt == "xml" else "{"
    for name, df in reports.items():
        item = _xml_item(df) if fmt == "xml" else F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))
        # A checkpoint keeps partitions and their order, and so does a union.
        items = df.select(item.alias("value")).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
        counts[name], first = items.agg(F.count("*"), F.min("_at")).first()
        if fmt == "xml":
            tag = name.replace("_", "-")
            parts += [line(f"{closing}<{tag}>"), items.select("value")]
            closing = f"</{tag}>"
        else:
            comma = F.when(F.col("_at") == F.lit(first), "").otherwise(",")
            parts += [line(f'{closing}"{name}": ['), items.select(F.concat(comma, "value").alias("value"))]
            closing = "], "
    document = line(f"{closing}</results>" if fmt == "xml" else "]}")
    for part in reversed(parts):
        document = part.unionAll(document)
    document.write.mode("overwrite").text(path)
    return counts


def read_report_document(spark: SparkSession, path: str, fields: str, fmt: str = "json") -> DataFrame:
    """``report`` and ``fields`` (a schema string) of every item of a document written above.

    An item belongs to the last section that opens before it; only the
    opening lines, one per report, visit the driver. Fields that an item lacks are null.
    """
    at = F.struct("_metadata.file_name", "_metadata.file_block_start", F.monotonically_increasing_id().alias("line"))
    lines = spark.read.text(path).select("value", at.alias("at"))
    opening = r"<([^</>]+)>$" if fmt == "xml" else r'^(?:\{|\], )"(.+)": \[$'
    is_item = F.col("value").startswith("<item>") if fmt == "xml" else F.col("value").endswith("}") & (F.col("value") != "]}")
    name = F.regexp_extract("value", opening, 1)
    sections = lines.where(~is_item & (name != "")).select(name.alias("name"), "at").orderBy("at").collect()
    report = F.lit(None).cast("string")
    for s in sections:
        start = F.struct(*[F.lit(v).alias(k) for k, v in s["at"].asDict().items()])
        report = F.when(F.col("at") >= start, s["name"].replace("-", "_") if fmt == "xml" else s["name"]).otherwise(report)
    if fmt == "xml":
        item = F.from_xml("value", fields, {"ignoreSurroundingSpaces": "false"})
    else:
        item = F.from_json(F.ltrim(F.col("value"), F.lit(",")), fields)
    return lines.where(is_item).select(report.alias("report"), item.alias("item")).select("report", "item.*")


def counts_table(spark: SparkSession, counts: Mapping[str, int], name_col: str = "report") -> DataFrame:
    """``(name_col, row_count)`` rows for a mapping of report names to counts, in mapping order."""
    return spark.createDataFrame(list(counts.items()), f"{name_col} string, row_count bigint")
