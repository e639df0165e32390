"""Scans: CSV snapshots and lodging files, JSON lines with a declared schema, entity discovery."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from gapmap.session import partition_values_as_text
from gapmap.sources.messages import one_object
from gapmap.sources.tables import VENUE_ENTITIES
from gapmap.sources.versions import current_version

# Declared schema of venue reviews as JSON lines: no inference pass over the data.
REVIEW_SCHEMA = StructType([
    StructField("review_id", StringType()),
    StructField("user_id", StringType()),
    StructField("business_id", StringType()),
    StructField("stars", DoubleType()),
    StructField("useful", DoubleType()),
    StructField("funny", DoubleType()),
    StructField("cool", DoubleType()),
    StructField("text", StringType()),
    StructField("date", StringType()),
])

STAY_REVIEW_SCHEMA = "listing_id bigint, id bigint, date date, reviewer_id bigint, reviewer_name string, comments string"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet scan; partition folders come back as columns."""
    return spark.read.parquet(path)


def read_csv(spark: SparkSession, path: str, schema=None, infer_schema: bool = False, recursive: bool = False) -> DataFrame:
    """CSV with a header, quoted fields with doubled quotes and embedded line breaks; with ``recursive``, all files below ``path``.

    Plain or gzip files alike.  A multi-line or gzip file cannot be split, so
    each file is one scan task; repartition afterwards for wide work.
    """
    reader = (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("recursiveFileLookup", str(recursive).lower())
    )
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_csv_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The current result at ``path`` as ``write_csv_snapshot`` left it, with inferred types."""
    return read_csv(spark, current_version(spark, path), infer_schema=True)


def read_stay_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    """Lodging reviews as the portals publish them (gzip CSV), with the declared schema."""
    return read_csv(spark, path, schema=STAY_REVIEW_SCHEMA)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines, one object per line.

    With a declared schema there is no inference pass; a field of the wrong
    type or an absent key is null, extra keys are ignored, and a line that is
    not an object gives a row of nulls.
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def parse_declared(line, schema: StructType) -> list:
    """Fields of a JSON-object line by exact key, each null unless its value has the declared type.

    Numbers come from ``one_object`` (which rejects strings for numeric
    fields); a string field keeps its value only when the JSON value is a
    string, since ``from_json`` would turn a number or object into text.
    """
    parsed = one_object(line, schema)
    variant = F.when(parsed.isNotNull(), F.try_parse_json(line))
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, StringType):
            item = F.try_variant_get(variant, f"$.{f.name}", "variant")
            value = F.when(F.schema_of_variant(item) == "STRING", F.try_variant_get(variant, f"$.{f.name}", "string"))
        else:
            value = F.when(variant.isNotNull(), parsed[f.name])
        cols.append(value.alias(f.name))
    return cols


def read_reviews_json(spark: SparkSession, path: str) -> DataFrame:
    """Venue reviews from JSON lines with ``REVIEW_SCHEMA``: one row per line, fields by exact key.

    An absent key or a value of the wrong type is null, extra keys are
    ignored, and a line that is not a JSON object gives a row of nulls.
    """
    return spark.read.text(path).select(*parse_declared(F.col("value"), REVIEW_SCHEMA))


def read_folders_text(spark: SparkSession, path: str, folder_col: str) -> DataFrame:
    """Text lines written one folder per ``folder_col`` value, with that value as a string column.

    Folders can't tell an empty value from null; it comes back empty.
    """
    path = current_version(spark, path)
    with partition_values_as_text(spark):
        lines = spark.read.option("basePath", path).text(path)
    if folder_col not in lines.columns:
        lines = lines.withColumn(folder_col, F.lit(None).cast("string"))
    return lines.select("value", F.coalesce(F.col(folder_col).cast("string"), F.lit("")).alias(folder_col))


def read_entity(spark: SparkSession, root: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """All records of entity ``name`` from every ``*<name>.json`` file under ``root``, at any depth.

    Every matching file is read, not only the first; with a declared schema
    there is no inference pass.
    """
    reader = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*{name}.json")
        .option("mode", "PERMISSIVE")
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(root.rstrip("/"))


def _sized_files(spark: SparkSession, root: str) -> tuple[str, list[tuple[str, int]]]:
    """``root`` as it stands in addresses, and the path below it and size of every file, at any depth; only names reach the driver."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    top, found, out = files.getFileStatus(hpath).getPath().toUri().getPath().rstrip("/") + "/", files.listFiles(hpath, True), []
    while found.hasNext():
        status = found.next()
        out.append((status.getPath().toUri().getPath().removeprefix(top), status.getLen()))
    return top, out


def entity_files(spark: SparkSession, root: str, entities=VENUE_ENTITIES) -> DataFrame:
    """Every ``*<entity>.json`` file under ``root`` at any depth, with its non-empty line count.

    The files come from the file system's listing, so that empty ones are among them; their lines are counted by one scan for each
    entity.  An entity without files gives one row with a null path and 0 records.  Spark reads no file whose name begins
    with ``_`` or ``.``, so these are left out.
    """
    (top, listed), parts = _sized_files(spark, root), []
    listed = [(path, size) for path, size in listed if not path.rsplit("/", 1)[-1].startswith(("_", "."))]
    for name in entities:
        mine = [(path, size) for path, size in listed if path.endswith(f"{name}.json")]
        paths = spark.createDataFrame([(name, path) for path, _ in mine] or [(name, None)], "entity string, path string")
        if not any(size for _, size in mine):
            parts.append(paths.withColumn("records", F.lit(0).cast("bigint")))
            continue
        lines = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{name}.json").text(root)
        # The scan gives paths as addresses.
        address = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        path = F.substr(address, F.locate(top, address) + len(top))
        counts = lines.where("value != ''").groupBy(path.alias("path")).agg(F.count(F.lit(1)).alias("records"))
        parts.append(paths.join(counts, "path", "left").select("entity", "path", F.coalesce("records", F.lit(0)).alias("records")))
    return reduce(DataFrame.union, parts)
