"""Readers for landing files of each feed, and file-level utilities.

- CSV feeds bind columns by position (the header is skipped, its names
  ignored), quoted fields may hold commas, quotes and line breaks, and the
  tokens ``\\N``, ``NULL`` and the empty field mean NULL.
- JSON feeds hold arrays of objects (one row per element; a lone object is one
  row), read by key; pretty-printed and single-line files both work.
- Parquet feeds are read by column name.

Values are read as text and converted afterwards, so one bad value cannot
corrupt its neighbours. A strict load fails on a value that does not convert;
a lenient read (external table) turns it into NULL instead. A CSV record with
missing or extra fields, and a JSON file that is not one whole document, are
damaged: they fail a strict load and have no rows in any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from mercato.feeds import FEEDS, Feed
from mercato.functions.cleaning import CSV_NULL_TOKENS, null_tokens, whole_number

# JSON keys that differ from the raw column they land in.
LANDING_KEYS = {"attendance": {"date_atten": "date"}}

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true"}
DAMAGED, FILE = "_damaged", "_file"


def _typed(text: Column, type_name: str) -> Column:
    # Whole-number columns accept numbers written with a fraction and round them.
    return whole_number(text) if type_name == "bigint" else text.try_cast(type_name)


def _convert(text: Column, name: str, type_name: str, strict: bool) -> Column:
    if type_name == "string":
        return text.alias(name)
    value = _typed(text, type_name)
    if strict:
        failed = text.isNotNull() & value.isNull()
        message = F.concat(F.lit(f"value of {name} does not convert to {type_name}: "), text)
        value = F.when(failed, F.raise_error(message).cast(type_name)).otherwise(value)
    return value.alias(name)


def landing_text(reader: DataFrameReader | DataStreamReader, path: str, feed: str, quoted: bool = True) -> DataFrame:
    """Records of landing files as text, by landing name, with DAMAGED (not NULL if the record or its file is) and FILE.

    ``reader`` is ``spark.read`` or ``spark.readStream``, so the same rules hold for both.
    """
    spec, keys = FEEDS[feed], LANDING_KEYS.get(feed, {})
    reader = reader.option("recursiveFileLookup", "true")
    file = F.col("_metadata.file_path").alias(FILE)
    if spec.landing == "csv":
        # Without all columns at hand, Spark cannot see that a record has too few or too many.
        options = {"header": "true", "quote": ""} | (CSV_OPTIONS if quoted else {}) | {"columnNameOfCorruptRecord": DAMAGED, "columnPruning": "false"}
        return reader.schema(f"{', '.join(f'{name} string' for name in spec.names)}, {DAMAGED} string").options(**options).csv(path).select("*", file)
    if spec.landing == "json_array":
        names = [keys.get(name, name) for name in spec.names]
        record = f"array<struct<{', '.join(f'`{name}`: string' for name in names)}>>"
        # The parser stops after the first value. Between brackets and before its own digest, the text must be one value with nothing after it.
        digest = F.md5("value")
        ends = F.from_json(F.concat(F.lit("["), "value", F.lit(',"'), digest, F.lit('"]')), "array<string>")
        files = reader.text(path, wholetext=True).select("value", file, ((F.size(ends) == 2) & (F.get(ends, 1) == digest)).alias("whole"))
        files = files.withColumn("records", F.when(F.col("whole"), F.from_json("value", record)))
        sound = F.coalesce(F.forall("records", lambda one: one.isNotNull()), F.lit(False))
        # A broken file gives one missing record. Nothing else of the file may go along: it would be copied into every record's row.
        records = F.when(sound, F.col("records")).otherwise(F.array(F.lit(None).cast(record[6:-1])))
        rows = files.select(FILE, F.explode(records).alias("one"))
        return rows.select(*[F.col(f"one.{name}").alias(name) for name in names], F.when(F.col("one").isNull(), F.lit("not one JSON document")).alias(DAMAGED), FILE)
    if spec.landing == "parquet":
        return reader.schema(spec.schema).parquet(path).select("*", F.lit(None).cast("string").alias(DAMAGED), file)
    raise ValueError(f"feed {feed!r} lands as {spec.landing}; use the device-event stream")


def typed_columns(feed: Feed) -> tuple[list[Column], Column]:
    """Raw columns of a feed from the text columns of ``landing_text``, and whether a value does not convert."""
    keys = LANDING_KEYS.get(feed.name, {})
    columns, failed = [], F.lit(False)
    for name, type_name in feed.columns:
        text = F.col(keys.get(name, name))
        if feed.landing == "parquet":
            columns.append(text)
            continue
        text = null_tokens(text, CSV_NULL_TOKENS) if feed.landing == "csv" else text
        columns.append(_convert(text, name, type_name, strict=False))
        if type_name != "string":
            failed = failed | (text.isNotNull() & _typed(text, type_name).isNull())
    return columns, failed


def typed_feed(df: DataFrame, feed: Feed, strict: bool = True, tokens=None,
               skip_errors: bool = False) -> DataFrame:
    """Convert text columns (landing names) into the feed's raw columns and types.

    ``strict`` fails on a value that does not convert; otherwise it becomes
    NULL, or with ``skip_errors`` its whole row is left out and the rest load.
    Damaged records and files fail a strict load and have no rows in any other.
    """
    if DAMAGED in df.columns:
        # Spark refuses to read the damaged records alone, so the condition names another column too.
        other = F.coalesce(F.col(df.columns[0]).cast("string"), F.lit(""))
        rest = F.length(other) < 0
        if strict and not skip_errors:
            rest = F.raise_error(F.concat(F.lit("a landing file is damaged at: "), other)).cast("boolean")
        df = df.filter(F.when(F.col(DAMAGED).isNull(), F.lit(True)).otherwise(rest))
    keys = LANDING_KEYS.get(feed.name, {})
    out, failed = [], []
    for name, type_name in feed.columns:
        text = F.col(keys.get(name, name)).cast("string")
        if tokens:
            text = null_tokens(text, tokens)
        out.append(_convert(text, name, type_name, strict and not skip_errors))
        if skip_errors and type_name != "string":
            failed.append(text.isNotNull() & _typed(text, type_name).isNull())
    if failed:
        bad = failed[0]
        for cond in failed[1:]:
            bad = bad | cond
        df = df.filter(~bad)
    return df.select(*out)


def read_csv_feed(spark: SparkSession, path: str, feed: str, strict: bool = True,
                  tokens=CSV_NULL_TOKENS, quoted: bool = True, skip_errors: bool = False) -> DataFrame:
    """Load a CSV feed by column position with the feed's NULL tokens.

    ``quoted=False`` reads plain newline-delimited records with no quote
    handling (a quote character is then ordinary text).
    """
    return typed_feed(landing_text(spark.read, path, feed, quoted), FEEDS[feed], strict, tokens, skip_errors)


def read_json_feed(spark: SparkSession, path: str, feed: str, strict: bool = True,
                   skip_errors: bool = False) -> DataFrame:
    """Load a JSON-array feed by key."""
    return typed_feed(landing_text(spark.read, path, feed), FEEDS[feed], strict, skip_errors=skip_errors)


def read_parquet_feed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Load a Parquet feed by column name."""
    spec = FEEDS[feed]
    df = spark.read.option("recursiveFileLookup", "true").parquet(path)
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in spec.columns])


def load_feed(spark: SparkSession, path: str, feed: str, strict: bool = True,
              skip_errors: bool = False) -> DataFrame:
    """Load the landing files of ``feed`` in its own format."""
    landing = FEEDS[feed].landing
    if landing == "csv":
        return read_csv_feed(spark, path, feed, strict, skip_errors=skip_errors)
    if landing == "json_array":
        return read_json_feed(spark, path, feed, strict, skip_errors)
    if landing == "parquet":
        return read_parquet_feed(spark, path, feed)
    raise ValueError(f"feed {feed!r} lands as {landing}; use the device-event stream")


def external_table(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Typed, lazily listed view over landing files; unconvertible values become NULL.

    Each call lists the folder again, so files that landed since appear.
    """
    return load_feed(spark, path, feed, strict=False)


def list_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Files under ``path`` with size and modification time; contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(F.col("path").alias("file_path"), F.col("length").alias("bytes"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))


def infer_json_schema(bodies: DataFrame, body: str = "body") -> DataFrame:
    """Column names and types found in JSON object documents, inferred in parallel.

    Each object is split into its top-level keys, and the types seen per key
    are merged by an aggregate, so no document or schema passes through the
    driver. ``nullable`` is true when a key is missing from some objects or
    holds JSON null; ``documents`` counts the objects that carry the key.
    """
    parsed = bodies.select(F.try_parse_json(F.col(body)).alias("v"))
    objects = parsed.filter(F.schema_of_variant("v").startswith("OBJECT<"))
    total = objects.agg(F.count(F.lit(1))).scalar()
    fields = objects.select(F.posexplode(F.variant_get("v", "$", "map<string,variant>"))
                            .alias("_pos", "column_name", "value"))
    per_key = fields.groupBy("column_name").agg(
        F.schema_of_variant_agg("value").alias("data_type"),
        F.count(F.lit(1)).alias("documents"),
        F.max(F.is_variant_null("value")).alias("_has_null"))
    # Positions are numbered over the distinct keys only (one row each after the
    # aggregation above), so the single-partition window never sees documents.
    return per_key.select(
        F.row_number().over(Window.orderBy("column_name")).cast("int").alias("position"),
        "column_name", "data_type",
        (F.col("_has_null") | (F.col("documents") < total)).alias("nullable"),
        "documents")


INFER_OPTIONS = {
    "csv": {"header": "true", "inferSchema": "true", "quote": '"', "escape": '"', "multiLine": "true"},
    "json": {"multiLine": "true"},
    "parquet": {"mergeSchema": "true"},
}


def infer_file_schema(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Column positions, names, types and nullability Spark infers for files under ``path``.

    Inference is Spark's own distributed pass over the files (sampling CSV and
    JSON, merging Parquet footers); only the resulting schema, a handful of
    rows, is turned into a table.
    """
    reader = spark.read.options(**INFER_OPTIONS[file_format]).option("recursiveFileLookup", "true")
    schema = reader.format(file_format).load(path).schema
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")


def copy_into(spark: SparkSession, landing_dir: str, feed: str, table_dir: str,
              checkpoint: str) -> StreamingQuery:
    """Bulk-load JSON-array landing files into a table, each file exactly once.

    The file stream's checkpoint remembers every file already loaded, so a
    run with nothing new adds nothing; new files are appended on the next run.
    A damaged file or a value that does not convert fails the run; its files
    load on the next run after they are mended.
    """
    typed = typed_feed(landing_text(spark.readStream, landing_dir, feed), FEEDS[feed])
    return (typed.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True)
            .start(table_dir))
