"""File readers for the raw layers."""

from collections.abc import Iterable, Iterator

from pyarrow import fs
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.schemas import ITEM_SCHEMA, ORDER_SCHEMA

# CSV dialect of the catalogue exports: header row, double-quote quoting with doubled quotes
# inside quoted fields, UTF-8, empty field = NULL.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "multiLine": "false",
}

# Column added by ``read_in_stored_order``: a key that orders rows as they were written, without a
# shuffle or a single-task numbering pass.
STORED_ORDER = "stored_order"

# Names of Spark's part files: the part's number and the id of the job that wrote it.
_PART_FILE = r"part-([0-9]+)-([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"

# Files up to which their places (a few hundred bytes each) are sent to every task.
SENT_FILES = 200_000

# Most tasks among which the entries of a folder with many files are dealt out.
FOLDER_TASKS = 1_000

# Bits of the stored order that hold the index of a row in its file.
ROW_BITS = 40


def scan_csv_text(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """CSV with a header, every column as text; a blank header cell is named ``_c0``.

    Values are neither trimmed nor typed. ``multi_line`` allows line breaks inside quoted fields
    (it stops Spark from splitting a file across tasks, so leave it off for large exports).
    """
    return spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower()).csv(path)


def scan_csv_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """CSV with a header and column types inferred from the values (an extra pass over the file)."""
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("inferSchema", "true")
        .option("samplingRatio", str(sampling_ratio))
        .csv(path)
    )


def _open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system behind a path or URI, and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _entries(store: fs.FileSystem, folder: str) -> list[fs.FileInfo]:
    """The files and folders in a folder, without those that Spark's readers skip."""
    return [entry for entry in store.get_file_info(fs.FileSelector(folder)) if not entry.base_name.startswith(("_", "."))]


def _file_texts(spark: SparkSession, folder: str) -> RDD[str]:
    """The text of every file below ``folder``. The driver lists only the folder's own entries."""
    store, top = _open_store(folder)
    paths = [entry.path for entry in _entries(store, top)]

    def read(paths: Iterator[str]) -> Iterator[str]:
        store, _ = _open_store(folder)

        def below(entries: Iterable[fs.FileInfo]) -> Iterator[str]:
            for entry in entries:
                if entry.type == fs.FileType.Directory:
                    yield from below(_entries(store, entry.path))
                else:
                    with store.open_input_stream(entry.path) as file:
                        yield file.read().decode("utf-8-sig", "replace")

        return below(store.get_file_info([*paths]))

    return spark.sparkContext.parallelize(paths, max(1, min(len(paths), FOLDER_TASKS))).mapPartitions(read)


def _scan_json(spark: SparkSession, path: str, schema: StructType, many_files: bool) -> DataFrame:
    reader = spark.read.schema(schema)
    return reader.json(_file_texts(spark, path)) if many_files else reader.option("multiLine", "true").json(path)


def scan_json_object(spark: SparkSession, path: str, schema: StructType = ORDER_SCHEMA, many_files: bool = False) -> DataFrame:
    """Files holding one (possibly pretty-printed) JSON object each: one row per file.

    Spark lists every file on the driver and plans a task for each few, which takes longer than reading
    them when there are hundreds of thousands. With ``many_files``, ``path`` is one folder, best with
    folders in it, which tasks list and read. Its store must be one that pyarrow opens, too."""
    return _scan_json(spark, path, schema, many_files)


def scan_json_array(spark: SparkSession, path: str, schema: StructType = ITEM_SCHEMA, many_files: bool = False) -> DataFrame:
    """Files holding one top-level JSON array each: one row per element, none for ``[]``.

    ``many_files`` is as for ``scan_json_object``."""
    return _scan_json(spark, path, schema, many_files)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table as stored: names, order and types kept."""
    return spark.read.parquet(path)


def read_in_stored_order(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table plus ``stored_order``, a sortable number giving the order of writing.

    Files are ordered by the time at which their write job finished, the job and the part number, so
    the order doesn't depend on which task of a job finished first, nor on how the scan is split. Jobs
    and part numbers come from the names of Spark's part files. Any other file counts as a job of its
    own, finished when the file was last changed. The number joins the file's place with the index of
    the row in it, for up to 8 million files.
    """
    df = spark.read.parquet(path)
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    file = F.col("_metadata.file_path").alias("_file")
    name, changed = F.element_at(F.split("_file", "/"), -1), F.col("_metadata.file_modification_time").alias("_changed")
    job = F.coalesce(F.nullif(F.regexp_extract(name, _PART_FILE, 2), F.lit("")), name)
    files = listed.select(file, changed).withColumns({"_job": job, "_part": F.regexp_extract(name, _PART_FILE, 1).try_cast("int")})
    finished = F.max("_changed").over(Window.partitionBy("_job"))
    # One task numbers the files; the listing it gets holds a few hundred bytes per file.
    place = F.row_number().over(Window.orderBy("_finished", "_job", "_part", "_file")).cast("long")
    files = files.withColumn("_finished", finished).select("_file", F.shiftleft(place, ROW_BITS).alias("_place"))
    if len(df.inputFiles()) <= SENT_FILES:
        files = F.broadcast(files)
    placed = df.select("*", file, F.col("_metadata.row_index").alias("_row")).join(files, "_file")
    return placed.select(*df.columns, F.col("_place").bitwiseOR(F.col("_row")).alias(STORED_ORDER))
