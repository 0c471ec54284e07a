"""Reading the raw sources with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areapulse.sources.schemas import CODE_TABLES, SOURCES


class SourceTables:
    """The raw sources of one study area, stored as ``<source_dir>/<name>.parquet``.

    ``paths`` may point single sources somewhere else (a folder of part files,
    another file name), and so may session settings such as
    ``areapulse.source.block_flows``.  Every read applies the declared schema,
    and a file that lacks one of its columns is an error.
    """

    def __init__(self, spark: SparkSession, source_dir: str, paths: dict[str, str] | None = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        settings = {name: spark.conf.get(f"areapulse.source.{name}", None) for name in SOURCES}
        self.paths = {name: path for name, path in settings.items() if path} | dict(paths or {})

    def path(self, name: str) -> str:
        if name in self.paths:
            return self.paths[name]
        return f"{self.source_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if name not in SOURCES:
            raise KeyError(f"unknown source {name!r}; known: {sorted(SOURCES)}")
        return read_source_file(self.spark, self.path(name), SOURCES[name], multi_line=name not in CODE_TABLES)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCES:
            return self.read(name)
        raise AttributeError(name)

    @property
    def location(self) -> str:
        """Stable text naming where these inputs lie (used to key tables that outlive their contents)."""
        return "|".join([self.source_dir, *(f"{k}={v}" for k, v in sorted(self.paths.items()))])

    @property
    def fingerprint(self) -> str:
        """Text that changes with the files of any source: their names, lengths and modification times."""
        return "|".join([self.location, *(f"{name}:{stamp}" for name in SOURCES for stamp in file_stamps(self.spark, self.path(name)))])

    @property
    def changed(self) -> int:
        """When the newest file of any source was changed, in milliseconds; 0 without files."""
        stamps = [stamp for name in SOURCES for stamp in file_stamps(self.spark, self.path(name))]
        return max((int(stamp.rpartition("/")[2]) for stamp in stamps), default=0)


def file_stamps(spark: SparkSession, path: str) -> list[str]:
    """Name, length and modification time of each file at or below ``path``; empty if there is none."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    if fs.exists(root):
        files = fs.listFiles(root, True)
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath().getName()}/{status.getLen()}/{status.getModificationTime()}")
    return sorted(found)


TEXT_SUFFIXES = {".csv": ",", ".csv.gz": ",", ".tsv": "\t", ".tsv.gz": "\t", ".txt": "\t", ".txt.gz": "\t"}


def read_source_file(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read one source with its declared schema: Parquet, or comma/tab text (optionally gzip) by suffix.

    Tab files are the published labour-series layout, whose cells are padded
    with blanks; their cells are trimmed on read.
    """
    for suffix, sep in TEXT_SUFFIXES.items():
        if path.endswith(suffix):
            return read_delimited(spark, path, schema, sep=sep, trim_cells=sep == "\t", multi_line=multi_line)
    _require_columns(path, spark.read.parquet(path).columns, schema)
    return spark.read.schema(schema).parquet(path)


def _require_columns(path: str, found: list[str], schema: T.StructType) -> None:
    missing = [f.name for f in schema.fields if f.name not in found]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}; it has {found}")


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = ",",
    trim_cells: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read comma- or tab-separated text: the declared columns, found by their names in the header.

    The file may hold its columns in any order, and more than those.  A missing
    column is an error; a cell that does not fit its type becomes NULL, and so
    does an empty one.  Cells in quotes keep separators, doubled quotes and,
    with ``multi_line``, line breaks.  ``trim_cells`` removes the blanks that pad
    published tab files.  A file that is gzipped or may hold line breaks is one
    split, so its rows are spread over the cluster after the read, unless there
    are files enough of like length to do so by themselves.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("escape", '"').option("multiLine", multi_line)
    text = reader.csv(path)
    text = text.toDF(*(c.strip() for c in text.columns))
    _require_columns(path, text.columns, schema)
    cell = (lambda name: F.trim(text[name])) if trim_cells else (lambda name: text[name])
    rows = text.select(*(F.nullif(cell(f.name), F.lit("")).try_cast(f.dataType).alias(f.name) for f in schema.fields))
    tasks = spark.sparkContext.defaultParallelism
    lengths = [int(stamp.split("/")[-2]) for stamp in file_stamps(spark, path)]
    spread = max(lengths, default=1) * tasks <= 2 * sum(lengths)
    return rows if spread or not (multi_line or path.endswith(".gz")) else rows.repartition(tasks)


def write_delimited(df: DataFrame, path: str, sep: str = ",", compression: str = "none", mode: str = "overwrite") -> None:
    """Write ``df`` as text with a header that ``read_delimited`` and spreadsheets read back unchanged."""
    (df.write.mode(mode).option("header", True).option("sep", sep).option("escape", '"').option("compression", compression)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
