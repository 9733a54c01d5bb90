"""Folder operations on any file system accessible to the cluster."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# DataFrames with this integer column are partitioned by it on write. Readers can request specific
# partitions, and the column is always dropped on read.
PARTITION_COLUMN = "_part"

# Parquet options for large tables. Lookup tables don't use them, since file size determines whether
# they are broadcast. The page size exceeds the row group size so that page boundaries align across
# columns: Spark can't skip part of a page of delta-encoded wide decimals.
COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": 32 * 2**20,
    "parquet.page.size": 128 * 2**20,
}


def get_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a static-overwrite writer that writes `_SUCCESS`, regardless of cluster defaults."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.option(SUCCESS_MARKER_OPTION, True)


@dataclass(frozen=True)
class Folder:
    """A storage location accessed using the session's Hadoop configuration."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def write(self, df: DataFrame, compact: bool = False) -> DataFrame:
        """Overwrite this folder with `df` as Parquet and read it back."""
        writer = get_overwrite_writer(df).options(
            **(COMPACT_WRITE_OPTIONS if compact else {})
        )
        if PARTITION_COLUMN not in df.columns:
            writer.parquet(self.uri)
            return self.read(df.schema)
        writer.option(SUCCESS_MARKER_OPTION, False).partitionBy(
            PARTITION_COLUMN
        ).parquet(self.uri)
        if not self.parts():
            # An empty partitioned write produces no files; write unpartitioned to keep the schema.
            return self.write(df.drop(PARTITION_COLUMN).limit(0))
        self.mark("_SUCCESS")
        return self.read(df.schema)

    def read(
        self,
        schema: StructType | None = None,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read this folder as Parquet. Passing `schema` avoids a schema inference job.

        `partitions` limits which partitions are read. An unpartitioned table is read in full.
        """
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        df = reader.parquet(self.uri)
        if PARTITION_COLUMN not in df.columns:
            return df
        return (
            df
            if partitions is None
            else df.filter(df[PARTITION_COLUMN].isin(*partitions))
        ).drop(PARTITION_COLUMN)

    def parts(self) -> list[int]:
        """Return the partition values in ascending order, using only the directory listing."""
        names = [name.partition("=") for name in self.subfolders()]
        return sorted(
            int(value) for column, _, value in names if column == PARTITION_COLUMN
        )

    def is_complete(self) -> bool:
        """Return whether a write to this folder completed successfully."""
        return self.has("_SUCCESS")

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def has(self, name: str) -> bool:
        return self._files.exists((self / name)._path)

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.create((self / name)._path).close()

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def create_temporary(self, name: str) -> "Folder":
        """Create a new subfolder that is deleted when the application exits."""
        if self.has(name):
            raise FileExistsError((self / name).uri)
        child = self / name
        child.create()
        self._files.deleteOnExit(child._path)
        return child

    def remove(self) -> None:
        """Delete the folder recursively. Only use this on a folder the caller has just written."""
        self._files.delete(self._path, True)

    def subfolders(self) -> list[str]:
        return sorted(
            entry.getPath().getName()
            for entry in self._entries()
            if entry.isDirectory()
        )

    def file_names(self) -> list[str]:
        return sorted(
            entry.getPath().getName() for entry in self._entries() if entry.isFile()
        )

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in this folder. The target must not already exist."""
        source, target = self / name, self / new_name
        if self.has(new_name) or not self._files.rename(source._path, target._path):
            raise OSError(f"cannot rename {source.uri} to {target.uri}")

    def qualified(self) -> str:
        """Return the fully qualified URI of an existing folder, resolving any mount points."""
        fs = self._files
        return fs.resolvePath(fs.makeQualified(self._path)).toUri().toASCIIString()

    def settings(self, pattern: str) -> dict[str, str]:
        """Return the session's Hadoop settings with keys matching `pattern`, for external tools."""
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return dict(hadoop_conf.getValByRegex(pattern))

    def _entries(self):
        fs, path = self._files, self._path
        return fs.listStatus(path) if fs.exists(path) else []

    @property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
