"""Write rows as individually named files, which Spark's writers don't support."""

from collections.abc import Iterator, Mapping
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import DataFrame, Row

from foliospark.sources.folders import Folder

# S3A endpoint and credential settings, mapped to their PyArrow option names.
S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


def write_files(files: DataFrame, folder: Folder) -> None:
    """Write each row's `content` to its `file_name` from the executors.

    Executors connect using the session's Hadoop settings. Each file is written to a temporary path
    and then renamed, so readers never see a partial file and task retries are idempotent.
    """
    folder.create()
    uri = folder.qualified()
    settings = folder.settings(r"^(fs\.s3a|dfs)\.")

    def write_partition(rows: Iterator[Row]) -> None:
        filesystem, path = open_store(uri, settings)
        for row in rows:
            temp_path = f"{path}/.{uuid4().hex}.tmp"
            with filesystem.open_output_stream(temp_path) as out:
                out.write(row.content)
            filesystem.move(temp_path, f"{path}/{row.file_name}")

    files.foreachPartition(write_partition)


def open_store(uri: str, settings: Mapping[str, str]) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a URI. Per-bucket settings take precedence."""
    url = urlsplit(uri)
    if url.scheme in ("s3", "s3a"):
        options = {
            option: value
            for prefix in ("fs.s3a", f"fs.s3a.bucket.{url.netloc}")
            for name, option in S3_OPTIONS.items()
            if (value := settings.get(f"{prefix}.{name}"))
        }
        return fs.S3FileSystem(**options), url.netloc + unquote(url.path)
    if url.scheme == "hdfs":
        host = url.hostname or "default"
        return fs.HadoopFileSystem(host, url.port or 0, extra_conf=settings), unquote(
            url.path
        )
    return fs.FileSystem.from_uri(uri)
