"""Access small metadata files and list folders on any file system that Spark supports."""

import json
import uuid
from functools import cached_property
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI of this path, including the file system scheme."""
        return self._file_system.makeQualified(self._handle).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def names(self) -> list[str]:
        """Return this folder's sorted non-hidden entry names, or ``[]`` if it does not exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._handle)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def data_files(self) -> list[str]:
        """Recursively list the non-hidden files at this path, sorted by path."""
        if not self.exists():
            return []
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        return sorted(map(unquote, files_df.inputFiles()))

    def head(self, size: int) -> bytes:
        """Read the first ``size`` bytes, decompressing if the file extension matches a codec."""
        codec_factory = getattr(
            self.spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self.spark._jsc.hadoopConfiguration()).getCodec(
            self._handle
        )
        stream = self._file_system.open(self._handle)
        try:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(size)
            )
        finally:
            stream.close()

    def read_json(self) -> Any:
        stream = self._file_system.open(self._handle)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Atomically create a JSON file at this path, failing if it already exists."""
        temp_file = (
            Location(self.spark, self.path.rpartition("/")[0]) / f".{uuid.uuid4().hex}"
        )
        stream = self._file_system.create(temp_file._handle, False)
        try:
            stream.write(json.dumps(content, indent=1, default=str).encode())
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(
            temp_file._handle, self._handle
        ):
            raise FileExistsError(self.path)


class ScratchFolder(Location):
    """A uniquely named temporary folder. This library never deletes any other kind of path."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._handle)
        self._file_system.deleteOnExit(self._handle)

    def discard_part(self, path: str) -> None:
        """Delete a file or subfolder that this run wrote inside the folder."""
        target = Location(self.spark, path)
        if not target.uri.startswith(f"{self.uri}/"):
            raise ValueError(f"{path} does not lie in the scratch folder {self.path}")
        self._file_system.delete(target._handle, True)

    def discard(self) -> None:
        """Delete the folder immediately instead of on application exit."""
        self._file_system.cancelDeleteOnExit(self._handle)
        self._file_system.delete(self._handle, True)
