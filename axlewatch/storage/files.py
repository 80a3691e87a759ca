"""File and directory operations on any Hadoop-compatible file system, using the session's Hadoop client."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessible to the whole cluster. ``str()`` returns the path for Spark readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self._text}/{name}")

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def matching(self, pattern: str) -> list["Location"]:
        """Return the entries under this directory whose relative paths match the glob ``pattern``."""
        statuses = self._system.globStatus((self / pattern)._path) or []
        return [
            Location(self._spark, status.getPath().toString()) for status in statuses
        ]

    def set_modified(self, modified_at: datetime) -> None:
        """Set this file's modification time."""
        self._system.setTimes(self._path, int(modified_at.timestamp() * 1000), -1)

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def move_to(self, target: "Location", replace: bool = False) -> None:
        """Rename atomically, so readers of ``target`` never see partial content.

        If ``target`` is an existing file, overwrite it when ``replace`` is set and raise ``OSError`` otherwise.
        """
        if replace and target.exists():
            hadoop = self._spark._jvm.org.apache.hadoop.fs
            options = self._spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                self._system.getUri(), self._system.getConf()
            )
            context.rename(self._path, target._path, options)
        elif target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str, replace: bool = False) -> None:
        """Write a small text file atomically."""
        temp_file = Location(self._spark, f"{self._text}.{uuid4().hex}")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self, replace)


class ManagedFolder(Location):
    """A uniquely named directory created by this run. Deletion is restricted to these directories."""

    def __init__(self, parent: Location, label: str):
        self.name = f"{label}-{uuid4().hex[:16]}"
        super().__init__(parent._spark, f"{parent}/{self.name}")
        self.make_folder()

    def remove(self) -> None:
        """Delete this directory recursively."""
        self._system.delete(self._path, True)

    def remove_part(self, path: Location) -> None:
        """Recursively delete ``path``, which must be inside this directory."""
        if not path.uri().startswith(f"{self.uri()}/"):
            raise ValueError(f"{path} is not inside {self}")
        self._system.delete(path._path, True)

    def remove_at_exit(self) -> None:
        """Mark this directory for deletion when the application exits."""
        self._system.deleteOnExit(self._path)
