"""Utilities for listing, renaming and small text file I/O on any file system that Spark supports."""

from pyspark.sql import SparkSession

# Reader options that include every file under a directory. By default, a stream silently skips new files
# whose modification time is more than a week older than the latest file it has seen.
ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


class Folder:
    """A directory on a Hadoop-compatible file system. Methods take names relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        if not self.path:
            raise ValueError("a folder needs a path below the root")
        self._jvm = spark._jvm
        self._new_path = self._java("org.apache.hadoop.fs.Path")
        self._fs = self._locate("").getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)

    def _locate(self, name: str):
        return self._new_path(self / name)

    def _entry(self, name: str):
        if not set(name.split("/")).isdisjoint({"", ".", ".."}):
            raise ValueError(f"{name!r} names nothing inside {self.path}")
        return self._locate(name)

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted, non-hidden names in a subdirectory, or an empty list if it does not exist."""
        statuses = (
            self._fs.listStatus(self._locate(subdir)) if self.exists(subdir) else []
        )
        if not statuses:
            return []
        # Fetch all paths as one "{a,b}" string to avoid several JVM round trips per path.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        parent = paths[0].toString().rpartition("/")[0]
        names = f",{listing[1:-1]}".split(f",{parent}/")[1:]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self, subdir: str = "") -> None:
        self._fs.mkdirs(self._locate(subdir))

    def move(self, name: str, target_path: str) -> None:
        """Rename a file or directory. The target must be on the same file system and must not exist."""
        target = self._new_path(target_path)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._entry(name), target):
            raise OSError(f"could not move {self / name} to {target_path}")

    def read_line(self, name: str) -> str | None:
        """Return the line written by ``write_line``, or None if the file is missing or partially written."""
        if not self.exists(name):
            return None
        stream = self._fs.open(self._locate(name))
        try:
            data = bytes(stream.readAllBytes())
        finally:
            stream.close()
        return data[:-1].decode() if data.endswith(b"\n") else None

    def write_line(self, name: str, line: str) -> None:
        """Create or overwrite a file with a single line."""
        stream = self._fs.create(self._entry(name), True)
        try:
            stream.write(f"{line}\n".encode())
        finally:
            stream.close()

    def discard(self, name: str) -> None:
        """Recursively delete a path. Use only for paths that the caller named and created in this run."""
        self._fs.delete(self._entry(name), True)

    def discard_at_exit(self, name: str) -> None:
        """Like ``discard``, but deferred until the Spark application exits."""
        self._fs.deleteOnExit(self._entry(name))
