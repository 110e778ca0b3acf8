"""Small-file I/O and directory operations on any Hadoop-compatible file system."""

import json
import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

from tidemark.errors import ConflictError

_NAME_PATTERN = re.compile(r"[a-z][a-z0-9]*(_[a-z0-9]+)*")

# Prevents races between threads that check a path and then modify it.
_CHANGE_LOCK = threading.RLock()


def unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random suffix to avoid collisions between runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def is_plain_name(name: str) -> bool:
    """Return whether ``name`` is safe as both a directory name and a SQL identifier."""
    return _NAME_PATTERN.fullmatch(name) is not None


def normalize_name(name: str) -> str:
    """Validate and lowercase a schema, table, link or sync name."""
    if not is_plain_name(name.lower()):
        raise ValueError(
            f"{name!r} must be words of letters and digits joined by single underscores"
        )
    return name.lower()


class Storage:
    """A wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsc.hadoopConfiguration()
        self._gateway, self._path = spark.sparkContext._gateway, self._hadoop.Path
        self._files = self._unchecked_files = self._path(location).getFileSystem(
            self._settings
        )
        # Bypass checksums, because a local file and its checksum sidecar cannot be replaced together atomically.
        if is_instance_of(
            self._gateway, self._files, "org.apache.hadoop.fs.ChecksumFileSystem"
        ):
            self._unchecked_files = self._files.getRawFileSystem()

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def folders(self, path: str) -> list[str]:
        """Return the names of the immediate subdirectories of ``path``, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        entries = self._files.listStatus(self._path(path))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def file_sizes(self, path: str) -> Iterator[int]:
        """Yield the size in bytes of each data file under ``path``, listing subdirectories lazily."""
        for entry in self._files.listStatus(self._path(path)):
            child = entry.getPath()
            if child.getName().startswith(("_", ".")):
                continue
            if entry.isDirectory():
                yield from self.file_sizes(child.toString())
            else:
                yield entry.getLen()

    def make_folder(self, path: str) -> bool:
        """Create a directory if it does not exist, and return whether it was created."""
        with _CHANGE_LOCK:
            return not self.exists(path) and self._files.mkdirs(self._path(path))

    def make_temporary_folder(self, parent: str) -> str:
        """Create a uniquely named subdirectory of ``parent``. Only the subdirectory is deleted on application exit."""
        temp_dir = self.qualified(f"{parent}/{unique_name('tidemark')}")
        self.make_folder(temp_dir)
        self._files.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def kept_if_interrupted(self, temp_dir: str) -> Iterator[None]:
        """Suspend delete-on-exit for a directory from :meth:`make_temporary_folder` until the block succeeds."""
        was_temporary = self._files.cancelDeleteOnExit(self._path(temp_dir))
        yield
        if was_temporary:
            self._files.deleteOnExit(self._path(temp_dir))

    def move(self, path: str, new_path: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        with _CHANGE_LOCK:
            if self.exists(new_path) or not self._files.rename(
                self._path(path), self._path(new_path)
            ):
                raise ConflictError(
                    f"could not create {new_path}; another writer may have made it first"
                )

    def move_contents(self, source_dir: str, target_dir: str) -> None:
        """Move the data files under ``source_dir``, if it exists, to ``target_dir``, preserving relative paths."""
        self.make_folder(target_dir)
        for entry in (
            self._files.listStatus(self._path(source_dir))
            if self.exists(source_dir)
            else ()
        ):
            name = entry.getPath().getName()
            if entry.isDirectory() and self.exists(f"{target_dir}/{name}"):
                self.move_contents(f"{source_dir}/{name}", f"{target_dir}/{name}")
            elif entry.isDirectory() or not name.startswith(("_", ".")):
                self.move(f"{source_dir}/{name}", f"{target_dir}/{name}")

    def read_text(self, path: str) -> str:
        with closing(self._unchecked_files.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_file(self, path: str, content: bytes) -> None:
        """Atomically create or replace a file, so readers never see a partial write."""
        temp_path = self._path(f"{path.rpartition('/')[0]}/{unique_name('_draft')}")
        final_path = self._path(path)
        with closing(self._unchecked_files.create(temp_path, False)) as stream:
            stream.write(content)
        if not self._unchecked_files.rename(temp_path, final_path):
            # HDFS only supports renaming over an existing file through the FileContext API.
            options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            self._hadoop.FileContext.getFileContext(
                self._files.getUri(), self._settings
            ).rename(temp_path, final_path, options)


class JsonRecord:
    """A small, atomically replaced JSON file. Reads as empty until first written; assumes a single writer process."""

    def __init__(self, storage: Storage, path: str):
        self._storage = storage
        self.path = path

    def read(self) -> dict:
        return (
            json.loads(self._storage.read_text(self.path))
            if self._storage.exists(self.path)
            else {}
        )

    def write(self, content: dict) -> None:
        self._storage.create_file(self.path, json.dumps(content).encode())

    @contextmanager
    def changing(self) -> Iterator[dict]:
        """Yield the content for in-place updates, and write it back if the block exits without an error."""
        with _CHANGE_LOCK:
            yield (content := self.read())
            self.write(content)
