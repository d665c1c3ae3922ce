"""File system utilities for any storage Spark can read: local disks, HDFS and object stores."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def uri_to_path(uri: str) -> str:
    """Convert a percent-encoded file URI from Spark to the format used by ``Folder.path``."""
    return unquote(uri.replace(":///", ":/", 1))


def empty_dataframe(spark: SparkSession, ddl: str) -> DataFrame:
    """Return a DataFrame that Catalyst knows is empty, so joins with it are optimised away."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT cast(NULL AS struct<{ddl}>) AS row) WHERE false"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context, preserving lineage so lost blocks can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class Folder:
    """A directory on any Hadoop file system. Its methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root_path = self._hadoop_path(path)
        self._fs = root_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._fs.makeQualified(root_path)
        self.path: str = self._root.toString().rstrip("/")

    def _at(self, relative_path: str):
        return self._hadoop_path(f"{self.path}/{relative_path}")

    @property
    def depth(self) -> int:
        """The number of path components from the file system root to this directory."""
        return self._root.depth()

    def exists(self, relative_path: str = "") -> bool:
        return self._fs.exists(self._at(relative_path))

    def make(self) -> None:
        self._fs.mkdirs(self._root)

    def is_empty(self, relative_path: str) -> bool:
        return not self._fs.listStatusIterator(self._at(relative_path)).hasNext()

    def sibling(self, suffix: str) -> Folder:
        """Return the sibling directory named by appending ``suffix`` to this one's name."""
        return Folder(self._spark, self.path + suffix)

    def glob(self, pattern: str) -> list[str]:
        statuses = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return [
            status.getPath().toString()[len(self.path) + 1 :]
            for status in statuses or ()
        ]

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of all paths of the form ``<prefix><number>``."""
        return [int(path.removeprefix(prefix)) for path in self.glob(f"{prefix}[0-9]*")]

    def create(self, relative_path: str, text: str = "") -> None:
        """Write a small text file, which must not already exist."""
        with closing(self._fs.create(self._at(relative_path), False)) as stream:
            stream.write(text.encode())

    def read(self, relative_path: str) -> str:
        """Read a small text file."""
        with closing(self._fs.open(self._at(relative_path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def take_in(self, source: str, relative_path: str) -> None:
        """Move a completed file into this directory, failing if the target already exists."""
        if ".." in relative_path.split("/"):
            raise ValueError(f"{relative_path!r} lies outside {self.path}")
        target = self._at(relative_path)
        if self._fs.exists(target):
            raise FileExistsError(target.toString())
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._hadoop_path(source), target):
            raise OSError(f"could not move {source} to {target.toString()}")


class Workspace(Folder):
    """A new scratch directory shared by all executors and deleted when the application exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, f"{shared_root(spark)}/meterline-{uuid.uuid4().hex}")
        self.make()
        self._fs.deleteOnExit(self._root)
        self._kept: dict[DataFrame, str] = {}

    def new_path(self, prefix: str) -> str:
        return f"{self.path}/{prefix}-{uuid.uuid4().hex[:12]}"

    def keep(
        self,
        rows: DataFrame,
        replacing: DataFrame | None = None,
        compression: str | None = None,
    ) -> DataFrame:
        """Checkpoint a DataFrame to Parquet to truncate its lineage and survive executor loss.

        If ``replacing`` is an earlier result of this method, its files are deleted after the write.
        """
        path = self.new_path("rows")
        rows.write.parquet(path, compression=compression)
        if replacing in self._kept:
            self.discard([self._kept.pop(replacing)])
        checkpointed_df = rows.sparkSession.read.schema(rows.schema).parquet(
            escape_glob(path)
        )
        self._kept[checkpointed_df] = path
        return checkpointed_df

    def discard(self, paths: Iterable[str]) -> None:
        """Recursively delete the paths, raising ``ValueError`` for any outside this workspace."""
        for path in paths:
            target = self._fs.makeQualified(self._hadoop_path(path))
            if not target.toString().startswith(f"{self.path}/"):
                raise ValueError(f"{path} was not made in the workspace {self.path}")
            self._fs.delete(target, True)


def shared_root(spark: SparkSession) -> str:
    """Return the scratch data root. Only local sessions may fall back to a temporary directory."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="meterline-"))
    return spark.sparkContext.getCheckpointDir()
