"""Text files under names of their own, such as one CSV file per channel and day, as a Spark data source.

Spark's own writers choose their file names.  This one takes them from the rows.  A task writes each file under a
temporary name; when all tasks are done, the files take their names, so a job that fails leaves what was there before.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType


@dataclass
class WrittenFiles(WriterCommitMessage):
    """The temporary name of each file that a task wrote, and the name that it is to have."""

    names: list[tuple[str, str]]


class NamedTextWriter(DataSourceArrowWriter):
    """Writes (path, line) rows, which come sorted by path, to the files that they name."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        store, root = fs.FileSystem.from_uri(self.folder)
        names, current, out = [], None, None
        for batch in iterator:
            rows = zip(batch["path"].to_pylist(), batch["line"].to_pylist())
            for path, lines in groupby(rows, key=lambda row: row[0]):
                if path != current:
                    if out:
                        out.close()
                    if ".." in path.split("/"):
                        raise ValueError(f"{path} leads out of the folder")
                    current, target = path, f"{root}/{path}"
                    names.append((f"{target}.{uuid.uuid4().hex}.part", target))
                    store.create_dir(target.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(names[-1][0])
                out.write("".join(f"{line}\n" for _, line in lines).encode())
        if out:
            out.close()
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.folder)
        for message in messages:
            for temporary, target in message.names if message else []:
                store.move(temporary, target)

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.folder)
        for message in messages:
            for temporary, _ in message.names if message else []:
                store.delete_file(temporary)


class NamedTextFiles(DataSource):
    """The data source ``named_text``; ``path`` is the folder that the files' paths start from."""

    @classmethod
    def name(cls) -> str:
        return "named_text"

    def writer(self, schema: StructType, overwrite: bool) -> NamedTextWriter:
        return NamedTextWriter(self.options["path"])


def write_named_files(lines: DataFrame, folder: str) -> None:
    """Write rows of path, line_no and line as the file ``<folder>/<path>`` each, in the order of line_no.

    A file that exists is replaced whole; others in the folder stay.  One task writes a file, so files must be of a size
    that one machine handles, as a channel's day is.
    """
    lines.sparkSession.dataSource.register(NamedTextFiles)
    dealt = lines.repartition("path").sortWithinPartitions("path", "line_no")
    dealt.select("path", "line").write.format("named_text").mode("append").save(folder)
