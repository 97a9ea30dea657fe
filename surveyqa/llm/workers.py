"""Helpers shared by the corpus operators: worker code, saved tables, row batches."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import surveyqa
from surveyqa.session import new_run_dir

# Words are maximal runs of characters other than space, tab and line breaks.
WORD = r"[^\x20\x09-\x0D]+"

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Give the Python workers this package's modules, once per application.

    Workers import the modules instead of unpickling them per task, so what a
    module remembers (loaded vocabularies, encoded words) serves later tasks.
    """
    root = os.path.dirname(os.path.abspath(surveyqa.__file__))
    context = spark.sparkContext
    if context.applicationId in _shipped or not os.path.isdir(root):
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="surveyqa-code-"), "surveyqa-code.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(root):
            for name in sorted(names):
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(root)))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)


def save(df: DataFrame, job: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Later steps start from the written files, so a lost executor never makes
    the steps before them run again.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of every training sample (a fifth are)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into small ones, so a task holds few decoded texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes | None]:
    """A text column as UTF-8 bytes."""
    values = batch.column(column)
    return values.cast(pa.large_binary() if pa.types.is_large_string(values.type) else pa.binary()).to_pylist()


def keep_rows(docs: DataFrame, text: str, verdicts) -> DataFrame:
    """The rows of ``docs`` whose text passes; every column comes back unchanged.

    ``verdicts`` maps a list of UTF-8 texts (or None) to a list of booleans and
    runs in Python workers.
    """
    position = docs.columns.index(text)

    def run(batches):
        for batch in slices(batches):
            texts = batch.column(position).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array(verdicts(texts), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


class Memory:
    """Encoded words of recent texts: at most ``2 * limit`` of up to ``LONGEST`` characters.

    When ``limit`` words are new since the last change, the older half is
    forgotten; words in steady use are carried over.  Longer words, such as
    whole texts without spaces, are not kept, so an entry takes at most a few
    hundred bytes.
    """

    LONGEST = 32

    def __init__(self, limit: int = 600_000):
        self.limit = limit
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[list[str]], compute: Callable[[list[str]], Iterable[bytes]]) -> list[bytes]:
        """The joined ids of each text's words; ``compute`` maps a list of new words to theirs."""
        recent, older, new = self.recent, self.older, []
        for word in [word for word in set(chain.from_iterable(texts)) if word not in recent]:
            ids = older.get(word)
            if ids is None:
                new.append(word)
            else:
                recent[word] = ids
        recent.update(zip(new, compute(new)))
        out = [b"".join(map(recent.__getitem__, words)) for words in texts]
        for word in [word for word in new if len(word) > self.LONGEST]:
            del recent[word]
        if len(recent) > self.limit:
            self.recent, self.older = {}, recent
        return out
