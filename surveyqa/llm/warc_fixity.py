"""Fixity audit of replicated WARC archives with Merkle trees.

Every record of an archive is hashed.  A tree node holds the hash of up to 256
ordered children and the offset range that they cover, up to one root for the
whole archive.  What follows the last record of a file is hashed like one more
record, so equal roots mean that every file of the archive is equal in both
replicas; otherwise the audit descends only into branches whose hashes differ
and ends at the damaged records.  Files that only the replica has show in the
folder lists.
"""

from __future__ import annotations

import gzip
import hashlib
import posixpath
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyqa.llm.workers import save, ship_package, slices

FANOUT_BITS = 8
RECORD_BITS = 24  # records of one file, with the range after them
LEVELS = 6  # three inside a file, three over up to 2**24 files
INDEX = "page_id long, part int, file string, number long, offset long, length long"
CHUNK = 1 << 24  # bytes read at a time


def warc_record(url: str | None, html: str | None, page_id: int | None, date: str) -> bytes:
    """One page as a WARC 1.0 resource record in a gzip member of its own; missing parts count as empty."""
    body = (html or "").encode()
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {url}")
    target = "".join((url or "").split())
    head = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:{name}>\r\nWARC-Date: {date}\r\n"
        f"WARC-Target-URI: {target}\r\nContent-Type: text/html\r\nContent-Length: {len(body)}\r\n\r\n")
    return gzip.compress(head.encode() + body + b"\r\n\r\n", mtime=0)


def write_archive(pages: DataFrame, out_dir: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write pages (``page_id, url, html``) as WARC files and return the record index.

    Each partition writes one file below ``out_dir/archive``; the index, a table
    in ``out_dir/index``, names file, number, offset and length of each record.
    A repeated task writes under a new name, and the index names the files that
    count.
    """
    spark = pages.sparkSession
    ship_package(spark)

    def run(batches):
        store, folder = fs.FileSystem.from_uri(out_dir)
        part = TaskContext.get().partitionId()
        name = f"archive/part-{part:06d}-{uuid.uuid4().hex}.warc.gz"
        store.create_dir(f"{folder}/archive", recursive=True)
        out, offset, number = None, 0, 0
        try:
            for batch in slices(batches):
                out = out or store.open_output_stream(f"{folder}/{name}", compression=None)
                rows = {c: batch.column(c).to_pylist() for c in ("page_id", "url", "html")}
                records = [warc_record(u, h, p, date) for p, u, h in zip(*rows.values())]
                out.write(b"".join(records))
                lengths = [len(r) for r in records]
                offsets = [offset + sum(lengths[:i]) for i in range(len(lengths))]
                yield pa.RecordBatch.from_pydict({
                    "page_id": rows["page_id"], "part": pa.array([part] * len(records), pa.int32()),
                    "file": [name] * len(records), "number": range(number, number + len(records)),
                    "offset": offsets, "length": lengths}, schema=_ARROW_INDEX)
                offset, number = offset + sum(lengths), number + len(records)
        finally:
            if out:
                out.close()

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    rows.mapInArrow(run, INDEX).write.parquet(f"{out_dir}/index")
    return spark.read.schema(INDEX).parquet(f"{out_dir}/index")


_ARROW_INDEX = pa.schema([
    ("page_id", pa.int64()), ("part", pa.int32()), ("file", pa.string()), ("number", pa.int64()),
    ("offset", pa.int64()), ("length", pa.int64())])


def with_ends(index: DataFrame) -> DataFrame:
    """The index and, for each file, one range more: all that follows the last record.

    It has no page and no length, and is empty in a sound file.
    """
    ends = index.groupBy("part", "file").agg(
        (F.max("number") + 1).alias("number"), F.max(F.col("offset") + F.col("length")).alias("offset"))
    return index.unionByName(ends, allowMissingColumns=True)


def record_hashes(index: DataFrame, archive_dir: str) -> DataFrame:
    """The tree's leaves: a SHA-256 for each indexed offset range of one replica.

    A range without a length reaches to the end of the file.  A range that a
    truncated file lacks hashes as what is left of it, and a missing file as if
    it were empty: both then differ from a sound replica.
    """
    ship_package(index.sparkSession)

    def run(batches):
        store, folder = fs.FileSystem.from_uri(archive_dir)
        opened, file, size = None, None, 0
        for batch in slices(batches):
            hashes = []
            for name, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if name != opened:
                    if file:
                        file.close()
                    there = store.get_file_info(f"{folder}/{name}").type == fs.FileType.File
                    opened, file = name, store.open_input_file(f"{folder}/{name}") if there else None
                    size = file.size() if file else 0
                end = size if length is None else min(offset + length, size)
                digest = hashlib.sha256()
                for start in range(offset, end, CHUNK):
                    digest.update(file.read_at(min(CHUNK, end - start), start))
                hashes.append(digest.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(hashes, pa.string())], names=[*batch.schema.names, "hash"])
        if file:
            file.close()

    return index.mapInArrow(run, INDEX + ", hash string")


def _leaf() -> Column:
    """A record's node number: its file's number, then its own."""
    fits = F.col("number") < 1 << RECORD_BITS
    number = F.when(fits, F.col("number")).otherwise(F.raise_error(F.lit(
        f"a WARC file has {1 << RECORD_BITS} records or more: write smaller partitions")).cast("long"))
    return F.shiftleft(F.col("part").cast("long"), RECORD_BITS).bitwiseOR(number)


def hash_tree(index: DataFrame, archive_dir: str) -> DataFrame:
    """All tree nodes of one replica: ``level, node, first_offset, end_offset, hash``.

    Level 0 are the records and the ends of files; a node's parent is the node number without its
    last eight bits.  The tree is saved, so an audit need not hash again.
    """
    leaves = save(
        record_hashes(with_ends(index), archive_dir).select(
            F.lit(0).alias("level"), _leaf().alias("node"), F.col("offset").alias("first_offset"),
            (F.col("offset") + F.coalesce("length", F.lit(0))).alias("end_offset"), "hash"), "hash-leaves")
    tree = level = leaves
    for height in range(1, LEVELS + 1):
        children = F.array_sort(F.collect_list(F.struct("node", "hash")))  # at most 256
        level = level.groupBy(F.shiftright("node", FANOUT_BITS).alias("node")).agg(
            F.min("first_offset").alias("first_offset"), F.max("end_offset").alias("end_offset"),
            F.sha2(F.to_json(children), 256).alias("hash")
        ).select(F.lit(height).alias("level"), "node", "first_offset", "end_offset", "hash")
        tree = tree.unionByName(level)
    return save(tree, "hash-tree")


def differing_records(tree: DataFrame, other: DataFrame) -> DataFrame:
    """``node`` of every record on which two replicas disagree, found from the root down.

    The nodes that differ are saved level by level; with equal roots no further
    level is read.  A node that one tree lacks counts as different.
    """
    def compare(level: int, parents: DataFrame | None) -> DataFrame:
        left, right = (t.where(F.col("level") == level).select("node", "hash") for t in (tree, other))
        if parents is not None:
            below = parents.select(F.col("node").alias("parent"))
            left, right = (
                t.join(below, F.shiftright("node", FANOUT_BITS) == F.col("parent"), "left_semi") for t in (left, right))
        both = left.join(right.withColumnRenamed("hash", "other_hash"), "node", "full")
        return save(both.where(~F.col("hash").eqNullSafe(F.col("other_hash"))).select("node"), "hash-differences")

    different = compare(LEVELS, None)
    for level in range(LEVELS - 1, -1, -1):
        if different.isEmpty():
            break
        different = compare(level, different)
    return different


def added_files(archive_dir: str, replica_dir: str) -> list[str]:
    """Files that the replica's folder has and the archive's folder lacks."""
    def names(root: str) -> set[str]:
        store, folder = fs.FileSystem.from_uri(root)
        found = store.get_file_info(fs.FileSelector(folder, allow_not_found=True, recursive=True))
        return {posixpath.relpath(one.path, folder) for one in found if one.type == fs.FileType.File}

    return sorted(names(replica_dir) - names(archive_dir))


def damaged_records(index: DataFrame, archive_dir: str, replica_dir: str) -> DataFrame:
    """Index rows of the records that differ between an archive and its replica.

    A row without a length stands for bytes that belong to no record: from its
    offset to the end of the file, or the whole of a file that only the replica has.
    """
    found = differing_records(hash_tree(index, archive_dir), hash_tree(index, replica_dir))
    damaged = with_ends(index).join(found, _leaf() == F.col("node"), "left_semi")
    added = [(None, None, name, None, 0, None) for name in added_files(archive_dir, replica_dir)]
    return damaged.unionByName(index.sparkSession.createDataFrame(added, INDEX)) if added else damaged
