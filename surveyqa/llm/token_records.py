"""Token ids in length-delimited binary record files, with a separate offset index.

A record is framed as in the TFRecord format: the payload's length (8 bytes),
the length's masked CRC-32C, the payload, and the payload's masked CRC-32C, all
little-endian.  The payload is a document's ids, in two bytes each if the
vocabulary allows, else in four.  The index, a Parquet table, holds file, offset,
length and token count of every record, so readers can fetch records in any order.
"""

from __future__ import annotations

import os
import re
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyqa.llm.checksums import masked_crc32c
from surveyqa.llm.workers import Memory, read_documents, ship_package, slices
from surveyqa.session import new_run_dir

END_ID = 2
HEAD, TAIL = 12, 4  # bytes around a payload
RUN = 50  # new words encoded in one text
INDEX = "doc_id long, part int, file string, offset long, length long, n_tokens long, start_in_part long"
# A single space between two other characters always begins a token of a
# byte-level vocabulary, so the texts on both sides can be encoded apart.
_BREAK = re.compile(r"(?<=\S) (?=\S)")
_WIDE_SPACE = re.compile(r"\s\s")


class WordTokenizer:
    """A byte-level tokenizer that encodes each distinct word once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to Spark's tasks
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        pieces = self.library.decoder.decode
        size = self.library.get_vocab_size()
        self.opens = np.array([pieces([self.library.id_to_token(i) or ""])[:1] == " " for i in range(size)])
        self.width = 2 if size <= 1 << 16 else 4  # bytes of an id
        self.memory = Memory()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts, ``width`` bytes each; None counts as empty."""
        split = []
        for text in texts:
            text = text or ""
            plain = not _WIDE_SPACE.search(text) and text[:1] != " " and text[-1:] != " "
            words = text.split(" ") if plain else _BREAK.split(text)
            # No space precedes the first word, unlike the same word elsewhere.
            # No other word begins with a space, so one in front marks it.
            words[0] = " " + words[0]
            split.append(words)
        return self.memory.encode(split, self._encode_new)

    def _encode_new(self, words: list[str]) -> list[bytes]:
        """Encode plain words in one text, cut where a token opens with a space; the others one by one."""
        plain = [word for word in words if " " not in word]
        runs = [" " + " ".join(plain[i : i + RUN]) for i in range(0, len(plain), RUN)]
        ids = [i for one in self.library.encode_batch_fast(runs, add_special_tokens=False) for i in one.ids]
        ids = np.array(ids, f"<u{self.width}")
        starts = np.flatnonzero(self.opens[ids]).tolist()
        found: dict[str, bytes] = {}
        if len(starts) == len(plain):
            joined, w = ids.tobytes(), self.width
            found = {word: joined[w * a : w * b] for word, a, b in zip(plain, starts, [*starts[1:], len(ids)])}
        rest = [word for word in words if word not in found]
        single = self.library.encode_batch_fast(
            [word[1:] if word[:1] == " " else " " + word for word in rest], add_special_tokens=False)
        found.update((word, self.pack(one.ids)) for word, one in zip(rest, single))
        return [found[word] for word in words]

    def pack(self, ids: list[int]) -> bytes:
        return np.array(ids, f"<u{self.width}").tobytes()


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def frame(payloads: list[bytes]) -> list[bytes]:
    """The payloads as framed records."""
    lengths = [len(payload).to_bytes(8, "little") for payload in payloads]
    sums = [[int(s).to_bytes(4, "little") for s in masked_crc32c(part)] for part in (lengths, payloads)]
    return [b"".join(parts) for parts in zip(lengths, sums[0], payloads, sums[1])]


def unframe(records: list[bytes]) -> list[bytes]:
    """The payloads of framed records; raises ValueError where a length or checksum is wrong."""
    payloads = [record[HEAD:-TAIL] for record in records]
    for record, expected in zip(records, frame(payloads)):
        if record != expected:
            raise ValueError("a record does not match its length and checksums")
    return payloads


def write_token_records(docs: DataFrame, out_dir: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode every text and write the ids in ascending order of ``doc_id``.

    Files lie in ``out_dir/records``, the index in ``out_dir/index``.  Documents
    are range-partitioned by id; each partition writes one file.  A repeated
    task writes under a new name, and the index names the files that count.
    Null ids come first, repeated ids are ordered by text, a null text counts
    as empty and leaves just the end id.  ``out_dir`` must be reachable from all
    executors through a local path or a file system known to PyArrow.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    def run(batches):
        tokenizer = load_tokenizer(definition.value)
        end = tokenizer.pack([end_id])
        store, folder = fs.FileSystem.from_uri(out_dir)
        part = TaskContext.get().partitionId()
        name = f"records/part-{part:06d}-{uuid.uuid4().hex}.tfrecord"
        store.create_dir(f"{folder}/records", recursive=True)
        out, offset, start = None, 0, 0
        try:
            for batch in slices(batches, 1024):
                if not batch.num_rows:
                    continue
                out = out or store.open_output_stream(f"{folder}/{name}")
                records = frame([ids + end for ids in tokenizer.encode(batch.column("text").to_pylist())])
                out.write(b"".join(records))
                sizes = np.array([len(record) for record in records])
                tokens = (sizes - HEAD - TAIL) // tokenizer.width
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id"), "part": pa.array([part] * len(records), pa.int32()),
                    "file": [name] * len(records), "offset": offset + np.cumsum(sizes) - sizes,
                    "length": sizes, "n_tokens": tokens, "start_in_part": start + np.cumsum(tokens) - tokens})
                offset, start = offset + int(sizes.sum()), start + int(tokens.sum())
        finally:
            if out:
                out.close()

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie", "text")
    ordered.select("doc_id", "text").mapInArrow(run, INDEX).write.parquet(f"{out_dir}/index")


def read_token_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every record with its ids, read through the index and checked.

    Returns the index columns, ``start`` (tokens in all records before it) and
    ``ids`` (binary, 32-bit little-endian).
    """
    ship_package(spark)
    index = spark.read.schema(INDEX).parquet(f"{out_dir}/index")

    def run(batches):
        store, folder = fs.FileSystem.from_uri(out_dir)
        opened, file = None, None
        for batch in slices(batches):
            records = []
            tokens = batch.column("n_tokens").to_pylist()
            for name, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if name != opened:
                    if file:
                        file.close()
                    opened, file = name, store.open_input_file(f"{folder}/{name}")
                records.append(file.read_at(length, offset))
            ids = [np.frombuffer(payload, f"<u{len(payload) // n}").astype("<u4").tobytes()
                   for payload, n in zip(unframe(records), tokens)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ids, pa.binary())], names=[*batch.schema.names, "ids"])
        if file:
            file.close()

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        F.col("part").alias("of_part"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    # One row per file: small beside the records themselves.
    return index.mapInArrow(run, INDEX + ", ids binary").join(F.broadcast(parts), F.col("part") == F.col("of_part")).select(
        *index.columns, (F.col("part_start") + F.col("start_in_part")).alias("start"), "ids")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_record_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids as records, read them back and describe them."""
    out_dir = new_run_dir(spark, "token-records")
    write_token_records(read_documents(spark, tables_dir), out_dir, default_tokenizer())
    return read_token_records(spark, out_dir).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
