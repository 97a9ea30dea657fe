"""SentencePiece encoding for merge-type (BPE) vocabularies.

A word starts as single characters.  An agenda holds every adjacent pair whose
joined text is a vocabulary piece, best score first and leftmost among equals;
the pair on top is merged and its new neighbours enter the agenda, until none
is left.  Characters outside the vocabulary become byte pieces.

Pieces never continue across the start of a word, so each distinct word is
encoded once and remembered.  Every newly encoded word is compared with the
sentencepiece library, which also decodes the finished ids.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyqa.llm.workers import Memory, free_name, read_documents, ship_package, slices

SPACE = "▁"  # stands for a space inside pieces
_WORDS = re.compile(" +[^ ]*|[^ ]+")


class MergeEncoder:
    """Encoder for one model file, given as bytes."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = range(self.library.vocab_size())
        text = self.library.id_to_piece(list(pieces))
        self.ids = {text[i]: i for i in pieces
                    if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("the vocabulary has pieces that reach into the next word")
        self.memory = Memory()

    def merge(self, word: str) -> list[int]:
        """Ids of one word, in which spaces are already ``SPACE``."""
        symbols: list[str | None] = list(word)
        before = list(range(-1, len(symbols) - 1))
        after = list(range(1, len(symbols) + 1))
        scores, agenda = self.scores, []

        def offer(left: int, right: int) -> None:
            joined = symbols[left] + symbols[right]
            score = scores.get(joined)
            if score is not None:
                heapq.heappush(agenda, (-score, left, right, joined))

        for left in range(len(symbols) - 1):
            offer(left, left + 1)
        while agenda:
            _, left, right, joined = heapq.heappop(agenda)
            if symbols[left] is None or symbols[right] is None or symbols[left] + symbols[right] != joined:
                continue  # one side was merged meanwhile
            symbols[left], symbols[right] = joined, None
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
                offer(left, after[left])
            if before[left] >= 0:
                offer(before[left], left)
        out: list[int] = []
        for symbol in symbols:
            if symbol is not None:
                found = self.ids.get(symbol)
                out.extend([found] if found is not None else (self.bytes[b] for b in symbol.encode()))
        return out

    def encode(self, texts: list[str | None]) -> list[array]:
        """Ids of whole texts; None counts as empty."""
        return [array("i", ids) for ids in self.memory.encode([self._words(text or "") for text in texts], self._merge_new)]

    def _merge_new(self, words: list[str]) -> list[bytes]:
        found = [self.merge(word.replace(" ", SPACE)) for word in words]
        # The library puts one space before a text unless it is empty: it gets each word without its first space.
        expected = self.library.encode([word[1:] for word in words], num_threads=1)
        wrong = [word for word, ids, other in zip(words, found, expected) if ids != other and word != " "]
        if wrong:
            raise ValueError(f"merging disagrees with the sentencepiece library on {wrong[0]!r}")
        return [array("i", ids).tobytes() for ids in found]

    @staticmethod
    def _words(text: str) -> list[str]:
        """The words of a text with the spaces before each; one space precedes the text.

        A ``SPACE`` in the text is the same symbol as a space, and pieces can join the two.
        """
        return _WORDS.findall(" " + text.replace(SPACE, " ")) if text else []


@lru_cache(maxsize=2)
def load_encoder(model: bytes) -> MergeEncoder:
    return MergeEncoder(model)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model_path: str | None = None, text: str = "text",
                     ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add the token ids of every text and, if named, the text decoded from them.

    The model file is read once, by the Spark driver, and travels to the
    workers.  No begin or end ids are added.  A null text counts as empty and
    gives no ids.  A new column whose name is taken is lengthened by "_".
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_path or default_model(), "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    position = docs.columns.index(text)
    ids = free_name(docs, ids)
    out = docs.withColumn(ids, F.array().cast("array<int>"))
    if decoded:
        decoded = free_name(out, decoded)
        out = out.withColumn(decoded, F.lit("").cast("string"))
    schema = out.schema

    def run(batches):
        encoder = load_encoder(model.value)
        for batch in slices(batches):
            found = encoder.encode(batch.column(position).to_pylist())
            offsets = [0]
            for one in found:
                offsets.append(offsets[-1] + len(one))
            flat = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(found))])
            columns = [*batch.columns, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)]
            names = [*batch.schema.names, ids]
            if decoded:
                columns.append(pa.array(encoder.library.decode([one.tolist() for one in found], num_threads=1), pa.string()))
                names.append(decoded)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.mapInArrow(run, schema)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    docs = read_documents(spark, tables_dir).select(F.col("doc_id").cast("long"), "text")
    encoded = encode_documents(docs, decoded="decoded")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
