"""Encodes texts as the best-scoring vocabulary pieces, and decodes them exactly.

The best way to cut a word into pieces is found by Viterbi search: for each place in the word, the best
score of everything before it. Those scores depend on the letters so far alone, so words that begin alike
share them. The distinct words of a batch are sorted, which puts them in the order of a depth-first walk
through their trie, and each word goes on from the letters that it has in common with the one before.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.llm.common import read_table, whole_text

#: A word with the spaces before it, a line feed, or spaces that no word follows. No piece goes across these.
MARKED_WORD = re.compile(r" *[^ \n]+|\n| +")

#: After so many words a worker forgets them and starts afresh.
REMEMBERED = 500_000


def vocabulary(path: str | None = None) -> bytes:
    """The contents of a SentencePiece model; by default the one in the folder `TOKENIZER_DIR`."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class PieceEncoder:
    """Best-scoring segmentation by a model's pieces and scores; other characters are written as bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.bytes = {int(processor.id_to_piece(i)[1:-1], 16): i for i in ids if processor.is_byte(i)}
        plain = [i for i in ids if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i))]
        # The model writes a space as U+2581; here it stays a space, so that a real U+2581 is kept apart.
        names = {processor.id_to_piece(i).replace("▁", " "): i for i in plain}
        self.pieces = {p: (i, processor.get_score(i)) for p, i in names.items() if " " not in p.lstrip(" ")}
        self.byte_score = min(score for _, score in self.pieces.values()) - 10
        self.longest = max(map(len, self.pieces))
        self.text_of = {i: p.encode() for p, i in names.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.ids: dict[str, bytes] = {}

    def segment(self, words: Iterable[str]) -> dict[str, list[int]]:
        """The ids of each word. Scores of a prefix shared with the word before, in order, are used again."""
        pieces, found = self.pieces, {}
        before, best = "", [(0.0, 0, 0)]  # by place: score so far, start of the last piece, its id (-1: bytes)
        for word in sorted(set(words)):
            shared = len(os.path.commonprefix([before, word]))
            del best[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                score = best[end - 1][0] + self.byte_score * len(word[end - 1].encode())
                choice = (score, end - 1, -1)
                for start in range(max(0, end - self.longest), end):
                    piece = pieces.get(word[start:end])
                    if piece and best[start][0] + piece[1] > choice[0]:
                        choice = (best[start][0] + piece[1], start, piece[0])
                best.append(choice)
            ids, end = [], len(word)
            while end:
                _, start, piece = best[end]
                ids += [piece] if piece >= 0 else [self.bytes[b] for b in reversed(word[start:end].encode())]
                end = start
            found[word], before = ids[::-1], word
        return found

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers. A space is put before every text."""
        if len(self.ids) > REMEMBERED:
            self.ids = {}
        split = [MARKED_WORD.findall(" " + text) for text in texts]
        new = {word for words in split for word in words if word not in self.ids}
        self.ids |= {word: np.array(ids, "<i4").tobytes() for word, ids in self.segment(new).items()}
        return [b"".join(map(self.ids.__getitem__, words)) for words in split]

    def decode(self, ids: Iterable[int]) -> str:
        """The text that `encode_all` made `ids` of."""
        return b"".join(map(self.text_of.__getitem__, ids)).decode()[1:]

    @cached_property
    def table(self) -> pa.Array:
        """The bytes of each piece by its id."""
        return pa.array([self.text_of.get(i) for i in range(max(self.text_of) + 1)], pa.binary())

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """The same as `decode` for each list; null for null."""
        begin, end = ids.offsets[0].as_py(), ids.offsets[-1].as_py()
        pieces = self.table.take(ids.values.slice(begin, end - begin))
        joined = pc.binary_join(pa.ListArray.from_arrays(pc.subtract(ids.offsets, begin), pieces), b"")
        return pc.if_else(ids.is_valid(), pc.binary_replace_slice(joined, 0, 1, b""), None).cast(pa.string())


@lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> PieceEncoder:
    """One encoder for each worker process, kept from task to task."""
    return PieceEncoder(model)


def encode_pieces(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", model: str | None = None
) -> DataFrame:
    """One row per row of `docs`: `doc_id` and `ids`, the piece ids of its whole text.

    A null text counts as empty, which gives the piece for the space before every text. Repeated rows get
    equal results, and an empty table gives an empty result.
    """
    contents = vocabulary(model)
    rows = docs.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(contents)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                made = encoder.encode_all(part.column(1).to_pylist())
                offsets = pa.array(accumulate((len(ids) // 4 for ids in made), initial=0), pa.int32())
                ids = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(made), "<i4")))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=["doc_id", "ids"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """The rows of `encode_pieces` with the `text` that their ids stand for; null ids give a null text."""
    contents = vocabulary(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(contents)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = encoder.decode_all(part.column(1))
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The piece ids of every document, and a digest of the text that they decode to."""
    decoded = decode_pieces(encode_pieces(read_table(spark, tables_dir, "documents")))
    return decoded.select("doc_id", "ids", F.sha2("text", 256).alias("text_sha256"))
