"""Best-scoring pieces against trying every segmentation, and an exact round trip."""

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from skymart.llm.piece_encoding import PieceEncoder, decode_pieces, document_pieces, encode_pieces, vocabulary

ENCODER = PieceEncoder(vocabulary())


def best_score(word):
    if not word:
        return 0.0
    options = [ENCODER.byte_score * len(word[0].encode()) + best_score(word[1:])]
    options += [ENCODER.pieces[word[:n]][1] + best_score(word[n:]) for n in range(1, len(word) + 1) if word[:n] in ENCODER.pieces]
    return max(options)


def test_no_segmentation_scores_higher():
    rng = random.Random(6)
    words = {" " + "".join(rng.choice("theransé€") for _ in range(rng.randrange(9))) for _ in range(150)}
    scores = {i: score for i, score in ENCODER.pieces.values()} | {i: ENCODER.byte_score for i in ENCODER.bytes.values()}
    for word, ids in ENCODER.segment(words).items():
        assert abs(sum(scores[i] for i in ids) - best_score(word)) < 1e-6


@settings(max_examples=300, deadline=None)
@given(st.text())
def test_decodes_to_the_same_text(text):
    ids = ENCODER.encode_all([text])[0]
    assert ENCODER.decode(int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)) == text


def test_table_round_trip(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").selectExpr("*", "n_chars AS ids")
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert {r["doc_id"]: r["text"] for r in decode_pieces(encode_pieces(docs)).collect()} == texts
    assert encode_pieces(docs.limit(0)).count() == 0


def test_document_pieces_decode_to_their_text(spark, data_dir):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").collect()}
    got = {r["doc_id"]: r["text_sha256"] for r in document_pieces(spark, f"{data_dir}/odd").collect()}
    assert got == {i: hashlib.sha256(text.encode()).hexdigest() for i, text in texts.items()}


def test_null_ids_decode_to_null(spark):
    rows = spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<int>")
    assert {r["doc_id"]: r["text"] for r in decode_pieces(rows).collect()} == {1: None, 2: ""}
