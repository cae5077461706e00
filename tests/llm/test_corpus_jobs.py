"""The corpus jobs on small invented tables: held-out rows, digests and counts."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from estatelens.llm import queries

# Made-up texts; the secret is invented.
TEXTS = ["The old house by the river.", "token=abcdefghijkl é", None, "", "under the mit license", "The old house by the river."]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, text, "en" if i % 2 else "de", "web", 1) for i, text in enumerate(TEXTS)]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame(docs, schema).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(4)], "doc_id long, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet"
    )
    vectors = [(i, [float(i % 3)] * 63 + [float(i)], 0) for i in range(5)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{root}/embeddings.parquet")
    return root


def by_doc(frame) -> dict:
    rows = frame.collect()
    assert len(rows) == len(TEXTS)
    return {r.doc_id: r for r in rows}


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_held_out_rows(spark, folder):
    languages, quality = by_doc(queries.document_languages(spark, folder)), by_doc(queries.document_quality(spark, folder))
    for i in range(len(TEXTS)):
        number = zlib.crc32(str(i).encode())
        assert languages[i].held_out == (number % 3 == 1) and quality[i].held_out == (number % 5 == 0)
        assert quality[i].predicted == (quality[i].score >= 0.3)
    assert languages[2].lang_pred == languages[3].lang_pred == "und"


def test_centroid_digests(spark, folder):
    found = queries.embedding_clusters(spark, folder).collect()
    expected = {i: ",".join([str(i % 3 * 256)] * 63 + [str(i * 256)]) for i in range(5)}
    assert {r.vec_id: r.centroid_sha256 for r in found} == {i: sha(text) for i, text in expected.items()}
