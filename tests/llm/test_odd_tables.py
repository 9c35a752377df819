"""Operators and pipeline stages on empty tables, odd rows and columns with clashing names."""

from __future__ import annotations

import os

import pytest

from statline.llm import bpe, chat, language, licenses, main_text, near_text, near_vectors, packing, pii, quality

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
CLASHING = "ids int, spans int, matches int, kept int, score int, lang_pred int, piece int, sequence_id int, component_id int"
OPERATORS = {
    "bpe": lambda df: bpe.decode(bpe.encode(df, VOCABULARY), VOCABULARY),
    "quality": lambda df: quality.judge(df, quality.learn_references(df)),
    "pii": pii.find,
    "redaction": pii.redact,
    "page text": lambda df: main_text.extract(df, html="text", text="main"),
    "near text": near_text.link_similar,
    "language": lambda df: language.predict(df, language.learn(df, VOCABULARY)),
    "licenses": licenses.scan,
}


def _documents(spark):
    """Made up for the test: NULLs in every column but the id, a repeated row, a very long text."""
    prose = "The committee of the town said that it was a good year for the river and the people in it. "
    invitation = "Anyone who would like to come along should write to someone@example.org before noon and bring a warm coat with them."
    texts = [None, "", " \n\t", "x", "12 34", prose, prose, prose * 3000, invitation]
    rows = [(i, text, "en" if i % 2 else None, None, None, *[7] * 9) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[5:6], f"doc_id long, text string, lang string, source string, n_chars int, {CLASHING}")


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_every_row_stays(spark, name):
    docs = _documents(spark)
    got = OPERATORS[name](docs)
    assert sorted(r.doc_id for r in got.collect()) == sorted(r.doc_id for r in docs.collect())
    assert len({column.lower() for column in got.columns}) == len(got.columns)
    assert OPERATORS[name](docs.limit(0)).collect() == []


def test_empty_tables_of_other_shapes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.format_windows(turns, VOCABULARY).collect() == []
    assert chat.read_back(chat.format_windows(turns, VOCABULARY)).collect() == []
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_vectors.link_near(vectors).collect() == []
    assert packing.pack(packing.token_pieces(_documents(spark).limit(0), VOCABULARY), 0).collect() == []


def test_pipeline_stages_on_odd_and_empty_tables(spark, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = _documents(spark)
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
        got = stage(spark, docs, str(tmp_path))
        assert {r.doc_id for r in got.collect()} <= set(range(9))
        if name != "packing":
            assert got.columns == docs.columns
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = pipeline.run(spark, str(tmp_path))
    # Document 6 is a copy of 5, and 7 repeats itself.
    assert {r.doc_id for r in packed.collect()} == {5, 8}
