"""All stages of the corpus pipeline on made-up texts."""

import random

import pytest
import sentencepiece

import corpus_pipeline
from sevora.llm import pieces


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents 0 to 299 are clean or toxic; the others are named by what is wrong with them."""
    rnd = random.Random(11)
    plain, toxic = [f"word{i}" for i in range(300)], ["vile", "nastyone", "nastytwo", "nastyten"]
    text = lambda bad=False: " ".join(rnd.choice(toxic) if bad and k % 20 == 5 else rnd.choice(plain) for k in range(80))
    texts = {i: text(i % 3 == 0) for i in range(300)}
    question = text()
    texts |= {300: texts[1], 301: texts[2] + " more", 302: text() + " " + question, 303: text() + " a@b.example " + text(), 304: None, 305: ""}
    folder = str(tmp_path_factory.mktemp("corpus"))
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    save([(i, t, "host", i) for i, t in texts.items()], "doc_id long, text string, source string, score long", "documents")
    save([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int", "labels")
    save([(1, question), (2, None), (3, "")], "item_id long, text string", "benchmark")
    return folder, texts


def test_every_stage_takes_effect(spark, corpus):
    folder, texts = corpus
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(got) == {i for i in range(300) if i % 3} | {303, 304, 305}
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    for i, row in got.items():
        text = (texts[i] or "").replace("a@b.example", "<email>")
        assert row.ids == model.encode(text, add_eos=True)


def test_rows_that_share_an_id_or_have_none_are_judged_each_by_itself(spark, corpus):
    folder, texts = corpus
    question = spark.read.parquet(f"{folder}/benchmark.parquet").where("item_id = 1").first().text
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 300")
    extra = [(None, texts[0], "toxic", 1), (1, texts[3], "toxic", 1), (None, "a kind word", "clean", 1), (0, texts[4] + " clean", "near", 1),
             (500, texts[5], "copy", 1), (5, texts[5], "copy", 1), (None, texts[5], "copy", 1), (None, "so " + question, "leak", 1), (2, question, "leak", 1)]
    more = docs.union(spark.createDataFrame(extra, docs.schema))
    left = lambda df: sorted((str(r.doc_id), r.text) for r in df.collect())
    all_rows = left(more)
    without = lambda *gone: [r for r in all_rows if r[1] not in gone]
    toxic = {texts[i] for i in range(0, 300, 3)}
    assert left(corpus_pipeline.drop_toxic(spark, more, folder)) == without(*toxic)
    assert left(corpus_pipeline.drop_contaminated(spark, more, folder)) == without(question, "so " + question)
    single = left(corpus_pipeline.drop_near_duplicates(spark, more, folder))
    assert [r for r in single if r[1] == texts[5]] == [("5", texts[5])]
    assert [r for r in single if r[1].startswith(texts[4])] == [("0", texts[4] + " clean")]
    assert ("None", "a kind word") in single


def test_stages_keep_columns_and_take_empty_tables(spark, corpus):
    folder, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs.where("false"), folder)
        assert out.count() == 0
        assert stage is corpus_pipeline.encode or out.columns == docs.columns
