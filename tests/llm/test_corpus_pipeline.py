"""The pipeline's stages on small made-up documents."""

import os

import pytest

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    words = "river stone cloud paper garden window silver candle forest market".split()

    def text(i):
        return " ".join(words[(i * k * k + k) % 10] + str(i * k % 97) for k in range(40))

    # made-up rude word and password
    rows = [(i, text(i) + (" grobian" if i % 4 == 0 else ""), "en", f"s{i % 3}", 0) for i in range(400)]
    rows += [(1000, text(1), "en", "s1", 0), (1001, text(960) + " password=abc123xyz", "en", None, 0), (1002, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    clean = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert {r.doc_id for r in clean.collect()} == {r[0] for r in rows if "grobian" not in (r[1] or "")}
    single = corpus_pipeline.drop_near_duplicates(spark, clean, str(tmp_path))
    assert clean.count() - single.count() == 1 and single.where("doc_id = 1000").isEmpty()
    plain = corpus_pipeline.blot_out_secrets(spark, single, str(tmp_path))
    assert plain.where("doc_id = 1001").first().text.endswith(" [SECRET]") and plain.count() == single.count()
    assert clean.columns == single.columns == plain.columns == corpus_pipeline.mix_sources(spark, plain, str(tmp_path)).columns == docs.columns
    assert corpus_pipeline.run(spark, str(tmp_path)).where("length > 2048").isEmpty()


@pytest.mark.parametrize("marks", [[], [(77, 1), (1, None)]])
def test_documents_stay_without_labels_for_them(spark, tmp_path, marks):
    docs = spark.createDataFrame([(1, "river stone"), (2, ""), (3, None)], "doc_id long, text string")
    spark.createDataFrame(marks, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()} == {1, 2, 3}
