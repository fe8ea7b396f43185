"""The pipeline's stages on small rows: what they return, and that their decisions take effect. The
credential is made up for the test."""

from __future__ import annotations

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _run(spark, rows, scratch_dir, labels):
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs, after = spark.createDataFrame(rows, COLUMNS), {}
    for name, stage in corpus_pipeline.STAGES:
        after[name] = docs = stage(spark, docs, scratch_dir).checkpoint()
    return after


def test_stages_keep_columns_and_apply_decisions(spark, scratch_dir):
    body = " ".join(f"word{i}" for i in range(60))
    rows = [(1, body, "en", "a", 1), (2, body + " more", "en", "a", 1), (3, "my password=abcdef123 is here", None, None, None), (4, None, None, "b", 0), (5, "", "en", "b", 0)]
    after = _run(spark, rows, scratch_dir, [(1, 1, 0)])
    for name in list(after)[:-1]:
        assert after[name].columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r.doc_id for r in after["near_duplicates"].collect()} == {1, 3, 4, 5}
    redacted = {r.doc_id: r for r in after["secrets"].collect()}
    assert redacted[3].text == "my [redacted] is here" and redacted[3].n_chars == 21
    assert all(r.n_tokens == len(r.ids) for r in after["sentence_pieces"].collect())


def test_one_row_of_each_group_stays_whatever_the_ids(spark, scratch_dir):
    body, other = (" ".join(f"{word}{i}" for i in range(60)) for word in ("word", "other"))
    rows = [(None, body), (7, body), (7, body), (3, body + " more"), (3, other), (None, other), (None, "alone"), (None, None), (None, None)]
    docs = spark.createDataFrame([(i, text, None, None, None) for i, text in rows], COLUMNS)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in left) == sorted((str(i), str(text)) for i, text in [rows[3], rows[4], *rows[6:]])


def test_mix_counts_rows_whatever_their_ids(spark, scratch_dir):
    rows = [(None if i % 2 else i % 100, "one two three four five", "en", f"s{i % 3}", 23) for i in range(3000)]
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, COLUMNS), scratch_dir)
    assert abs(mixed.count() - 4500) <= 3 and mixed.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_stages_take_an_empty_table(spark, scratch_dir):
    assert all(docs.count() == 0 for docs in _run(spark, [], scratch_dir, []).values())
