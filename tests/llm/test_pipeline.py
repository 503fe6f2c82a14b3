"""The corpus pipeline as a chain of stages, on odd made-up rows and on none."""

import os

import corpus_pipeline

GOOD = "A quiet morning brought the boats home, and the market filled with people who had waited for fish since dawn. "
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run(spark, folder, texts):
    rows = [(n, text, None if n % 2 else "en", "web", len(text or "")) for n, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    labels = [(n, int(n % 2 == 0), None) for n in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return corpus_pipeline.run(spark, folder).collect()


def test_stages_pass_odd_rows_on(spark, scratch):
    good = [f"{GOOD * 3}Number {n}.\nLine {n} of its own, with {n * n} words and more." for n in range(0, 40, 2)]
    bad = [f"$$$ {n} ### %%% &&& ||| WIN WIN WIN {n} $$$" for n in range(20)]
    texts = [text for pair in zip(good, bad) for text in pair] + [None, "", " \n \n", good[0], "x" * 200_000, f"{GOOD}\npassword: made-up-for-this-test-1\n{GOOD} again"]
    pieces = run(spark, scratch, texts)
    kept = {row["doc_id"] for row in pieces}
    assert 0 in kept and 43 not in kept  # the later copy goes
    assert len(kept & set(range(1, 40, 2))) <= 2  # documents like those labelled bad go
    ends = {}
    for row in sorted(pieces, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 2048


def test_no_documents(spark, scratch):
    assert run(spark, scratch, []) == []
