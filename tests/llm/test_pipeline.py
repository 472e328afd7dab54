"""End-to-end pipeline tests on a corpus with one known defect per stage."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from fleetgauge.llm.queries import default_tokenizer
from tests.llm.corpora import (
    INSULTS,
    make_documents,
    replace_random_words,
    generate_words,
)


def test_each_stage_processes_previous_stage_output(
    spark, corpus, table, tmp_path, monkeypatch
):
    rng = random.Random(13)
    texts = [generate_words(rng, 150) + INSULTS * (n < 30) for n in range(120)]
    unique_passage = generate_words(rng, 100)
    texts += [
        texts[50],
        replace_random_words(rng, texts[51], 1),
        unique_passage + texts[52][:60],
        texts[53][:70],
        None,
        "",
    ]
    rows = make_documents([*texts, "long" * 50_000])
    docs_df = corpus(
        [*rows, rows[60], (None,) * 5, (None, "only a text", None, None, None)]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = table(
        [(n, int(n < 30)) for n in range(10, 100)], "doc_id long, toxic int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    stage_inputs = {}

    def spy_on_stage(name, stage_fn):
        def wrapper(session, input_df, data_dir):
            assert input_df.dtypes == docs_df.dtypes
            stage_inputs[name] = input_df.collect()
            return stage_fn(session, input_df, data_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    chunks = (
        corpus_pipeline.run(spark, str(tmp_path))
        .orderBy("sequence_id", "offset")
        .collect()
    )

    doc_ids = {
        name: {row.doc_id for row in rows} for name, rows in stage_inputs.items()
    }
    assert doc_ids["toxicity"] - doc_ids["near_duplicates"] == set(range(30))
    assert doc_ids["near_duplicates"] - doc_ids["substring_dedup"] == {120, 121}
    assert [row.doc_id for row in stage_inputs["substring_dedup"]].count(60) == 1
    assert doc_ids["substring_dedup"] - doc_ids["mixing"] == {123}
    trimmed_doc = next(row for row in stage_inputs["mixing"] if row.doc_id == 122)
    assert (trimmed_doc.text.split(), trimmed_doc.n_chars) == (
        unique_passage,
        len(trimmed_doc.text),
    )
    word_counts = {
        name: sum(len((row.text or "").split()) for row in rows)
        for name, rows in stage_inputs.items()
    }
    assert abs(word_counts["packing"] - 1.5 * word_counts["mixing"]) <= 3 * 75
    assert {value for row in stage_inputs["packing"] for value in row[5:]} == {"extra"}

    tokens = np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4")
    tokenizer = Tokenizer.from_file(default_tokenizer())
    decoded_texts = [
        tokenizer.decode(part[:-1].tolist())
        for part in np.split(tokens, np.flatnonzero(tokens == 0)[:-1] + 1)
    ]
    assert sorted(decoded_texts) == sorted(row.text for row in stage_inputs["packing"])


def test_empty_corpus_writes_no_shards(corpus, table, tmp_path):
    corpus([]).write.parquet(f"{tmp_path}/documents.parquet")
    table([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/shards"])
    assert [path.name for path in (tmp_path / "shards").glob("[!.]*")] == ["_SUCCESS"]
