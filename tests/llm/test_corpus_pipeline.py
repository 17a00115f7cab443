import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import create_documents_df, generate_random_words, sorted_rows
from trailtally.llm.queries import load_piece_vocabulary
from trailtally.llm.segmentation import decode_pieces
from trailtally.workspace import staged


def write_tables(spark, data_dir, labels, benchmark_items):
    create_documents_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_documents_df(
        spark, benchmark_items, "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")


def test_keeps_clean_documents_and_drops_low_quality_duplicate_and_contaminated(
    spark, corpus_dir, corpus
):
    encoded_df = corpus_pipeline.run(spark, corpus_dir).filter("sample_no = 0")
    texts = dict(
        encoded_df.select(
            "doc_id", decode_pieces("ids", load_piece_vocabulary())
        ).collect()
    )
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    }
    benchmark_items = pq.read_table(f"{corpus_dir}/benchmark.parquet")[
        "text"
    ].to_pylist()
    lines = [
        line for text in texts.values() for line in text.split("\n") if line.strip()
    ]
    assert len(lines) == len(set(lines))
    assert not any(item in text for item in benchmark_items for text in texts.values())
    assert sum(labels.get(doc_id) == 0 for doc_id in texts) <= 3

    min_id_by_text = {
        corpus[doc_id]["text"]: doc_id for doc_id in sorted(corpus, reverse=True)
    }
    clean_ids = {
        doc_id
        for text, doc_id in min_id_by_text.items()
        if labels.get(doc_id) and not any(map(text.count, benchmark_items))
    }
    assert len(clean_ids & texts.keys()) >= 0.95 * len(clean_ids)


def test_each_stage_filters_previous_stage_output(spark, tmp_path):
    clean_texts = {
        doc_id: " ".join(generate_random_words(60, doc_id)) for doc_id in range(20)
    }
    # Synthetic low-quality documents.
    low_quality_texts = {
        20 + doc_id: text.upper().replace(" ", "$$$ ")
        for doc_id, text in clean_texts.items()
    }
    rewrapped_text = "\n".join(
        " ".join(clean_texts[1].split()[start : start + 10])
        for start in range(0, 60, 10)
    )
    unique_line = " ".join(generate_random_words(60, "fresh"))
    texts = (
        clean_texts
        | low_quality_texts
        | {
            40: clean_texts[0],
            41: rewrapped_text,
            42: f"{clean_texts[3]}\n{unique_line}",
        }
    )
    benchmark_item = " ".join(clean_texts[2].split()[9:30])
    write_tables(
        spark,
        tmp_path,
        [(doc_id, int(doc_id not in low_quality_texts)) for doc_id in texts],
        [(1, benchmark_item)],
    )

    docs, expected_ids = create_documents_df(spark, texts.items()).withColumn(
        "n_chars", F.length("text").cast("long")
    ), set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(low_quality_texts), {40}, {41}, {2}]
    ):
        output_df, expected_ids = (
            staged(stage(spark, docs, str(tmp_path))),
            expected_ids - dropped_ids,
        )
        assert output_df.dtypes == docs.dtypes and sorted_rows(
            output_df.select("doc_id")
        ) == [(doc_id,) for doc_id in sorted(expected_ids)]
        docs = output_df
    assert sorted_rows(docs.filter("doc_id = 42").select("text", "n_chars")) == [
        (unique_line, len(unique_line))
    ]


def test_edge_case_rows_pass_through_all_stages(spark, tmp_path):
    texts = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, " ".join(generate_random_words(50_000, 0))),
        (None, "no id"),
    ]
    write_tables(spark, tmp_path, [(None, None)], [(None, None)])
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    encoded_df = corpus_pipeline.run(spark, str(tmp_path)).filter("sample_no = 0")
    assert sorted_rows(encoded_df.select("doc_id", "round_trip")) == [
        (doc_id, True) for doc_id, _ in texts
    ]


def test_handles_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
