from collections import Counter

import sentencepiece

import corpus_pipeline
from loanlab.llm.pieces import read_tokenizer_file
from loanlab.sources.scratch import materialize
from tests.llm.support import documents, generate_text, with_conflicting_columns


def test_each_stage_output_propagates_downstream(spark):
    clean = [
        (doc_id, generate_text(doc_id, 150), "aa", f"source {doc_id % 2}")
        for doc_id in range(40)
    ]
    clean += [
        (None, generate_text(40, 150), None, None),
        (41, generate_text(41, 30_000), "aa", "source 1"),
    ]
    low_quality = [
        (100, None),
        (101, ""),
        (102, "too short"),
        (103, "again and " * 100),
        (104, "|".join(generate_text(104, 150)), "aa"),
    ]
    exact_duplicates = [(-1, clean[1][1]), clean[2]]
    near_duplicates = [
        (200, clean[3][1] + " tail", "aa"),
        (201, "head " + clean[3][1], "aa"),
    ]
    docs = with_conflicting_columns(
        documents(spark, clean + low_quality + exact_duplicates + near_duplicates),
        "kept",
        "size",
        "token_ids",
    )

    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, "unused"))
        )
    filtered, exact_deduped, near_deduped, mixed, tokenized = (
        Counter(row.doc_id for row in df.collect()) for df in results
    )

    assert all(df.dtypes == docs.dtypes for df in results[:-1])
    assert filtered == Counter(
        row[0] for row in clean + exact_duplicates + near_duplicates
    )
    assert exact_deduped == Counter(row[0] for row in clean + near_duplicates)
    assert near_deduped == Counter(row[0] for row in clean)
    assert (
        tokenized == mixed
        and set(mixed.values()) <= {1, 2}
        and all(mixed[doc_id] == 2 for doc_id in range(0, 40, 2))
    )
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=read_tokenizer_file("piece_bpe_32k.model")
    )
    assert results[-1].filter(
        "doc_id = 0"
    ).first().token_ids == reference_tokenizer.encode(clean[0][1])


def test_returns_no_rows_when_all_documents_are_filtered_out(spark, tmp_path):
    documents(spark, [(1, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
