"""Per-stage and end-to-end tests for the corpus pipeline."""

from pathlib import Path

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from reelkeep.llm.jobs import get_tokenizer_path
from reelkeep.sources.tables import read_table
from reelkeep.storage.scratch import materialize
from tests.llm.corpus import (
    collect_sorted,
    generate_prose,
    read_document_texts,
    with_conflicting_columns,
    write_tables,
)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    question = generate_prose(900, 24)
    texts = [
        generate_prose(i) if i < 60 else generate_prose(i).replace(" ", "$$$ ")
        for i in range(80)
    ]
    # The email address is synthetic.
    texts += [
        texts[0],
        f"{generate_prose(81, 96)} {question}",
        f"{generate_prose(82)} ann@example.org",
    ]
    rows = [(i, text, "en", None, len(text)) for i, text in enumerate(texts)]
    data_dir = write_tables(
        tmp_path,
        documents=[*rows, rows[1]],
        labels=[(i, int(i < 60), 0) for i in range(80)],
        benchmark=[(0, question)],
    )
    input_df = docs = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    high_quality_ids = list(range(60))
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, data_dir), "test")
        ids_by_stage.append([row.doc_id for row in collect_sorted(docs)])
    assert ids_by_stage == [
        sorted([*high_quality_ids, 1, 80, 81, 82]),
        [*high_quality_ids, 81, 82],
        *[[*high_quality_ids, 82]] * 3,
    ]
    last_row = collect_sorted(docs)[-1]
    assert (
        last_row.decoded == f"{generate_prose(82)} <EMAIL>"
        and last_row.n_chars == len(last_row.decoded)
    )
    tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )
    assert last_row.ids == tokenizer.encode(
        last_row.decoded
    ) and last_row.n_tokens == len(last_row.ids)


def test_run_deduplicates_documents_and_cleans_up_checkpoints(spark, corpus_dir):
    result = (
        corpus_pipeline.run(spark, corpus_dir).select("doc_id", "n_tokens").collect()
    )
    assert (
        len({row.doc_id for row in result})
        == len(result)
        <= len(set(read_document_texts(corpus_dir)))
    )
    assert bool(result) == bool(read_document_texts(corpus_dir))
    assert all(row.n_tokens is not None for row in result)
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("corpus-stage-*"))
