"""Test the pipeline on a corpus with known duplicates and toxic text. The toxic words are made up."""

import os
import subprocess
import sys
from collections import defaultdict
from pathlib import Path

import pytest

import corpus_pipeline
from tallyworks.llm.storage import stored
from tallyworks.llm.tables import DOCUMENT_SCHEMA, LABEL_SCHEMA, read_corpus
from tallyworks.llm.tokens import read_ranks
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, collect_tuples, write_parquet

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="no vocabulary files"
)

REPEATED_PASSAGE = generate_text(-1, 51)
CLEAN_DOCS = dict(
    enumerate(
        [
            *(generate_text(seed, 150) for seed in range(2, 102)),
            generate_text(500, 60_000),
            None,
        ]
    )
)
TOXIC_DOCS = {
    doc_id: f"zorb {generate_text(doc_id, 150)} quax" for doc_id in range(200, 230)
}
DUPLICATE_DOCS = {
    300: CLEAN_DOCS[1],
    301: CLEAN_DOCS[2].replace(" ", "\n"),
    302: CLEAN_DOCS[100] + " edit",
    303: "",
}
PASSAGE_CONTEXTS = {
    400: (generate_text(400, 200) + "(", ")"),
    401: ("[", "]" + generate_text(401, 200)),
}


def _document_rows(texts_by_id: dict[int, str | None]) -> list[tuple]:
    return [
        (doc_id, text, None, "web", len(text or ""))
        for doc_id, text in texts_by_id.items()
    ]


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    passage_docs = {
        doc_id: REPEATED_PASSAGE.join(parts)
        for doc_id, parts in PASSAGE_CONTEXTS.items()
    } | {402: REPEATED_PASSAGE}
    retained_docs = CLEAN_DOCS | {
        doc_id: "".join(parts) for doc_id, parts in PASSAGE_CONTEXTS.items()
    }
    duplicate_rows = _document_rows({5: CLEAN_DOCS[5]})
    input_rows = (
        _document_rows(CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | passage_docs)
        + duplicate_rows
    )
    labels = [
        (doc_id, 1, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS
    ]
    write_parquet(tmp_path / "documents.parquet", input_rows, DOCUMENT_SCHEMA)
    write_parquet(tmp_path / "labels.parquet", labels, LABEL_SCHEMA)

    docs_df = read_corpus(spark, str(tmp_path), "documents")
    expected = [
        _document_rows(CLEAN_DOCS | DUPLICATE_DOCS | passage_docs) + duplicate_rows,
        _document_rows(CLEAN_DOCS | passage_docs),
        _document_rows(retained_docs),
        None,
    ]
    for (name, stage), expected_rows in zip(
        corpus_pipeline.STAGES, expected, strict=True
    ):
        docs_df = with_conflicting_columns(
            docs_df, ["score", "key", "spans", "bytes_before", "bucket"]
        )
        docs_df = stored(stage(spark, docs_df, str(tmp_path)), name)
        if expected_rows:
            assert docs_df.dtypes == list(DOCUMENT_SCHEMA.items())
            assert_rows_equal(docs_df, expected_rows)

    tokens_by_id = {rank: token for token, rank in read_ranks().items()}
    decoded_docs = defaultdict(bytes)
    for doc_id, _, ids in sorted(
        collect_tuples(docs_df.select("doc_id", "token_start", "token_ids"))
    ):
        decoded_docs[doc_id] += b"".join(map(tokens_by_id.get, ids))
    assert decoded_docs == {
        doc_id: (text or "").encode() for doc_id, text in retained_docs.items()
    }


def test_empty_tables_produce_no_batches(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", [], DOCUMENT_SCHEMA)
    write_parquet(tmp_path / "labels.parquet", [], LABEL_SCHEMA)
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])


def test_script_runs_without_package_on_worker_pythonpath(spark, tmp_path):
    texts = {1: REPEATED_PASSAGE, 2: REPEATED_PASSAGE, 3: "x" * 900}
    write_parquet(
        tmp_path / "documents.parquet", _document_rows(texts), DOCUMENT_SCHEMA
    )
    write_parquet(
        tmp_path / "labels.parquet", [(1, 1, 0), (2, 1, 0), (3, 1, 0)], LABEL_SCHEMA
    )
    submit_args = (
        "--master local[2] --conf spark.sql.shuffle.partitions=2 pyspark-shell"
    )
    env = os.environ | {"PYTHONPATH": "", "PYSPARK_SUBMIT_ARGS": submit_args}
    command = [
        sys.executable,
        Path(corpus_pipeline.__file__),
        tmp_path,
        tmp_path / "batches",
    ]
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=300)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "batches")).select("doc_id"), [(1,)]
    )
