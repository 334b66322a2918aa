"""Compare token IDs built from deduplicated words with tokenizing each full text."""

import os
import random

import pytest
import tiktoken

from tallyworks.llm.tokens import SPLIT_PATTERN, read_ranks, token_ids
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import collect_tuples

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="no vocabulary files"
)

FRAGMENTS = [*" \n 　'sé7.\x7f\0", "  ", "ll", "the"]


@pytest.fixture(scope="module")
def encode():
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(), special_tokens={}
    ).encode_ordinary


def test_tokens_do_not_merge_across_unrelated_words_or_texts(spark, encode):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(2000)]
    texts += [*EDGE_CASE_TEXTS, generate_text(1, 50_000) * 9]
    actual = dict(
        collect_tuples(
            make_documents(spark, texts).select("doc_id", token_ids(spark, "text"))
        )
    )
    for doc_id, text in enumerate(texts):
        assert list(actual[doc_id]) == encode(text or "")


@pytest.mark.parametrize(
    "sql, text", [("NULL", ""), ("''", ""), ("X'61FF2062'", "a\ufffd b")]
)
def test_tokenizes_single_null_empty_or_malformed_text(spark, encode, sql, text):
    single_row_df = spark.sql(f"SELECT CAST({sql} AS string) AS text")
    assert single_row_df.select(token_ids(spark, "text")).first()[0] == encode(text)
