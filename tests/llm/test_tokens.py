import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import queries
from earshot.llm.batches import chunk_by_size
from earshot.llm.tokens import (
    ENCODER_LOADERS,
    DEFAULT_TOKENIZER,
    TokenCounter,
    count_tokens,
)
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    read_stored_rows,
    make_texts_df,
    add_conflicting_columns,
)

FRAGMENTS = [
    *[" "] * 8,
    *"\n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000\u2581\u0301\x00.'é😀中",
    *"the a ing 's 'll 12 <|endoftext|> <s> </s>".split(),
]


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def make_reference_token_counter(name):
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(
            model_file=str(get_tokenizer_path(name))
        )
        return lambda text: len(processor.encode(text or ""))
    tokenizer = tokenizers.Tokenizer.from_file(str(get_tokenizer_path(name)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    ("name", "splits"),
    [
        (DEFAULT_TOKENIZER, True),
        ("piece_bpe_32k.model", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_splitting_preserves_token_counts(name, splits):
    encoder = ENCODER_LOADERS[Path(name).suffix](get_tokenizer_path(name).read_bytes())
    assert encoder.splits_at_spaces == splits
    counter = TokenCounter(encoder)
    reference_counter = make_reference_token_counter(name)

    @settings(max_examples=600, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def assert_counts_match(texts):
        assert counter.count(pa.array(texts, pa.string())).tolist() == list(
            map(reference_counter, texts)
        )

    assert_counts_match()


@pytest.mark.parametrize("data", ["tiny", "awkward_corpus"])
def test_report_matches_reference_tokenizer(spark, request, data):
    data_dir = request.getfixturevalue(data)
    reference_counter = make_reference_token_counter(DEFAULT_TOKENIZER)
    docs = read_stored_rows(data_dir, "documents", "doc_id", "text")
    expected_counts = [
        (doc_id, len((text or "").encode()), reference_counter(text))
        for doc_id, text in docs
    ]
    assert_rows_equal(
        queries.token_count_report(spark, data_dir),
        [(*row, row[2] > 512) for row in expected_counts],
    )


def test_handles_edge_case_rows_and_rejects_unknown_tokenizer_format(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "the end"),
        (None, "the end"),
        (3, "the" + " end" * 600_000),
    ]
    docs_df = add_conflicting_columns(make_texts_df(spark, rows), "n_tokens")
    counts_df = count_tokens(docs_df, str(get_tokenizer_path("piece_bpe_32k.model")))
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (None, 7, 2),
        (None, 7, 2),
        (3, 2_400_003, 600_001),
    ]
    assert_rows_equal(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)
    assert_preserves_conflicting_columns(counts_df)
    with pytest.raises(ValueError, match="not a tokenizer"):
        count_tokens(make_texts_df(spark, rows), "vocabulary.txt")


def test_batches_are_balanced_by_bytes():
    chunks = chunk_by_size(np.array([4, 6, 1, 25, 0, 9, 2]), 10)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]
