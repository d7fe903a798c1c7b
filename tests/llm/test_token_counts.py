"""Tests for prefix token counts against encoding each prefix with the ``tokenizers`` library."""

import json
import os
import random
from functools import cache, partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartcast.llm import queries, token_counts
from cartcast.llm.text import TextBatch
from cartcast.llm.tokenizer import PrefixTokenizer
from tests.llm.corpus import create_documents_df, collect_by_doc_id, generate_text

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
LEADING_SPACE_TOKENIZER_PATH = os.path.join(
    os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
)

FRAGMENTS = [
    *"aAsStT'’ \n.!<|>19²ßΣς中\u00a0\x1c\x00\x85\U0001f600",
    "'re",
    "'LL",
    "the",
    "ing",
    "<|endoftext|>",
]
WHITESPACE_FRAGMENTS = [*"  \n\n\t\r\u00a0\u2003a1!'", "'s", "'ll", "<|endoftext|>"]
EDGE_CASE_FRAGMENTS = [
    *"İ\u0301\u0323\u212b\u1100\u1161\u200d\ufb01",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "<|endoftext|",
]


load_reference_tokenizer = cache(Tokenizer.from_file)


def library_count(text, file=TOKENIZER_PATH):
    return len(
        load_reference_tokenizer(file).encode(text or "", add_special_tokens=False)
    )


@pytest.fixture(
    scope="module",
    params=[TOKENIZER_PATH, LEADING_SPACE_TOKENIZER_PATH],
    ids=["word ends", "leading spaces"],
)
def file(request):
    return request.param


@pytest.fixture(scope="module")
def count(file):
    return partial(library_count, file=file)


@pytest.fixture(scope="module")
def tokenizer(file):
    return PrefixTokenizer(Path(file).read_text(encoding="utf-8"))


@settings(deadline=None, derandomize=True, max_examples=300)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_prefix_counts_match_reference(tokenizer, count, text):
    assert tokenizer.prefix_counts(TextBatch([text])).tolist() == [
        count(text[:end]) for end in range(len(text) + 1)
    ]


def test_whitespace_does_not_merge_across_texts_or_special_tokens(tokenizer, count):
    rng = random.Random(1)
    batch = TextBatch(
        "".join(rng.choices(WHITESPACE_FRAGMENTS, k=rng.randrange(9)))
        for _ in range(1000)
    )
    expected = [
        count(text[:end]) for text in batch.each for end in range(len(text) + 1)
    ]
    assert tokenizer.prefix_counts(batch).tolist() == expected


def test_full_text_counts_match_reference_for_random_unicode(tokenizer, count):
    rng = random.Random(0)
    random_chars = [
        chr(code_point)
        for code_point in rng.sample(range(0x20000), 3000)
        if not 0xD800 <= code_point < 0xE000
    ]
    batch = TextBatch(
        "".join(rng.choices([*FRAGMENTS, *EDGE_CASE_FRAGMENTS, *[char] * 5], k=12))
        for char in random_chars
    )
    assert tokenizer.prefix_counts(batch)[batch.bounds[1:] - 1].tolist() == list(
        map(count, batch.each)
    )


def test_prefix_counts_match_reference_for_large_batch_and_long_pretokens(
    tokenizer, count
):
    batch = TextBatch(
        [
            *generate_text(600, 1, "bb").split(),
            generate_text(80, 2).replace(" ", ""),
            "=" * 300,
            "a" * 300,
            "\n" * 300,
        ]
    )
    expected = [
        count(text[:end]) for text in batch.each for end in range(len(text) + 1)
    ]
    assert tokenizer.prefix_counts(batch).tolist() == expected


def test_sample_document_counts_match_reference(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    texts_with_counts = zip(texts, map(library_count, texts))
    expected = [
        (len(text.encode()), n_tokens, n_tokens > 2048)
        for text, n_tokens in texts_with_counts
    ]
    assert (
        collect_by_doc_id(
            queries.document_tokens(spark, sample_dir),
            "n_bytes",
            "n_tokens",
            "over_limit",
        )
        == expected
    )


def test_prefix_index_supports_any_token_budget(spark, file, count):
    text = "Unbelievably, it's 2019's best tokenization"
    counts = [count(text[:end]) for end in range(len(text) + 1)]
    indexed_df = token_counts.index_prefixes(create_documents_df(spark, [text]), file)
    max_prefix_lengths = [
        max(end for end, n_tokens in enumerate(counts) if n_tokens <= budget)
        for budget in range(14)
    ]
    assert (
        list(indexed_df.select(*map(token_counts.chars_within, range(14))).first())
        == max_prefix_lengths
    )
    assert indexed_df.select(
        *map(token_counts.tokens_in_prefix, (0, 9, 999))
    ).first() == (0, counts[9], counts[-1])


def test_handles_edge_case_rows(odd_docs, file, count):
    rows = token_counts.count_tokens(odd_docs, file, limit=100).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        text = row.text or ""
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (
            len(text.encode()),
            count(text),
            count(text) > 100,
        )
        assert count(text[: row.fit_chars]) <= 100
        assert row.fit_chars == len(text) or count(text[: row.fit_chars + 1]) > 100


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config.update(pre_tokenizer={"type": "Whitespace"}),
        lambda config: config.update(normalizer={"type": "NFKC"}),
        lambda config: config["model"].update(type="WordPiece"),
        lambda config: config["model"].update(ignore_merges=True),
        lambda config: config["added_tokens"][0].update(lstrip=True),
    ],
    ids=["splitting", "normalising", "model", "merging", "special strings"],
)
def test_rejects_unsupported_tokenizer_config(odd_docs, file, tmp_path, change):
    config = json.loads(Path(file).read_text(encoding="utf-8"))
    change(config)
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="prefix counts need"):
        token_counts.count_tokens(odd_docs, str(tmp_path / "other.json"))
