import random
from collections import Counter
from itertools import product

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from loadbay.llm import queries
from loadbay.llm.token_counts import UnigramVocabulary, count_tokens
from loadbay.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import make_documents_df, read_corpus_rows
from tests.support import bag, collect_column


def reference_token_counts(vocabulary, rows):
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    pieces = [("<unk>", 0.0), *byte_pieces, *vocabulary.pieces]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    texts = [text or "" for _, text in rows]
    counts = map(len, tokenizer.encode_batch_fast(texts))
    return Counter(
        (row[0], len(text.encode()), n) for row, text, n in zip(rows, texts, counts)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(
        get_tokenizer_path("piece_bpe_32k.model")
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_counts_match_reference_tokenizer_with_ties_and_unknown_characters(
    spark, byte_fallback
):
    rng = random.Random(0)
    ngrams = [
        "".join(chars) for size in (2, 3, 4) for chars in product("▁abé", repeat=size)
    ]
    # Scores are proportional to length, so all segmentations without unknown characters tie.
    pieces = [*"▁ab", *rng.sample(ngrams, 110)]
    tied_vocab = UnigramVocabulary(
        tuple((piece, -1.0 * len(piece)) for piece in pieces), byte_fallback
    )
    rows = [
        (n, "".join(rng.choices("aaabbb ▁é\U0001f600", k=n % 25))) for n in range(3000)
    ]
    assert bag(
        count_tokens(make_documents_df(spark, rows), tied_vocab)
    ) == reference_token_counts(tied_vocab, rows)


def test_tie_break_prefers_longer_last_token_over_fewer_tokens(spark):
    pieces = ("▁", "a", "bc", "▁ab", "c")
    tied_vocab = UnigramVocabulary(
        tuple((piece, -1.0 * len(piece)) for piece in pieces)
    )
    assert collect_column(
        count_tokens(make_documents_df(spark, [(1, "abc")]), tied_vocab).select(
            "n_tokens"
        )
    ) == [3]


def test_edge_case_documents(vocabulary, odd_rows, odd_docs):
    assert bag(count_tokens(odd_docs, vocabulary)) == reference_token_counts(
        vocabulary, odd_rows
    )


def test_job_matches_reference_tokenizer(spark, vocabulary, generated_dir):
    counts_df = queries.unigram_token_counts(spark, generated_dir)
    assert bag(counts_df) == reference_token_counts(
        vocabulary, read_corpus_rows(generated_dir)
    )
