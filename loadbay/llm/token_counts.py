"""Count tokens for a unigram vocabulary without materializing the tokens.

An Aho-Corasick automaton finds every piece that occurs in a word. A Viterbi pass over the matches
tracks only the best score and its piece count, so no lattice or backtracking is needed. The rules
match the ``tokenizers`` library's Unigram model with its Metaspace pre-tokenizer.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import inf
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from loadbay.llm.arrays import SPACE, split_before, flatten_bytes
from loadbay.llm.tables import select_id_and_text
from loadbay.llm.tasks import Columns, kept_between_tasks, map_texts
from loadbay.llm.tokenizing import WordCache

_WORD_START = "\u2581"
# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces with their scores, and whether unknown characters fall back to byte tokens."""

    pieces: tuple[tuple[str, float], ...]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load the non-special pieces and their scores from a SentencePiece model of any type."""
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        pieces = tuple((model.id_to_piece(i), model.get_score(i)) for i in normal_ids)
        return cls(pieces, byte_fallback=any(map(model.is_byte, ids)))


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each document's best segmentation.

    A word begins at the start of the text and at each space; no other normalization is applied.
    Score ties are broken in favor of the longer last piece. A run of unknown characters counts as
    one token, or as one token per byte if the vocabulary uses byte fallback.

    Null or empty text has zero tokens. Duplicate rows and rows with null IDs are preserved, and
    other columns are dropped. Does not shuffle.
    """
    if not vocabulary.pieces:
        raise ValueError("the vocabulary has no pieces")
    count_slice = partial(_count_slice_tokens, vocabulary)
    return map_texts(
        select_id_and_text(docs), count_slice, "n_bytes long, n_tokens long"
    )


def _count_slice_tokens(
    vocabulary: UnigramVocabulary, batch: pa.RecordBatch
) -> Columns:
    content, offsets = flatten_bytes(
        pc.replace_substring(batch["text"], _WORD_START, " ")
    )
    words = split_before(content, offsets, np.frombuffer(content, np.uint8) == SPACE)
    tokens_per_word = (
        _get_token_count_cache(vocabulary).lookup(words.vocabulary).to_numpy()
    )
    token_offsets = np.append(0, np.cumsum(tokens_per_word[words.codes]))
    return {
        "n_bytes": pc.binary_length(batch["text"]),
        "n_tokens": np.diff(token_offsets[words.bounds]),
    }


@kept_between_tasks
def _get_token_count_cache(vocabulary: UnigramVocabulary) -> WordCache:
    count_pieces = _build_piece_counter(vocabulary)

    def count_word_tokens(words: list[str]) -> list[int]:
        return [count_pieces(_WORD_START + word.removeprefix(" ")) for word in words]

    return WordCache(count_word_tokens, pa.int32())


def _build_piece_counter(vocabulary: UnigramVocabulary) -> Callable[[str], int]:
    automaton = ahocorasick.Automaton()
    for piece, score in vocabulary.pieces:
        automaton.add_word(piece, (len(piece), score, 1))
    automaton.make_automaton()
    known_chars = frozenset(piece for piece, _ in vocabulary.pieces if len(piece) == 1)
    unknown_score = min(score for _, score in vocabulary.pieces) - _UNKNOWN_PENALTY

    def match_unknown(character: str) -> tuple[int, float, int]:
        """Return (length, score, token count), where a count of 0 means one token per run."""
        return (
            1,
            unknown_score,
            len(character.encode()) if vocabulary.byte_fallback else 0,
        )

    def count_pieces(word: str) -> int:
        # Matches are ordered by end position, then longest first.
        matches = automaton.iter(word)
        if not known_chars.issuperset(word):
            unknowns = [
                (i, match_unknown(c))
                for i, c in enumerate(word)
                if c not in known_chars
            ]
            matches = sorted([*matches, *unknowns], key=itemgetter(0))
        # Entry i holds the best path ending at character i. The last entry is the empty path.
        scores = [-inf] * len(word) + [0.0]
        counts = [0] * len(scores)
        last_match_tokens = [1] * len(scores)
        for end, (length, score, n_tokens) in matches:
            prev_end = end - length
            score += scores[prev_end]
            if score > scores[end]:
                scores[end], last_match_tokens[end] = score, n_tokens
                counts[end] = counts[prev_end] + (
                    n_tokens or min(last_match_tokens[prev_end], 1)
                )
        return counts[-2]

    return count_pieces
