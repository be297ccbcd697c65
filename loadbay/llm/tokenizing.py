"""Tokenize text with a ``tokenizers`` file, encoding each distinct word only once."""

import json
import os
import re
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loadbay.llm.arrays import (
    SPACE,
    as_list,
    to_binary_array,
    split_before,
    flatten_bytes,
)
from loadbay.llm.tasks import kept_between_tasks

# Token ID columns are binary, with values packed in this dtype.
ID_TYPE = np.dtype("<u4")
_MEMO_BYTES, _MEMO_CHUNKS = 40 * 1024 * 1024, 1024
# Split pattern used by tokenizers that mark word ends and drop whitespace.
_WORD_END_PATTERN = {
    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
}
# Splitting off punctuation leaves far fewer distinct words. None of these occur in contractions.
_PUNCTUATION = ".,;:!?#$%&*)"
# Tokenizer steps that always end a token where whitespace follows a visible character,
# or where one of the punctuation marks above follows an ASCII letter.
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": _WORD_END_PATTERN,
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "Whitespace"},
    {"type": "BertPreTokenizer"},
)
# Tokenizer steps whose output is unaffected by splitting the text at those boundaries.
_LOCAL_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {"type": "NFC"},
    {"type": "NFD"},
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class WordCache:
    """Cache of per-word function results. When full, it evicts all but the current lookup's words.

    Backed by an Arrow table, which holds several times as many words as a dict of the same size.
    """

    def __init__(
        self, compute: Callable[[list[str]], Iterable], result_type: pa.DataType
    ):
        self._compute = compute
        self._schema = pa.schema({"word": pa.binary(), "result": result_type})
        self._known = self._schema.empty_table()

    def lookup(self, vocabulary: pa.Array) -> pa.Array:
        """Return the result for each word, computing cache misses. Words must be distinct."""
        indices = pc.index_in(self._known["word"], vocabulary.cast(pa.binary()))
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(vocabulary)), hits)
        uncached_words = vocabulary.take(misses)
        results = list(self._compute(as_list(uncached_words.cast(pa.large_string()))))
        new_entries = pa.table([uncached_words, results], schema=self._schema)
        entries = pa.concat_tables(
            [self._known.filter(indices.is_valid()), new_entries]
        ).combine_chunks()
        is_full = (
            self._known.nbytes > _MEMO_BYTES
            or self._known["word"].num_chunks > _MEMO_CHUNKS
        )
        self._known = (
            entries if is_full else pa.concat_tables([self._known, new_entries])
        )
        return (
            entries["result"].take(np.argsort(np.append(hits, misses))).combine_chunks()
        )


class Encoder:
    """Serializable tokenizer that is sent to the executors, so only the driver needs its file."""

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_bytes()
        self._encodes_by_word = _encodes_by_word(json.loads(self._definition))
        self._end_id = end_id
        max_id = max(
            end_id, *Tokenizer.from_buffer(self._definition).get_vocab().values()
        )
        self.id_type = np.dtype("<u2") if max_id < 1 << 16 else ID_TYPE

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with ``end_id`` after each text, and their offsets.

        The IDs match ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation,
        and use the narrowest ``id_type`` that fits the vocabulary.
        """
        content, offsets = flatten_bytes(texts)
        is_boundary = (
            _find_word_starts(content)
            if self._encodes_by_word
            else np.zeros(len(content), bool)
        )
        words = split_before(content, offsets, is_boundary)
        ids_per_word = _get_cached_tokenizer(self._definition, self.id_type).lookup(
            words.vocabulary
        )
        ids, byte_offsets = flatten_bytes(ids_per_word.take(words.codes))
        offsets = byte_offsets[words.bounds] // self.id_type.itemsize
        terminated_ids = np.insert(
            np.frombuffer(ids, self.id_type), offsets[1:], self._end_id
        )
        return terminated_ids, offsets + np.arange(len(offsets))


def _find_word_starts(content: bytes) -> np.ndarray:
    codes = np.frombuffer(content, np.uint8)
    is_boundary = np.zeros(len(content), bool)
    # Non-ASCII whitespace may continue a run, so only split next to a visible ASCII character.
    is_space = codes == SPACE
    is_visible = (codes > SPACE) & (codes < 0x7F)
    is_boundary[1:] = is_visible[:-1] & (is_space[1:] | (codes[1:] == ord("\n")))
    is_boundary[:-1] |= is_space[:-1] & is_visible[1:]
    is_letter = (codes | 0x20) - ord("a") < 26
    punctuation_mask = content.translate(
        bytes(chr(code) in _PUNCTUATION for code in range(256))
    )
    is_boundary[1:] |= is_letter[:-1] & np.frombuffer(punctuation_mask, bool)[1:]
    return is_boundary


@kept_between_tasks
def _get_cached_tokenizer(definition: bytes, id_type: np.dtype) -> WordCache:
    """Return the tokenizer wrapped in a word cache that is reused across tasks."""
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_words(words: list[str]) -> Iterable[bytes]:
        for start in range(0, len(words), 1024):
            batch = words[start : start + 1024]
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            ids = np.array(encoding.ids, id_type)
            yield from as_list(to_binary_array(ids, offsets * id_type.itemsize))

    return WordCache(encode_words, pa.binary())


def _encodes_by_word(definition: dict) -> bool:
    """Return whether word-by-word encoding is known to match full-text encoding."""

    def get_steps(section: str, sequence_key: str) -> list[dict]:
        step = definition[section]
        return step.get(sequence_key, [step]) if step else []

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(spec.items() <= step.items() for spec in specs)

    find_delimiter = re.compile(rf"[\s{_PUNCTUATION}]").search
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        bool(pre_tokenizers)
        and matches_any(pre_tokenizers[0], _SPLITTING_STEPS)
        and all(matches_any(step, _LOCAL_STEPS) for step in pre_tokenizers[1:])
        and all(
            matches_any(step, _LOCAL_STEPS)
            for step in get_steps("normalizer", "normalizers")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or find_delimiter(token["content"])
            for token in definition["added_tokens"]
        )
    )
