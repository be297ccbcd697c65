"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards and builds a word-level FM-index per shard. It finds all
benchmark phrases by backward search, locates their occurrences, and merges the matched words into
spans. Documents are never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A phrase is
any ``phrase_words`` consecutive words of a benchmark item, or the whole item if it is shorter.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from loadbay.llm import arrays
from loadbay.llm.fm_index import FmIndex
from loadbay.llm.tables import (
    select_id_and_text,
    rename_columns_by_position,
    stored,
    text_or_empty,
)
from loadbay.llm.tasks import Columns, map_texts

BLOCK_BYTES = 8 * 1024 * 1024
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_MATCHES_SCHEMA = f"""
    n_words long, n_hit long, word_spans {_SPANS_TYPE}, byte_spans {_SPANS_TYPE}, item_ids array<string>"""
# Lowercases word bytes and maps all other bytes to spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else arrays.SPACE for b in range(256)
).lower()
# Document separator symbol. Word symbols start at the next value.
_SEPARATOR = 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    phrase_words: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document with its phrase matches against ``benchmark(item_id, text)``.

    The output has ``doc_id``, ``n_words``, ``n_hit`` (the number of matched words), the merged
    ``word_spans`` and ``byte_spans``, and the distinct matching ``item_ids`` as sorted strings.

    Null or empty text in either table has no words, and matches never cross document boundaries.
    Items with a null ID are matched but omitted from ``item_ids``. Duplicate items have no effect;
    duplicate documents and those with null IDs each get their own row. Other columns are dropped.

    The benchmark is broadcast in blocks of at most ``block_bytes`` plus one item. Each block takes
    one pass over the documents, and the block size does not affect the result.
    """
    df, phrases = _search_all_but_last_block(
        select_id_and_text(docs), benchmark, phrase_words, block_bytes
    )
    return map_texts(df, partial(_search_shard, phrases), _MATCHES_SCHEMA)


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    phrase_words: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace each span found by :func:`find_contamination` with a newline.

    The result contains no benchmark phrases. A document is dropped if all its words are removed, or
    if the words around a removed span form a new match. Documents without a match, including those
    with null or empty text, are unchanged. All other columns are preserved.
    """
    renamed = rename_columns_by_position(docs)
    df, phrases = _search_all_but_last_block(
        renamed, benchmark, phrase_words, block_bytes
    )
    other_cols = [name for name in renamed.columns if name != "text"]
    clean_fn = partial(_decontaminate_shard, phrases)
    cleaned = map_texts(
        df, clean_fn, "text string, is_cut boolean, is_dropped boolean", other_cols
    )
    cleaned = cleaned.filter(~col("is_dropped"))
    if df is not renamed:
        # The benchmark has multiple blocks, and edited texts were only rechecked against the last.
        cleaned = stored(cleaned)
        changed = cleaned.filter("is_cut")
        unchanged = cleaned.filter(~col("is_cut"))
        df, phrases = _search_all_but_last_block(
            changed, benchmark, phrase_words, block_bytes
        )
        rechecked = map_texts(
            df, partial(_search_shard, phrases), _MATCHES_SCHEMA, changed.columns
        )
        cleaned = unchanged.union(
            rechecked.filter(col("n_hit") == 0).select(changed.columns)
        )
    return cleaned.select(renamed.columns).toDF(*docs.columns)


class _PhraseIndex:
    """The tokenized items and phrase offsets of one benchmark block."""

    def __init__(self, items: list[tuple[str | None, str]], phrase_words: int):
        self.item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        content, offsets = arrays.flatten_bytes_with_spaces(
            pa.array([text for _, text in items], pa.string())
        )
        self.words, _, _ = arrays.split_at_spaces(
            content.translate(_NORMALIZATION_TABLE), offsets
        )
        word_counts = np.diff(self.words.bounds)
        phrase_counts = np.maximum(word_counts - phrase_words + 1, word_counts > 0)
        self.starts = arrays.expand_ranges(self.words.bounds[:-1], phrase_counts)
        self.lengths = np.repeat(np.minimum(word_counts, phrase_words), phrase_counts)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield benchmark items in one or more blocks, fetching one partition at a time."""
    items = benchmark.select(
        col("item_id").cast("string"), make_valid_utf8(text_or_empty())
    )
    block, num_bytes = [], 0
    for item_id, text in items.toLocalIterator():
        if num_bytes >= block_bytes:
            yield block
            block, num_bytes = [], 0
        block.append((item_id, text))
        num_bytes += len(f"{item_id}{text}".encode())
    yield block


def _search_all_but_last_block(
    df: DataFrame, benchmark: DataFrame, phrase_words: int, block_bytes: int
) -> tuple[DataFrame, Broadcast]:
    """Return ``df`` with matches from any earlier blocks, and the last block as a broadcast."""
    if phrase_words < 1:
        raise ValueError("a phrase needs at least one word")
    input_cols, phrases = df.columns, None
    for block in _iter_benchmark_blocks(benchmark, block_bytes):
        if phrases is not None:
            search_fn = partial(_search_shard, phrases)
            df = stored(map_texts(df, search_fn, _MATCHES_SCHEMA, input_cols))
            phrases.unpersist()
        phrases = df.sparkSession.sparkContext.broadcast(
            _PhraseIndex(block, phrase_words)
        )
    return df, phrases


def _search_shard(block: Broadcast, shard: pa.RecordBatch) -> Columns:
    content, byte_offsets = arrays.flatten_bytes_with_spaces(shard["text"])
    words, byte_starts, byte_ends = arrays.split_at_spaces(
        content.translate(_NORMALIZATION_TABLE), byte_offsets
    )
    starts, ends, item_ids = _find_occurrences(block.value, words)
    if "word_spans" in shard.schema.names:
        prev_starts, prev_ends = arrays.flatten_spans(shard["word_spans"], words.bounds)
        starts = np.append(starts, prev_starts)
        ends = np.append(ends, prev_ends)
        for ids, prev_ids in zip(item_ids, shard["item_ids"].to_pylist()):
            ids.update(prev_ids)

    # Offset spans by document index so that spans from adjacent documents are not merged.
    doc_idx = arrays.find_item_indices(words.bounds, starts)
    starts, ends = arrays.merge_spans(starts + doc_idx, ends + doc_idx)
    doc_idx = arrays.find_item_indices(
        words.bounds + np.arange(len(words.bounds)), starts
    )
    starts, ends = starts - doc_idx, ends - doc_idx
    return {
        "n_words": np.diff(words.bounds),
        "n_hit": np.bincount(doc_idx, ends - starts, len(shard)).astype(np.int64),
        "word_spans": arrays.group_spans_by_item(starts, ends, words.bounds),
        "byte_spans": arrays.group_spans_by_item(
            byte_starts[starts], byte_ends[ends - 1], byte_offsets
        ),
        "item_ids": [sorted(ids - {None}) for ids in item_ids],
    }


def _find_occurrences(
    phrases: _PhraseIndex, words: arrays.DictionaryEncodedWords
) -> tuple[np.ndarray, np.ndarray, list]:
    """Return each occurrence's start and end word offsets, and each document's matched item IDs."""
    index = FmIndex(
        np.insert(words.codes + _SEPARATOR + 1, words.bounds[1:], _SEPARATOR)
    )
    codes = pc.index_in(phrases.words.vocabulary, words.vocabulary)
    symbols = pc.add(codes, _SEPARATOR + 1).fill_null(0).to_numpy()[phrases.words.codes]
    first_rows, counts = index.search(symbols, phrases.starts, phrases.lengths)

    # Deduplicate matches so that a phrase shared by many items is located only once.
    matched = np.flatnonzero(counts)
    matches = np.stack([first_rows, counts, phrases.lengths])[:, matched]
    (first_rows, counts, lengths), phrase_to_match = np.unique(
        matches, axis=1, return_inverse=True
    )
    positions = index.locate(arrays.expand_ranges(first_rows, counts))
    doc_idx = arrays.find_item_indices(
        words.bounds + np.arange(len(words.bounds)), positions
    )
    match_idx = np.repeat(np.arange(len(counts)), counts)

    items_by_match = [set() for _ in counts]
    item_ids = phrases.item_ids.take(
        arrays.find_item_indices(phrases.words.bounds, phrases.starts[matched])
    )
    for i, item_id in zip(phrase_to_match.ravel().tolist(), arrays.as_list(item_ids)):
        items_by_match[i].add(item_id)
    items_by_doc = [set() for _ in words.bounds[1:]]
    for pair_key in np.unique(doc_idx * len(counts) + match_idx).tolist():
        items_by_doc[pair_key // len(counts)] |= items_by_match[pair_key % len(counts)]
    return positions - doc_idx, positions - doc_idx + lengths[match_idx], items_by_doc


def _decontaminate_shard(block: Broadcast, shard: pa.RecordBatch) -> Columns:
    matches = _search_shard(block, shard)
    texts = arrays.as_list(shard["text"])
    is_contaminated = matches["n_hit"] > 0
    for row in np.flatnonzero(is_contaminated):
        content, spans = texts[row].encode(), matches["byte_spans"][row].as_py()
        offsets = [
            0,
            *(span[key] for span in spans for key in ("start", "end")),
            len(content),
        ]
        texts[row] = b"\n".join(
            content[a:b] for a, b in zip(offsets[::2], offsets[1::2])
        ).decode()
    texts = pa.array(texts, pa.string())
    is_dropped = is_contaminated & (matches["n_hit"] == matches["n_words"])
    if len(recheck_rows := np.flatnonzero(is_contaminated & ~is_dropped)):
        new_matches = _search_shard(
            block, pa.record_batch({"text": texts.take(recheck_rows)})
        )
        is_dropped[recheck_rows] = new_matches["n_hit"] > 0
    return {"text": texts, "is_cut": is_contaminated, "is_dropped": is_dropped}
