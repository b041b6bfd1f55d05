"""Batch encoding of texts into token ids."""

from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from stintlab.llm.batches import lengths_to_offsets

# Matches Latin letters, which normalisation only lower-cases, and any trailing punctuation that
# cannot start a contraction or a special token.
PLAIN_WORD_PATTERN = (
    r"""^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!"#$%&)*+,./:;=?|-]*)$"""
)
# Per-word encoding is used only if it matches whole-text encoding on these texts.
PROBE_TEXTS = (
    "  The QUICK brown\tfox,\r\njumps... over it!? Élan, Größe; AÑO: ÿÞ",
    "it's 12.5% <|endoftext|> é ́x ΟΔΟΣ İ a b 漢字 don't x,y",
    "",
)
WORDS_PER_BATCH = 4096
TEXTS_PER_CALL = 64


class TextEncoder:
    """Encodes texts to the same ids as a `tokenizers` tokenizer, without adding special tokens.

    A byte-level tokenizer that lower-cases and drops whitespace encodes each word independently.
    Each distinct word is then tokenized only once, which is about ten times faster. Other
    tokenizers fall back to whole texts. Truncation and padding are disabled on the given tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._full = tokenizer
        self._full.no_truncation()
        self._full.no_padding()
        pre_tokenize = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._byte_spellings = [pre_tokenize(chr(code))[0][0] for code in range(256)]
        probes = pa.array(PROBE_TEXTS)
        self.by_word = self._by_word(probes).equals(self._by_text(probes))

    def encode(self, texts: pa.StringArray) -> pa.LargeListArray:
        """Return the token ids of each text. Texts must not be null."""
        ids = self._by_word(texts) if self.by_word else self._by_text(texts)
        _release_unused_memory()
        return ids

    def _by_text(self, texts: pa.StringArray) -> pa.LargeListArray:
        chunks = []
        for start in range(0, len(texts), TEXTS_PER_CALL):
            batch = texts.slice(start, TEXTS_PER_CALL).to_pylist()
            encodings = self._full.encode_batch_fast(batch, add_special_tokens=False)
            chunks.append(
                pa.array(
                    [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
                )
            )
        return pa.concat_arrays(chunks)

    def _by_word(self, texts: pa.StringArray) -> pa.LargeListArray:
        words, word_counts = _dictionary_encode_words(texts)
        _release_unused_memory()
        ids_by_word = self._of_words(words.chunks[-1].dictionary)
        _release_unused_memory()
        batches = zip(words.chunks, word_counts, strict=True)
        return pa.concat_arrays(
            [_concat_lists(ids_by_word.take(chunk.indices), n) for chunk, n in batches]
        )

    def _of_words(self, distinct_words: pa.StringArray) -> pa.LargeListArray:
        """Return each word's token ids, encoding letters and punctuation separately where possible."""
        matches = pc.extract_regex(distinct_words, PLAIN_WORD_PATTERN)
        letters = pc.utf8_lower(pc.struct_field(matches, "letters")).fill_null("")
        remainders = pc.coalesce(pc.struct_field(matches, "marks"), distinct_words)
        segment_ids = pa.concat_arrays(
            [
                _encode_distinct_words(letters, self._merge_letters),
                _encode_distinct_words(remainders, self._by_text),
            ]
        )
        interleaved_order = np.arange(len(segment_ids)).reshape(2, -1).T.ravel()
        return _concat_lists(
            segment_ids.take(interleaved_order), np.full(len(letters), 2)
        )

    def _merge_letters(self, words: pa.StringArray) -> pa.LargeListArray:
        """Encode already normalised words with the tokenizer's model, bypassing its pipeline."""
        tokenize = self._full.model.tokenize
        ids = array("I")
        offsets = array("q", [0])
        for start in range(0, len(words), WORDS_PER_BATCH):
            joined_words = "-".join(words.slice(start, WORDS_PER_BATCH).to_pylist())
            for tokens in map(
                tokenize, joined_words.translate(self._byte_spellings).split("-")
            ):
                for token in tokens:
                    ids.append(token.id)
                offsets.append(len(ids))
        return pa.LargeListArray.from_arrays(np.asarray(offsets), np.asarray(ids))


def _release_unused_memory() -> None:
    """Shrink Arrow's memory pool, which retains several times the input size even between tasks."""
    pa.default_memory_pool().release_unused()


def _dictionary_encode_words(
    texts: pa.StringArray,
) -> tuple[pa.ChunkedArray, list[np.ndarray]]:
    """Split texts in batches; return the words, encoded with one dictionary, and per-text counts."""
    batch_starts = range(0, len(texts), TEXTS_PER_CALL)
    batches = [
        pc.ascii_split_whitespace(texts.slice(start, TEXTS_PER_CALL))
        for start in batch_starts
    ]
    words = pa.chunked_array([batch.flatten() for batch in batches]).dictionary_encode()
    return words, [batch.value_lengths().to_numpy() for batch in batches]


def _encode_distinct_words(
    words: pa.StringArray, encode: Callable
) -> pa.LargeListArray:
    dict_array = words.dictionary_encode()
    return encode(dict_array.dictionary).take(dict_array.indices)


def _concat_lists(lists: pa.LargeListArray, counts: np.ndarray) -> pa.LargeListArray:
    """Concatenate consecutive lists in groups whose sizes are given by `counts`."""
    return pa.LargeListArray.from_arrays(
        lists.offsets.take(lengths_to_offsets(counts)), lists.values
    )
