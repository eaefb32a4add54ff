"""Byte-level BPE encoding and decoding of whole corpora, from a ``tokenizer.json`` file.

Each task processes its partition in batches of several megabytes, deduplicates the words in each
batch, and applies merges to all of them at once using the pair occurrence index. The output matches
the ``tokenizers`` library, which is used here only for Unicode normalisation and character classes.
"""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscope.errors import SettingsError, SizeError
from riskscope.llm.pair_index import Merges
from riskscope.llm.support import tasks
from riskscope.llm.support.arrays import Ragged
from riskscope.llm.support.words import is_space

BATCH_BYTES = 8 << 20
MAX_FILE_BYTES = 64 << 20

# Default byte-level pre-tokenization pattern, used unless the tokenizer file specifies another.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Pre-tokenization pattern that treats whitespace only as a delimiter.
_SPACELESS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# UTF-8 lead bytes of whitespace characters.
_WHITESPACE_LEAD_BYTES = b" \t\n\v\f\r\xc2\xe1\xe2\xe3"


class Tokenizer:
    """A byte-level BPE tokenizer, loaded from a local file on the driver.

    Special tokens are recognised in the input but never added. Truncation and padding are not
    applied. Raises ``SettingsError`` if the file requires any other unsupported feature.
    """

    def __init__(self, path: str | Path):
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise SizeError(f"a tokenizer file of more than {MAX_FILE_BYTES:,} bytes")
        config = json.loads(Path(path).read_text("utf-8"))
        _check_supported(config)
        model = config["model"]
        vocabulary = config["model"]["vocab"]
        self.pattern = regex.compile(_get_split_pattern(config["pre_tokenizer"]))
        stub_config = config | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self.normaliser = tokenizers.Tokenizer.from_str(
            json.dumps(stub_config)
        ).normalizer
        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        alphabet = _bytes_to_unicode()
        suffix = model.get("end_of_word_suffix") or ""
        self.byte_ids = np.array([vocabulary[char] for char in alphabet], np.int32)
        self.last_byte_ids = np.array(
            [vocabulary[char + suffix] for char in alphabet], np.int32
        )
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        rules = [
            [vocabulary[token] for token in (*pair, "".join(pair))] for pair in pairs
        ]
        self.merges = Merges(np.array(rules, np.int32).reshape(-1, 3))

        # Without a decoder, tokens decode to their vocabulary strings, separated by spaces.
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        has_decoder = config["decoder"] is not None
        id_to_bytes = {
            idx: (
                token.translate(char_to_byte).encode("latin-1")
                if has_decoder
                else token.encode()
            )
            for token, idx in vocabulary.items()
            if token not in self.specials
        } | {idx: token.encode() for token, idx in self.specials.items()}
        self.tokens = pa.array(
            [id_to_bytes.get(idx) for idx in range(max(id_to_bytes) + 1)], pa.binary()
        )
        self.separator = b"" if has_decoder else b" "

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Null texts are treated as empty."""
        chunks, text_bounds = self._chunks(texts)
        words, chunk_bounds, special_ids = self._words(chunks.dictionary)

        word_bytes = Ragged.of_binary(words.dictionary)
        symbols = self.byte_ids[word_bytes.values]
        last_indices = word_bytes.bounds[1:] - 1
        symbols[last_indices] = self.last_byte_ids[word_bytes.values[last_indices]]
        merged = self.merges.apply(Ragged(symbols, word_bytes.bounds))

        # Null words are placeholders for special tokens, whose rows follow the distinct words.
        row_indices = words.indices.fill_null(-1).to_numpy().copy()
        row_indices[row_indices < 0] = len(merged) + np.arange(len(special_ids))
        token_lookup = Ragged.of_lengths(
            np.append(merged.values, special_ids),
            np.append(merged.lengths, np.ones_like(special_ids)),
        )
        ids_by_chunk = token_lookup.take(row_indices).joined(chunk_bounds)
        ids = ids_by_chunk.to_list().take(chunks.indices)
        return Ragged(
            ids.values.to_numpy(), ids.offsets.to_numpy()[text_bounds].astype(np.int64)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        tokens = self.tokens.take(pc.if_else(in_range, flat_ids, None))
        bounds = Ragged.of_lengths(
            flat_ids, ids.value_lengths().fill_null(0).to_numpy()
        ).bounds
        bounds -= np.searchsorted(np.flatnonzero(tokens.is_null()), bounds)
        token_lists = pa.ListArray.from_arrays(
            pa.array(bounds, pa.int32()), tokens.drop_null()
        )
        joined = pc.binary_join(token_lists, self.separator).to_pylist()
        return pa.array(
            [text.decode("utf-8", "replace") for text in joined], pa.string()
        )

    def _chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts before the last space of a run, giving chunks that encode independently."""
        text = Ragged.of_binary(texts)
        starts_word = np.ones(256, bool)
        starts_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in self.specials)]
        ] = False
        spaces = np.flatnonzero(is_space(text.values[:-1]))
        is_boundary = np.zeros(len(text.values) + 1, bool)
        is_boundary[text.bounds] = True
        is_boundary[
            spaces[starts_word[text.values[spaces + 1]] & ~is_boundary[spaces + 1]]
        ] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        chunks = Ragged(text.values, chunk_bounds).to_binary().dictionary_encode()
        return chunks, np.searchsorted(chunk_bounds, text.bounds)

    def _words(
        self, chunks: pa.Array
    ) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
        """Return the words (null for special tokens), chunk bounds and special token ids."""
        longest_first = sorted(self.specials, key=len, reverse=True)
        special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        reference_splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(self.pattern.pattern), "removed", invert=True
        )
        normalise = self.normaliser.normalize_str if self.normaliser else str
        find_words = self.pattern.findall

        def pre_tokenise(text: str) -> list[str]:
            text = normalise(text)
            # The faster regex engine may classify recently added Unicode characters differently.
            if text.isascii() or text.strip().isprintable():
                return find_words(text)
            return [word for word, _ in reference_splitter.pre_tokenize_str(text)]

        special_mask = np.zeros(len(chunks), bool)
        for token in self.specials:
            special_mask |= np.asarray(pc.match_substring(chunks, token))
        words, bounds, special_ids = [], [0], []
        for chunk, has_special in zip(
            chunks.to_numpy(zero_copy_only=False), special_mask.tolist()
        ):
            text = chunk.decode("utf-8", "replace")
            if has_special:
                *parts, text = special_pattern.split(text)
                for plain_text, token in zip(parts[0::2], parts[1::2]):
                    words += [*pre_tokenise(plain_text), None]
                    special_ids.append(self.specials[token])
            words += pre_tokenise(text)
            bounds.append(len(words))
        dict_encoded_words = pa.array(words, pa.string()).dictionary_encode()
        return dict_encoded_words, np.array(bounds), np.array(special_ids, np.int32)


def encode(
    documents: DataFrame,
    tokenizer: Tokenizer,
    text_column: str = "text",
    decoded: bool = False,
) -> DataFrame:
    """Add ``token_ids`` for each full text and, if ``decoded`` is set, the round-tripped text.

    Null texts are treated as empty and have no tokens. All rows are preserved and no shuffle is
    needed. Existing columns with the same names are replaced.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenise(texts: pa.Array) -> list:
        ids = tokenizer_bc.value.encode(texts).to_list()
        return [ids, tokenizer_bc.value.decode(ids)] if decoded else [ids]

    schema = "token_ids array<int>" + (", decoded string" if decoded else "")
    text = F.col(text_column).cast("string")
    return tasks.with_computed_columns(documents, text, tokenise, schema, BATCH_BYTES)


def decode(
    df: DataFrame, tokenizer: Tokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text of each id list, including special tokens.

    Null and out-of-vocabulary ids are skipped, and a null list decodes to an empty string. All
    rows are preserved and no shuffle is needed. An existing ``decoded`` column is replaced.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)
    ids = F.col(ids_column).cast("array<long>")
    return tasks.with_computed_columns(
        df, ids, lambda batch: [tokenizer_bc.value.decode(batch)], "decoded string"
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its own character if visible, else to the next unused one from U+0100."""
    unused_chars = map(chr, range(256, 512))
    return [
        chr(b) if chr(b).isprintable() and b != 32 else next(unused_chars)
        for b in range(256)
    ]


def _steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []


def _get_split_pattern(pre_tokenizer: dict | None) -> str:
    match _steps(pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False} as step]:
            if step.get("use_regex", True):
                return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if pattern in (_BYTE_LEVEL_PATTERN, _SPACELESS_PATTERN):
            return pattern
    raise SettingsError("the tokenizer's way of splitting words is not supported")


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    match_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *["normalized"] * bool(config["normalizer"]),
    )
    allowed_steps = [{"type": "NFC"}, {"type": "Lowercase"}]
    if _get_split_pattern(config["pre_tokenizer"]) == _SPACELESS_PATTERN:
        allowed_steps.append(
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        )
    unsupported = {
        "model": model.get("type", "BPE") != "BPE"
        or any(map(model.get, model_options)),
        "decoder": decoder["type"] != "ByteLevel",
        "normaliser": any(
            step not in allowed_steps
            for step in _steps(config["normalizer"], "normalizers")
        ),
        "way of matching special tokens": any(
            any(map(token.get, match_options)) or regex.search(r"\s", token["content"])
            for token in config["added_tokens"]
        ),
    }
    for component, is_unsupported in unsupported.items():
        if is_unsupported:
            raise SettingsError(f"the tokenizer's {component} is not supported")
