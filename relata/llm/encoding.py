"""Tokenizing whole texts with a stored byte-pair tokenizer file, word by word.

Such a tokenizer cuts a text into words by a pattern and merges each word on
its own, so a word has the same ids wherever it stands. Arrow finds the
distinct space-separated pieces of a batch, each worker remembers the ids of
words met lately, and only new words reach the tokenizer's merge model.
"""

from __future__ import annotations

import json
import os
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Words met lately whose ids one worker remembers, in two generations of this
# many (about 200 bytes each). A memory bound only: ids never depend on it.
REMEMBERED_WORDS = 400_000

# Text bytes encoded at once.
BATCH_BYTES = 16 << 20

# The byte-level pre-tokenizer's own word pattern.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                      r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Texts in which a space meets other white space or the text's edge: their
# pieces can't be cut at every space, so they are encoded as one piece.
_SPACE = r"\s\x0b\x1c-\x1f\x{85}\pZ"
_UNEVEN = rf"(?:^|[{_SPACE}]) | (?:[{_SPACE}]|$)"

_encoders: dict[str, "TextEncoder"] = {}


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def encoder(path: str) -> "TextEncoder":
    """This worker process's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary."""
    level, letters = ByteLevel(add_prefix_space=False, use_regex=False), {}
    for code in [*range(0x800), *range(0x800, 0xD800, 0x800), *range(0xE000, 0x110000, 0x1000)]:
        if code >= 0x100 and len(letters) >= 243:
            break
        char = chr(code)
        letters.update(zip(char.encode(), level.pre_tokenize_str(char)[0][0]))
    return letters


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, exactly as the
    tokenizer does without adding special tokens: where a text spells one out,
    it becomes that token's id."""

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        self._tokenizer = Tokenizer.from_file(path)
        self._model, self._normalizer = self._tokenizer.model, self._tokenizer.normalizer
        with open(path, encoding="utf-8") as f:
            steps = json.load(f)["pre_tokenizer"]
        split = [s["pattern"]["Regex"] for s in steps.get("pretokenizers", []) if s["type"] == "Split"]
        self._words = regex.compile(split[0] if split else BYTE_LEVEL_PATTERN)
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._letters = _byte_letters()
        self._remembered = remembered
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as bytes (empty for NULL and empty texts)."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        out, start = [], 0
        while start < len(texts):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + BATCH_BYTES, "right")))
            out += self._encode(texts.slice(start, stop - start))
            start = stop
        return out

    def _encode(self, texts: pa.Array) -> list[bytes]:
        uneven, spelled_out = pc.match_substring_regex(texts, _UNEVEN), pa.array(np.zeros(len(texts), bool))
        for token in self._added:
            spelled_out = pc.or_(spelled_out, pc.match_substring(texts, token))
        uneven = pc.or_(uneven, spelled_out)
        # The first piece of a text has no space before it; a leading space
        # makes all other pieces alike and marks the first one.
        cut = pc.split_pattern(pc.if_else(uneven, "", texts), " ")
        counts = pc.list_value_length(cut).to_numpy(zero_copy_only=False)
        first = np.cumsum(counts) - counts
        flat = cut.flatten().dictionary_encode()
        words, place = flat.dictionary.to_pylist(), flat.indices.to_numpy(zero_copy_only=False)
        place = place.astype(np.int64)
        opening = {k: i for i, k in enumerate(dict.fromkeys(place[first].tolist()))}
        place[first] = [len(words) + opening[k] for k in place[first].tolist()]
        ids = [self._piece(" " + w) for w in words] + [self._piece(words[k]) for k in opening]

        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        pool, begins = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(sizes) - sizes
        taken = sizes[place]
        ends = np.cumsum(taken)
        row = pool[np.repeat(begins[place] - (ends - taken), taken) + np.arange(taken.sum())]
        bounds = np.append(0, ends)[np.append(first, len(place))].tolist()
        out = [row[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
        for i in np.flatnonzero(uneven.to_numpy(zero_copy_only=False)).tolist():
            text = texts[i].as_py()
            out[i] = self._whole(text) if spelled_out[i].as_py() else self._piece(text)
        return out

    def _whole(self, text: str) -> bytes:
        """A text with special tokens in it, by the tokenizer itself."""
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        if self._normalizer:
            piece = piece.lower() if piece.isascii() else self._normalizer.normalize_str(piece)
            piece = piece.strip(" ")
        # Letters with at most a stop or comma after them need no pattern.
        bare = piece[1:] if piece[:1] == " " else piece
        if bare.isalpha():
            return self._recent.get(piece) or self._word(piece)
        if bare[-1:] in (".", ",") and bare[:-1].isalpha():
            words = [piece[:-1], piece[-1]]
        else:
            words = self._words.findall(piece)
        return b"".join([self._recent.get(w) or self._word(w) for w in words])

    def _word(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            spelled = word.encode().decode("latin-1").translate(self._letters)
            found = [t.id for t in self._model.tokenize(spelled)]
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(self._recent) >= self._remembered:
            self._older, self._recent = self._recent, {}
        self._recent[word] = ids
        return ids
