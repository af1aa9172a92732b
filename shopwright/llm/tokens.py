"""Token ids of whole texts by a tokenizer file, with each distinct piece of text encoded once."""

from __future__ import annotations

import json
import os
from array import array
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopwright.llm.shingles import within

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Pieces that a task remembers; beyond, it starts anew. With their ids about 200 bytes each.
KEPT = 300_000


def load(path: str) -> Tokenizer:
    """The tokenizer in a .json file, for one thread: Spark runs one task for each core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceEncoder:
    """Encodes texts by pieces, for tokenizers whose pre-tokenizer always splits before a lone space.

    Byte-level BPE joins a space only to what follows it, and vocabularies with word ends drop white
    space. So a text's ids are those of its pieces between spaces, one after the other, and since
    words repeat, few pieces have to be encoded. Texts with other white space beside a space are
    encoded whole. Strings of special tokens are read as the tokenizer does by default.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = load(path)
        self.known: dict[str, bytes] = {}
        special = self.tokenizer.get_added_tokens_decoder()
        #: A special token parts pieces that are encoded in one go.
        self.mark = next(((i, t.content) for i, t in special.items() if not (t.lstrip or t.rstrip or t.single_word)), None)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and their number for each text (null: none)."""
        texts = pc.fill_null(texts, "")
        split = pc.split_pattern(texts, " ")
        length = pc.list_value_length(split).to_numpy().astype(np.int64)
        start = np.cumsum(length) - length
        coded = split.flatten().dictionary_encode()
        code, pieces = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        # pieces that don't stand between two other characters and a lone space
        bare = pc.equal(pc.utf8_trim_whitespace(pieces), pieces).to_numpy(zero_copy_only=False) & (pc.binary_length(pieces).to_numpy() > 0)
        tail = pc.equal(pc.utf8_rtrim_whitespace(pieces), pieces).to_numpy(zero_copy_only=False)
        edge = ~bare[code]
        edge[start] = ~tail[code[start]] & (length > 1)
        whole = np.flatnonzero(np.add.reduceat(edge, start, dtype=np.int64)) if len(edge) else np.empty(0, np.int64)
        # the first piece of a text has no space before it, and a text to encode whole is its own first piece
        first = pieces.take(pa.array(code[start])).to_pylist()
        used = np.ones(len(code), dtype=bool)
        for i in whole:
            first[i] = texts[int(i)].as_py()
            used[start[i] + 1 : start[i] + length[i]] = False
        heads = {text: k for k, text in enumerate(dict.fromkeys(first), len(pieces))}
        code[start] = np.fromiter(map(heads.__getitem__, first), np.int64, len(first))
        seen = np.zeros(len(pieces) + len(heads), dtype=bool)
        seen[code[used]] = True
        spaced = pc.binary_join_element_wise("", pieces.filter(pa.array(seen[: len(pieces)])), " ").to_pylist()
        found = self._ids(spaced + list(heads))
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begin, flat = np.cumsum(size) - size, np.frombuffer(b"".join(found), dtype="<u4")
        at = (np.cumsum(seen) - 1)[code[used]]
        n = size[at]
        owner = np.repeat(np.arange(len(length)), length)[used]
        return flat[np.repeat(begin[at], n) + within(n)], np.bincount(owner, n, len(length)).astype(np.int64)

    def _ids(self, pieces: list[str]) -> list[bytes]:
        if len(self.known) > KEPT:
            self.known.clear()
        new = [p for p in pieces if p not in self.known]
        if self.mark:
            number, text = self.mark
            alone = [p for p in new if text in p]
            together = [p for p in new if text not in p] if alone else new
            for at in range(0, len(together), 1000):
                part = together[at : at + 1000]
                ids = array("I", self.tokenizer.encode_batch_fast([text.join(part)], add_special_tokens=False)[0].ids)
                ends = np.flatnonzero(np.frombuffer(ids, dtype="<u4") == number).tolist()
                raw, begin = ids.tobytes(), 0
                for piece, end in zip(part, [*ends, len(ids)], strict=True):
                    self.known[piece] = raw[4 * begin : 4 * end]
                    begin = end + 1
            new = alone
        for piece in new:
            self.known[piece] = array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        return [self.known[p] for p in pieces]


#: How byte-level BPE parts texts into words before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, then others."""
    plain = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteEncoder:
    """Encodes texts by a byte-level BPE vocabulary whose ids follow the order of its merges.

    Such a vocabulary is a plain ranking of byte strings, which tiktoken merges several times as fast as
    tokenizers does, with the same ids.
    """

    def __init__(self, vocabulary: dict) -> None:
        import tiktoken

        special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
        byte = byte_alphabet()
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    @staticmethod
    def fits(vocabulary: dict) -> bool:
        """Whether this tokenizer file is of that kind: default byte-level steps, and merges in the order of their ids."""
        before, model = vocabulary["pre_tokenizer"] or {}, vocabulary["model"]
        if vocabulary["normalizer"] or before.get("type") != "ByteLevel" or before["add_prefix_space"] or not before["use_regex"]:
            return False
        if model["type"] != "BPE" or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in vocabulary["added_tokens"]):
            return False
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        return all(a < b for a, b in zip(merged, merged[1:]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and their number for each text (null: none)."""
        found = [self.encoding.encode_to_numpy(t or "", allowed_special="all") for t in texts.to_pylist()]
        return np.concatenate([np.empty(0, np.uint32), *found]), np.fromiter(map(len, found), np.int64, len(found))


def encoder(path: str) -> ByteEncoder | PieceEncoder:
    """The faster encoder that suits the tokenizer in a .json file."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)
    return ByteEncoder(vocabulary) if ByteEncoder.fits(vocabulary) else PieceEncoder(path)


def text_slices(texts: pa.Array, limit: int = 3_000_000) -> list[slice]:
    """Consecutive slices of texts with about ``limit`` bytes each, or one text if it has more."""
    from shopwright.llm.shingles import slices

    return list(slices(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), limit))
