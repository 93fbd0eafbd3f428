"""Vocabulary of a SentencePiece model, and texts cut where no piece can reach across."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import sentencepiece

#: Cached results per worker and table; a full table starts anew.
CACHE_SIZE = 200_000


def default_model() -> str:
    """The model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass
class Vocabulary:
    """Pieces with their ids and scores; a space stands for the model's word mark.

    Only models with byte pieces, the mark before a text and no other normalisation are
    supported; every text then has an exact segmentation and comes back unchanged.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    texts: list[bytes]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read the model on the Spark driver; tasks get this small object instead."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids, scores, byte_ids, texts = {}, {}, [0] * 256, []
        for k in range(model.get_piece_size()):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                byte_ids[int(piece[3:5], 16)] = k
                texts.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(k) or model.is_unknown(k) or model.is_unused(k):
                texts.append(b"")
            else:
                word = piece.replace("▁", " ")
                ids[word], scores[word] = k, model.get_score(k)
                texts.append(word.encode())
        if not all(byte_ids) or any(" " in w.lstrip(" ") or "\n" in w for w in ids):
            raise ValueError(f"{path}: needs byte pieces, and none across words or lines")
        return cls(ids, scores, byte_ids, texts)


#: Pieces lie within one of these parts of a text.
parts = re.compile(r"\n| *[^ \n]+| +").findall


class Cache(dict):
    """Results of ``make`` by argument, for arguments that come again and again."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        if len(self) >= CACHE_SIZE:
            self.clear()
        self[key] = value = self.make(key)
        return value
