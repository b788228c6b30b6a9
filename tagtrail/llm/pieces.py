"""Encoding texts as subword pieces and decoding them again.

A text is cut at its blanks into marked words.  The best segmentation of a word
is the one with the highest summed piece score.  The distinct words of a batch
are visited in sorted order, which is a depth-first walk of their prefix tree:
forward scores of the prefix that a word shares with the one before it are kept.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"
#: Takes the place of a mark that the text itself holds; no valid text has it.
_LITERAL_MARK = "\ud800"
#: A character spelled in bytes costs this much more than the rarest piece.
_BYTES_COST = 10.0
#: About so many of the first pieces are equally frequent (Mandelbrot's offset).
_FLAT_RANKS = 100
#: Texts whose distinct words are held at once.
_TEXTS = 2500


class PieceModel:
    """Pieces of a SentencePiece model file with byte pieces, and their log chances.

    A unigram model states the chances.  A byte-pair model only ranks its
    pieces, so their chances are estimated from the ranks.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        usual = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        scores = np.array([model.get_score(i) for i in usual])
        if (scores == np.rint(scores)).all():
            # Merge ranks: the chance of a piece falls with its rank by Zipf's law.
            scores = -np.log(_FLAT_RANKS - scores)
        # A mark only ever opens a word.
        self.pieces = {p: (s, i) for s, i in zip(scores.tolist(), usual) if MARK not in (p := model.id_to_piece(i))[1:]}
        # Every ending of a piece; null where it is no piece itself.
        self.endings = {p[i:]: None for p in self.pieces for i in range(len(p))} | self.pieces
        self.rarest = min(score for score, _ in self.pieces.values()) - _BYTES_COST
        self.spelled = [b""] * len(ids)
        for byte, i in self.bytes.items():
            self.spelled[i] = bytes([byte])
        for piece, (_, i) in self.pieces.items():
            self.spelled[i] = piece.replace(MARK, " ").encode()

    def encode_words(self, words: set[str]) -> dict[str, array]:
        """Piece ids of each distinct word, which is given without its mark."""
        endings, out = self.endings, {}
        scores, starts, ids = [0.0], [0], [-1]  # by end position in the marked word
        last = ""
        for word in sorted(words):
            marked = MARK + word.replace(MARK, _LITERAL_MARK)
            shared = 0
            for a, b in zip(last, marked):
                if a != b:
                    break
                shared += 1
            del scores[shared + 1:], starts[shared + 1:], ids[shared + 1:]
            for end in range(shared + 1, len(marked) + 1):
                best, start, piece = scores[end - 1] + self.rarest, end - 1, -1
                for begin in range(end - 1, -1, -1):
                    hit = endings.get(marked[begin:end], False)
                    if hit is False:
                        break  # no longer piece ends here
                    if hit and scores[begin] + hit[0] > best:
                        best, start, piece = scores[begin] + hit[0], begin, hit[1]
                scores.append(best)
                starts.append(start)
                ids.append(piece)
            last, path, end = marked, [], len(marked)
            while end:
                if ids[end] >= 0:
                    path.append(ids[end])
                else:
                    char = marked[end - 1].replace(_LITERAL_MARK, MARK)
                    path.extend(self.bytes[b] for b in reversed(char.encode()))
                end = starts[end]
            out[word] = array("i", path[::-1])
        return out

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Piece ids of every text; null stays null and '' has no pieces."""
        # Texts are cut twice, as the words of all texts at once would fill the memory.
        words: set[str] = set()
        for text in texts:
            words.update(text.split(" ") if text else [])
        coded = self.encode_words(words)
        return [None if text is None else np.frombuffer(
            b"".join(map(coded.__getitem__, text.split(" ") if text else [])), np.int32) for text in texts]

    def decode(self, ids: np.ndarray | None) -> str | None:
        """The text whose pieces these are."""
        if ids is None:
            return None
        return b"".join(map(self.spelled.__getitem__, ids.tolist()))[1:].decode()


def _model_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(text: Column, model_file: str | None = None) -> Column:
    """struct<pieces array<int>, exact boolean> of a text column.

    ``exact`` tells whether decoding the pieces gives the text back.  The model
    file must exist on every executor; it defaults to the 32k piece model in
    the folder named by TOKENIZER_DIR.  Null texts have null pieces.
    """
    path = _model_file(model_file)

    @F.pandas_udf("struct<pieces: array<int>, exact: boolean>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = PieceModel(path)
        for batch in batches:
            batch = batch.astype(object).where(batch.notna(), None).tolist()
            for start in range(0, len(batch), _TEXTS):
                texts = batch[start:start + _TEXTS]
                ids = model.encode(texts)
                yield pd.DataFrame({"pieces": ids, "exact": [model.decode(i) == t for i, t in zip(ids, texts)]})

    return run(text)


def decode_pieces(pieces: Column, model_file: str | None = None) -> Column:
    """Text of an array of piece ids; null stays null."""
    path = _model_file(model_file)

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = PieceModel(path)
        for ids in batches:
            yield pd.Series([model.decode(i) for i in ids], dtype=object)

    return run(pieces)
