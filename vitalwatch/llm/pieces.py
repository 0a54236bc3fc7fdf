"""SentencePiece encoding and decoding as a Viterbi search over many words at once.

A text is cut where a run of spaces begins; no piece crosses such a cut.
Each distinct word is segmented once per slice, and words of equal length
advance through the search together: at every position the hashes of all
substrings that end there probe the sorted hashes of the pieces, and a
vectorised maximum stores the back-pointer.

What the search maximises follows the model file. For unigram files it is
the sum of piece scores. For merge-order (BPE) files a path counts only if
no merge would have crossed the border between two neighbouring pieces;
exactly one such path exists, the one that merging gives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwatch.llm.words import SpanHasher, text_slices

_SLICE_BYTES = 4 << 20
_CELLS = 1 << 20
_REMEMBERED = 1 << 20
_LIKELY = np.uint64((1 << 20) - 1)
_MARK = "▁"
_UNIGRAM, _MERGES = 1, 2
_NORMAL, _CONTROL, _DEFINED, _BYTE = 1, 3, 4, 6
_NEVER = np.int64(1) << 60


class PieceModel:
    """Pieces, scores and search tables read from the bytes of a SentencePiece model file.

    The file must have byte fallback and leave texts unnormalised: with
    anything else decoding could not return the text. Raises ValueError.
    """

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        self.merges = spec.trainer_spec.model_type == _MERGES
        if spec.trainer_spec.model_type not in (_UNIGRAM, _MERGES):
            raise ValueError("only unigram and BPE piece models can be searched")
        if spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces or not spec.trainer_spec.byte_fallback:
            raise ValueError("the model changes texts or lacks byte fallback, so decoding could not return them")
        self.prefix = spec.normalizer_spec.add_dummy_prefix
        kinds = np.array([p.type for p in spec.pieces])
        texts = [p.piece.replace(_MARK, " ") for p in spec.pieces]
        self.scores = np.array([p.score for p in spec.pieces], np.float32)
        self.byte_ids = np.zeros(256, np.int64)
        raw = []
        for k, text in enumerate(texts):
            if kinds[k] == _BYTE:
                value = int(text[3:5], 16)
                self.byte_ids[value] = k
                raw.append(bytes([value]))
            else:
                raw.append(b"" if kinds[k] == _CONTROL else text.encode())
        usable = np.isin(kinds, (_NORMAL, _DEFINED))
        if self.merges:
            usable &= self._read_merges(texts, usable)
        if any(usable[k] and " " in t.lstrip(" ") for k, t in enumerate(texts)):
            raise ValueError("a piece spans several words")
        self.unknown_score = np.float32(self.scores[usable].min() - 10)
        self.longest = max(len(t) for k, t in enumerate(texts) if usable[k])
        lengths = np.array([len(b) for b in raw], np.int64)
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        self.body = np.frombuffer(b"".join(raw), np.uint8)
        hashes = SpanHasher(self.body)(self.starts, self.ends)
        ids = np.flatnonzero(usable)
        order = ids[np.argsort(hashes[ids])]
        self.keys, self.ids = hashes[order], order
        self.likely = np.zeros(int(_LIKELY) + 1, bool)  # most substrings are no piece, and this tells without a search
        self.likely[self.keys & _LIKELY] = True
        self._forget()

    def _read_merges(self, texts: list[str], usable: np.ndarray) -> np.ndarray:
        """Replay each piece's merges; keep the pieces along its left and right edge with the rank at which each arises."""
        known = {t: k for k, t in enumerate(texts) if usable[k]}
        rank = (-self.scores).astype(np.int64)
        last: dict[int, tuple[int, int]] = {}
        reached = np.zeros(len(texts), bool)
        for text, k in known.items():
            parts = list(text)
            while len(parts) > 1:
                options = [(rank[known[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in known]
                if not options:
                    break
                i = min(options)[1]
                if len(parts) == 2:
                    last[k] = (known.get(parts[0], -1), known.get(parts[1], -1))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            reached[k] = len(parts) == 1
        depth = max(map(len, texts)) + 1
        self.edges = np.full((2, len(texts) + 1, depth), -1, np.int64)
        for side in (0, 1):  # the right edge of a left neighbour, the left edge of a right one
            for k in known.values():
                chain = [k]
                while chain[-1] in last and (part := last[chain[-1]][1 - side]) >= 0:
                    chain.append(part)
                self.edges[side, k, : len(chain)] = chain[::-1]
        self.rank = np.append(np.where([len(t) == 1 for t in texts], -1, rank), _NEVER)
        pairs, made = [], []
        for text, k in known.items():
            for cut in range(1, len(text)):
                if text[:cut] in known and text[cut:] in known:
                    pairs.append(known[text[:cut]] * len(texts) + known[text[cut:]])
                    made.append(rank[k])
        order = np.argsort(pairs)
        self.pairs, self.pair_rank = np.array(pairs, np.int64)[order], np.array(made, np.int64)[order]
        self.checked, self.checked_ok = np.full(1 << 20, -1, np.int64), np.zeros(1 << 20, bool)
        return reached

    def _border_holds(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between two pieces; -1 stands for an unknown character."""
        size = len(self.scores)
        names = left * size + right
        slots = (names * 0x9E3779B1 >> 7) & (len(self.checked) - 1)
        out = self.checked_ok[slots]
        missing = np.flatnonzero((self.checked[slots] != names) & (left >= 0) & (right >= 0))
        if len(missing):
            new, back = np.unique(names[missing], return_inverse=True)
            holds = self._check_borders(*np.divmod(new, size))
            out[missing] = holds[back]
            # Where two pairs share a slot, the one written last stays, in both arrays alike.
            self.checked[slots[missing]] = names[missing]
            self.checked_ok[slots[missing]] = out[missing]
        return out | (left < 0) | (right < 0)

    def _check_borders(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether no merge of pieces along the two edges comes before both have grown past it."""
        size = len(self.scores)
        holds = np.ones(len(left), bool)
        one, other = self.edges[0, left], self.edges[1, right]
        for i in range(one.shape[1] - 1):
            if not (one[:, i] >= 0).any():
                break
            for j in range(other.shape[1] - 1):
                live = np.flatnonzero((one[:, i] >= 0) & (other[:, j] >= 0) & holds)
                if not len(live):
                    break
                x, y = one[live, i], other[live, j]
                spot = np.minimum(np.searchsorted(self.pairs, x * size + y), len(self.pairs) - 1)
                hit = self.pairs[spot] == x * size + y
                x_gone, y_gone = self.rank[one[live, i + 1]], self.rank[other[live, j + 1]]
                made = self.pair_rank[spot]
                together = (self.rank[x] < y_gone) & (self.rank[y] < x_gone)
                holds[live[hit & together & (made < x_gone) & (made <= y_gone)]] = False
        return holds

    def _search(self, hasher: SpanHasher, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best last piece and its length at each position of equally long words; ``borders`` (word, position) are byte offsets."""
        n, length = borders.shape[0], borders.shape[1] - 1
        best = np.full((n, length + 1), -np.inf, np.float32)
        best[:, 0] = 0
        piece, back = np.full((n, length + 1), -1, np.int64), np.zeros((n, length + 1), np.int64)
        rows = np.arange(n)
        for end in range(1, length + 1):
            sizes = np.arange(min(end, self.longest), 0, -1)  # longest first, so it wins a tie
            begin = borders[:, end - sizes]
            hashes = hasher(begin, np.broadcast_to(borders[:, end : end + 1], begin.shape))
            found = self.likely[hashes & _LIKELY]
            some = hashes[found]
            at = np.minimum(np.searchsorted(self.keys, some), len(self.keys) - 1)
            ids = np.full(hashes.shape, -1)
            ids[found] = np.where(self.keys[at] == some, self.ids[at], -1)
            found = ids >= 0
            if self.merges:
                allowed = found & np.isfinite(best[:, end - sizes])
                r, c = np.nonzero(allowed & (end > sizes))
                allowed[r, c] = self._border_holds(piece[r, end - sizes[c]], ids[r, c])
                # Only pieces of nothing but spaces tie; merged from the left, they leave the shortest one last.
                gain = np.where(allowed, -sizes.astype(np.float32), np.float32(-np.inf))
                gain[:, -1] = np.where(found[:, -1], gain[:, -1], -1)
            else:
                gain = best[:, end - sizes] + np.where(found, self.scores[ids], np.float32(-np.inf))
                gain[:, -1] = np.where(found[:, -1], gain[:, -1], best[:, end - 1] + self.unknown_score)
            pick = gain.argmax(1)
            best[:, end], piece[:, end], back[:, end] = gain[rows, pick], ids[rows, pick], sizes[pick]
        return piece, back

    def _segment(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids) of the words ``start:end`` of ``data``."""
        hasher = SpanHasher(data)
        letters = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        low, high = np.searchsorted(letters, start), np.searchsorted(letters, end)
        owners, places, ids = [], [], []
        order = np.argsort(high - low, kind="stable")
        sizes = (high - low)[order]
        for length in np.unique(sizes):
            group = order[np.searchsorted(sizes, length) : np.searchsorted(sizes, length, "right")]
            step = max(1, _CELLS // int(length * self.longest))
            for k in range(0, len(group), step):
                words = group[k : k + step]
                borders = letters[low[words, None] + np.arange(length + 1)]
                piece, back = self._search(hasher, borders)
                at, rows = np.full(len(words), length), np.arange(len(words))
                while len(rows):
                    token = piece[rows, at]
                    plain = token >= 0
                    owners.append(words[rows[plain]])
                    places.append(borders[rows, at - back[rows, at]][plain])
                    ids.append(token[plain])
                    for r, a in zip(rows[~plain].tolist(), at[~plain].tolist(), strict=True):
                        span = np.arange(borders[r, a - 1], borders[r, a])
                        owners.append(np.full(len(span), words[r]))
                        places.append(span)
                        ids.append(self.byte_ids[data[span]])
                    at = at - back[rows, at]
                    rows, at = rows[at > 0], at[at > 0]
        if not ids:
            return np.zeros(0, np.int64), np.zeros(len(start), np.int64)
        owner, place, token = map(np.concatenate, (owners, places, ids))
        return token[np.lexsort((place, owner))], np.bincount(owner, minlength=len(start))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids of each text) of the texts that ``offsets`` cut out of ``data``."""
        data, offsets = _with_plain_marks(data, offsets)
        if self.prefix:  # a space before every text that isn't empty
            begins = offsets[:-1][np.diff(offsets) > 0]
            data = np.insert(data, begins, 32)
            offsets = offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
        space = data == 32
        start = space & ~np.concatenate([[False], space[:-1]]) if len(data) else space
        start[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(start)
        end = np.append(start[1:], len(data))
        names, where, word = np.unique(SpanHasher(data)(start, end), return_index=True, return_inverse=True)
        self._learn(data, names, start[where], end[where])
        at = np.searchsorted(self.words, names)[word]
        begins, each = self.word_starts[at], self.word_sizes[at]
        flat = np.repeat(begins - (np.cumsum(each) - each), each) + np.arange(each.sum())
        totals = np.concatenate([[0], np.cumsum(each)])[np.searchsorted(start, offsets)]
        return self.word_ids[flat], np.diff(totals)

    def _learn(self, data: np.ndarray, names: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Segment the words that earlier slices did not have; what is remembered stays below a fixed size."""
        if len(self.words) > _REMEMBERED or len(self.word_ids) > 8 * _REMEMBERED:
            self._forget()
        at = np.searchsorted(self.words, names)
        known = at < len(self.words)
        known[known] = self.words[at[known]] == names[known]
        new = np.flatnonzero(~known)
        ids, counts = self._segment(data, start[new], end[new])
        begins = len(self.word_ids) + np.cumsum(counts) - counts
        self.word_ids = np.concatenate([self.word_ids, ids])
        self.words = np.insert(self.words, at[new], names[new])
        self.word_starts = np.insert(self.word_starts, at[new], begins)
        self.word_sizes = np.insert(self.word_sizes, at[new], counts)

    def _forget(self) -> None:
        self.words, self.word_ids = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.word_starts, self.word_sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(bytes, offsets) of the texts that runs of ``counts`` ids stand for."""
        lengths = self.ends[ids] - self.starts[ids]
        ends = np.cumsum(lengths)
        data = self.body[np.repeat(self.starts[ids] - (ends - lengths), lengths) + np.arange(lengths.sum())]
        offsets = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        if self.prefix:
            data = np.delete(data, offsets[:-1][np.diff(offsets) > 0])
            offsets = offsets - np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
        return data, offsets


def _with_plain_marks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts in which the mark that pieces write for a space is a space, as the pieces can't tell the two apart."""
    marks = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)) if len(data) > 2 else data[:0]
    if not len(marks):
        return data, offsets
    data = data.copy()
    data[marks] = 32
    gone = np.concatenate([marks + 1, marks + 2])
    return np.delete(data, gone), offsets - np.searchsorted(np.sort(gone), offsets)


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, token_ids, n_tokens, decoded) of every row of ``docs`` (doc_id, text, any others), whole texts.

    ``decoded`` is the text that the ids stand for: equal to ``text``, but for
    U+2581, which pieces write for a space and which comes back as one. Null
    texts count as empty, and an empty text has no ids. Rows that repeat a doc_id
    are encoded each for itself, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceModel(model))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        for batch in batches:
            for row, offsets, data in text_slices(batch.column(1), _SLICE_BYTES):
                ids, counts = pieces.encode(data, offsets)
                back, ends = pieces.decode(ids, counts)
                borders = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                texts = pa.StringArray.from_buffers(len(counts), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(back.tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(counts)),
                        pa.ListArray.from_arrays(borders, pa.array(ids, pa.int32())),
                        pa.array(counts, pa.int64()),
                        texts,
                    ],
                    ["doc_id", "token_ids", "n_tokens", "decoded"],
                )

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(encode, "doc_id long, token_ids array<int>, n_tokens long, decoded string")
