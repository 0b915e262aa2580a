"""Pack tokenized documents into fixed-length training sequences with little padding.

Each document is cut into whole sequences and a rest. The rests of a window of
documents are packed by minimum bin slack: every sequence starts with the longest
rest left, and a bitset of reachable sums finds the multiset of other rests that
comes closest to filling it.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.session import ship_by_value

ship_by_value(__name__)

SEQUENCE_TOKENS = 2048
#: Token that ends each document.
END_TOKEN = 1
#: Documents whose rests are packed together; bounds a task's memory.
WINDOW_DOCS = 20_000
#: How byte-level vocabularies of this family split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Byte strings of a byte-level vocabulary, which writes each byte as one printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte_of[c] for c in t): i for t, i in vocabulary.items() if all(c in byte_of for c in t)}


def encoder(vocabulary: str) -> Callable[[str], np.ndarray]:
    """A function from text to token ids, given the content of a ``tokenizers`` file. Its
    added tokens are found in texts, as that library does by default."""
    import tiktoken

    content = json.loads(vocabulary)
    added = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
    ranks = byte_ranks({t: i for t, i in content["model"]["vocab"].items() if t not in added})
    encoding = tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)

    @cache
    def slower():
        from tokenizers import Tokenizer

        return Tokenizer.from_str(vocabulary)

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # it gives up on very long runs of white space
            return np.array(slower().encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def fill(counts: np.ndarray, room: int) -> list[int]:
    """Lengths, out of the multiset that ``counts`` holds by length, whose sum is the
    largest that fits ``room``. Bit s of ``reach`` says that some choice sums to s."""
    reach, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in np.flatnonzero(counts[: room + 1])[::-1].tolist():
        left, copies = min(int(counts[length]), room // length), 1
        while left and not reach >> room & 1:
            k = min(copies, left)
            steps.append((length, k, reach))
            reach |= reach << (length * k) & mask
            left, copies = left - k, copies * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, k, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * k
            total -= length * k
    return chosen


def pack(lengths: list[int], size: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Indices of ``lengths`` (1 to ``size``) grouped into sequences of at most ``size``."""
    waiting: dict[int, list[int]] = {}
    for i, n in enumerate(lengths):
        waiting.setdefault(n, []).append(i)
    counts = np.bincount(lengths, minlength=size + 1)
    sequences, longest = [], size
    while True:
        while longest and not counts[longest]:
            longest -= 1
        if not longest:
            return sequences
        counts[longest] -= 1
        chosen = [longest, *fill(counts, size - longest)]
        for n in chosen[1:]:
            counts[n] -= 1
        sequences.append([waiting[n].pop() for n in chosen])


def _packer(vocabulary: str, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, next_id = encoder(vocabulary), TaskContext.get().partitionId() << 40
        rests, docs = [], 0

        def out(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [[]] * 7)], names)

        def packed() -> pa.RecordBatch:
            nonlocal next_id
            rows, groups = [], pack([len(r[2]) // 4 for r in rests], size)
            for k, group in enumerate(groups):
                filled = sum(len(rests[i][2]) for i in group) // 4
                # The last sequence of a window may be far from full: cut it at powers of two.
                cuts = [size] if k < len(groups) - 1 else [1 << b for b in range(filled.bit_length() - 1, -1, -1) if filled >> b & 1]
                at = 0
                for i in group:
                    doc_id, start, ids, total = rests[i]
                    while ids:
                        piece = ids[: 4 * (cuts[0] - at)]
                        rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total, next_id, at))
                        start, at, ids = start + len(piece) // 4, at + len(piece) // 4, ids[len(piece) :]
                        if at == cuts[0]:
                            cuts, at, next_id = cuts[1:] or [size], 0, next_id + 1
                next_id += at > 0
            rests.clear()
            return out(rows)

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encode(text.as_py() or ""), END_TOKEN).astype("<u4")
                whole = len(ids) // size * size
                for start in range(0, whole, size):
                    rows.append((doc_id, start, size, zlib.crc32(ids[start : start + size]), len(ids), next_id, 0))
                    next_id += 1
                if whole < len(ids):
                    rests.append((doc_id, whole, ids[whole:].tobytes(), len(ids)))
                docs += 1
                if docs % WINDOW_DOCS == 0:
                    yield packed()
            yield out(rows)
        yield packed()

    return run


def pack_documents(docs: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document: where it starts in the document and lies in its sequence.

    ``vocabulary`` names a byte-level BPE file on the machine that plans the job
    (default: ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names); its
    bounded content is sent with the tasks. A null or empty text is its end token
    alone; a null id stays null. Sequences never span partitions, so nothing is
    shuffled; their ids are unique but not gapless.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        content = f.read()
    fields = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_packer(content, size), fields)
