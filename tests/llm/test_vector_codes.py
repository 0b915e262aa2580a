"""Vector codes against plain nearest-entry searches over all entries."""

import hashlib
import math
from collections import Counter

import numpy as np

from paylens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows):
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    points = np.floor(np.array([r[1] for r in rows], float) * 256).astype(int).reshape(len(rows), 16, -1)
    books = points[:64].transpose(1, 0, 2).copy()
    for last in (False, False, True):
        distance = ((points[:, :, None] - books[None]) ** 2).sum(-1)
        code, error = distance.argmin(2), distance.min(2).sum(1)
        for part, entry in np.ndindex(*books.shape[:2]) if not last else ():
            own = points[code[:, part] == entry, part]
            if len(own):
                books[part, entry] = own.sum(0) // len(own)
    of_label = Counter()
    for r, e in zip(rows, error):
        of_label[r[2]] += int(e)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return {r[0]: ("".join(f"{i:02x}" for i in c), int(e), of_label[r[2]], digest) for r, c, e in zip(rows, code, error)}


def test_codes_match_a_search_over_all_entries(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 0.3, (600, 32)).astype(np.float32)
    vectors[100:200] = vectors[0]  # copies, and with them entries at equal distances
    vectors[300:400] = np.round(vectors[300:400] * 4) / 4
    rows = [(i, v.tolist(), None if i % 7 == 0 else i % 3, "clash") for i, v in enumerate(vectors)]
    rows += [(700, None, 1, ""), (701, [None] * 32, 1, ""), (702, [float("nan")] * 32, 1, ""), (703, [float("-inf")] * 32, 1, "")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = plain_codes(rows)
    assert {r[0]: tuple(r)[1:] for r in vector_codes.compress_vectors(table).collect()} == want
    few = rows[:9]
    assert {r[0]: tuple(r)[1:] for r in vector_codes.compress_vectors(spark.createDataFrame(few, SCHEMA)).collect()} == plain_codes(few)
    nothing = vector_codes.compress_vectors(table.where("embedding is null"))
    assert nothing.count() == 0 and nothing.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]


def test_a_full_cell_table_starts_anew():
    rng = np.random.default_rng(5)
    entries = rng.integers(-200, 200, (64, 4))
    table = vector_codes.CellTable(entries, 16)
    for _ in range(12):
        points = rng.integers(-400, 400, (9_000, 4))
        entry, distance = table.assign(points)
        all_distances = ((points[:, None] - entries) ** 2).sum(2)
        assert (entry == all_distances.argmin(1)).all() and (distance == all_distances.min(1)).all()
        assert len(table.known) <= vector_codes._MEMO_CELLS
