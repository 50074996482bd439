import os
import random
import zlib

import numpy as np
import pytest
from flowsentry.llm.packing import ChunkTokenizer, pack, plan_bins, word_vocabulary
from invented import documents, words
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def vocabulary():
    return word_vocabulary(os.environ["TOKENIZER_DIR"])


def test_every_piece_has_its_place_and_its_own_ids(spark, vocabulary):
    rng = random.Random(1)
    rows = [(i, " ".join(words(rng, int(rng.lognormvariate(3, 1.2)) + 1))) for i in range(400)]
    rows += [(400, None), (401, ""), (402, "It's <|endoftext|> ΣΑΣ\x00 ﬁ a\x1cb 12,5 Ünï…"), (None, "a b"), (5, rows[5][1]), (403, "k " * 515)]
    got = pack(documents(spark, rows, extra=("piece", "rank")), vocabulary, capacity=256).toPandas()
    whole = Tokenizer.from_str(vocabulary)
    ids = {d: whole.encode(t or "", add_special_tokens=False).ids + [0] for d, t in rows}
    assert sorted(got[got.piece == 0].doc_id.fillna(-1)) == sorted(-1 if d is None else d for d, _ in rows)
    for r in got.itertuples():
        own = ids[None if np.isnan(r.doc_id) else int(r.doc_id)]
        assert r.start == 256 * r.piece and r.length == min(256, len(own) - r.start)
        assert r.ids_crc32 == zlib.crc32(np.array(own[r.start:r.start + r.length], "<u4").tobytes())
    for _, bins in got.sort_values("offset").groupby("sequence_id"):
        assert (bins.offset.to_numpy() == np.cumsum(bins.length) - bins.length).all() and bins.length.sum() <= 256
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 256) + 1


def test_gaps_are_filled_by_one_two_or_three_pieces():
    assert plan_bins({60: 1, 40: 1}, 100).bins == 1
    assert plan_bins({60: 2, 25: 2, 15: 2}, 100).bins == 2
    assert plan_bins({55: 3, 20: 3, 14: 3, 11: 3, 44: 1}, 100).bins == 4
    assert plan_bins({}, 100).bins == 0
    assert plan_bins({100: 10**12, 1: 5}, 100).bins == 10**12 + 1


def test_forgetting_chunks_changes_nothing(vocabulary):
    import pyarrow as pa
    rng = random.Random(2)
    t = ChunkTokenizer(vocabulary, remember=50)
    for _ in range(5):
        column = pa.array([" ".join(words(rng, 60)), None, "x"])
        ids, at = t.encode_column(column)
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [t.whole.encode(x or "", add_special_tokens=False).ids for x in column.to_pylist()]


def test_empty_table(spark, vocabulary):
    assert pack(documents(spark, []), vocabulary).count() == 0
