import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from skyfold.llm.packing import SEQUENCE, fill, pack

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_token_is_packed_once(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice(["It's", "Größe,", "42nd", "a", "STRASSE", "…x", "don't'", "x-ray--", "a$$$", "<|endoftext|>", "é"], int(n))) for n in rng.integers(0, 900, 120)]
    texts += [None, "", " \n", "x" * 30_000, "a b c"]
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 3}", "other") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, length string")
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in pack(df, TOKENIZER).collect():
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    plain = Tokenizer.from_file(TOKENIZER)
    assert len(docs) == len(texts)
    for i, text in enumerate(texts):
        ids, at = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(docs[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert zlib.crc32(ids[at:at + r.length].tobytes()) == r.ids_crc32
            at += r.length
        assert at == len(ids)
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= SEQUENCE
    assert pack(df.limit(0), TOKENIZER).count() == 0


def test_sequences_hold_the_target_mixture():
    rng = np.random.default_rng(0)
    shares, lengths, sources = np.array([0.6, 0.3, 0.1]), [], []
    for source, share in enumerate(shares):
        tokens = int(share * 400_000)
        while tokens > 0:
            lengths.append(min(tokens, 256 if rng.random() < 0.8 else int(rng.integers(1, 256))))
            sources.append(source)
            tokens -= lengths[-1]
    held = defaultdict(lambda: np.zeros(3))
    for i, sequence, _ in fill(lengths, sources, shares, np.zeros(3)):
        held[sequence][sources[i]] += lengths[i]
    whole = np.array([held[s] for s in range(len(held))])
    assert (whole.sum(1)[:-1] >= 0.97 * SEQUENCE).mean() > 0.97
    drift = np.cumsum(whole, 0)[:-5] - shares * np.cumsum(whole.sum(1))[:-5, None]
    assert np.abs(drift).max() < 2 * 256
