"""Encoding against the tokenizers library, and the transducer against a plain list."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from citescope.llm import bpe
from citescope.llm.lexicon import Lexicon

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_transducer_gives_places():
    rng = random.Random(3)
    words = sorted({bytes(rng.choices(b"abcd", k=rng.randrange(1, 7))) for _ in range(600)})
    lexicon = Lexicon.compiled(words).mapped()
    assert lexicon.places(words).tolist() == list(range(len(words)))
    others = [w + b"x" for w in words] + [b"", b"abcd" * 9]
    assert set(lexicon.places(others).tolist()) == {-1}
    assert len(lexicon.arcs) < sum(map(len, words)) / 3
    assert Lexicon.compiled([]).mapped().places([b"a"]).tolist() == [-1]


def test_ids_equal_those_of_the_library(spark):
    rng = random.Random(4)
    library = Tokenizer.from_file(FILE)
    letters = "ab 's\n\t  12é漢!?\x1c\x85\xa0́ \U0001f600࢏౜"
    texts = ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(400)]
    texts += [None, "", " ", "a" * 30_000, "ab" * 500, "the <|endoftext|> end<|endoftext|>", "<|endoftext|", "It's  we'll\r\n  done  "]
    texts += ["the same words again and again"] * 5
    texts += ["".join(f"a{chr(c)} " for c in range(start, start + 4096) if not 0xD800 <= c < 0xE000)
              for start in range(0, 0x110000, 4096)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens long")
    got = {r.doc_id: r for r in bpe.encode(docs, FILE, decode=True).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids, repr(text)[:80]
        assert got[i].n_tokens == len(ids)
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False) == (text or "")
    assert bpe.encode(docs.limit(0), FILE).count() == 0
