import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, normalizers

from quayhouse.llm import tokens
from quayhouse.llm.queries import PACKING_TOKENIZER, STORE_TOKENIZER
from quayhouse.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.made_up import EDGE_CASE_TEXTS

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 \u180e \u200b \u3000\ufeff\u0338\u0301'.,<=-1ΣİéЖ中😀\x00\x7f",
    *(
        "  ",
        " ",
        " ",
        "s",
        "re",
        "ll",
        "The",
        "word",
        "<|endoftext|>",
        "<|startoftext|>",
    ),
]


def encode_with_reference(tokenizer_name, texts):
    """Encode each full text directly with the tokenizers library and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORE_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, name):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 50_000)
    rng = random.Random(13)
    encoder = Encoder(Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"))
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)),
    ]
    encoded_batches = [
        encoder.encode(pa.array(texts).slice(start, 999), 1).to_pylist()
        for start in range(0, len(texts), 999)
    ]
    assert sum(encoded_batches, []) == encode_with_reference(name, texts)
    assert encoder.encode(pa.array([None, ""], pa.string()), 7).to_pylist() == [
        [7],
        [7],
    ]


def test_falls_back_to_full_text_encoding_when_word_splitting_is_unsafe():
    tokenizer = Tokenizer(models.BPE({"^": 0, "a": 2, " ": 3}, []))
    tokenizer.normalizer = normalizers.Prepend("^")
    assert Encoder(tokenizer.to_str()).encode(pa.array(["a a"]), 1).to_pylist() == [
        [0, 2, 3, 2, 1]
    ]
