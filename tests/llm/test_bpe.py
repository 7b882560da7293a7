import os
from pathlib import Path

import pytest
import tokenizers

from auditlens.llm import bpe
from rows import documents


@pytest.fixture(scope="module")
def vocabulary_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_equal_the_tokenizers_library(spark, vocabulary_file):
    definition = vocabulary_file.read_text(encoding="utf-8")
    library = tokenizers.Tokenizer.from_file(str(vocabulary_file))
    odd = ["It's 12ΑΣ x\x1cy\x85z<|endoftext|>é!!", "<|startoftext|>", "İ é ﬁ ½ 你好​　 ok", "ab" * 3000, "don't WE'LL 'S"]
    docs = documents(spark, [(200 + k, t, "en", "s", 1) for k, t in enumerate(odd)])
    encoded = bpe.encode(docs, definition, keep_text=True)
    for row in bpe.decode(encoded, definition).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    one_pass = bpe.encode(docs, definition, decoded="decoded").select("doc_id", "ids", "decoded")
    assert one_pass.exceptAll(bpe.decode(encoded, definition).select("doc_id", "ids", "decoded")).count() == 0
