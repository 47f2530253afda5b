"""Words are put together from the units that the tokenizer cuts them into."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np

from natalstar.llm import jobs, token_files

#: Made-up words with contractions, capitals, digits, accents and marks.
TEXTS = ["It's I'LL ''s 'Sun,", "Ärger!! été&&& 12a3. ÿ", "a'b'd'm'", "o'clock... (don't)"]


def test_plain_words_need_no_whole_pass():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    want = [np.array(e.ids, dtype="<u4").tobytes() for e in tokenizer.encode_batch(TEXTS, add_special_tokens=False)]
    encoder = token_files.WordEncoder(jobs.tokenizer_file())
    encoder._tokenizer = SimpleNamespace(model=tokenizer.model)
    assert encoder.encode(TEXTS) == want
