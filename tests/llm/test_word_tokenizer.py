"""Word-by-word ids equal those of the tokenizer library, letter by letter."""

import os
import sys
import unicodedata

import numpy as np

from clickpulse.llm.packing import WordTokenizer


def test_western_letters_get_the_ids_of_the_library():
    coder = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words = [chr(point) + other for point in range(0x80, 0x180) for other in ("a", "É", chr(point), ",", "'s")]
    for word in words:
        assert np.frombuffer(coder.encode(word), "<u4").tolist() == coder.tokenizer.encode(word, add_special_tokens=False).ids, word


def test_letters_that_normalising_splits_keep_their_ids_before_punctuation():
    coder = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    split = [chr(point) for point in range(0x80, sys.maxunicode + 1)
             if chr(point).isalpha() and not 0xAC00 <= point < 0xD7A4 and not unicodedata.normalize("NFC", chr(point).lower())[-1:].isalpha()]
    assert "\u095c" in split
    for word in [before + letter + mark for letter in split for before in ("", "a") for mark in (",", "!?", "...")]:
        assert np.frombuffer(coder.encode(word), "<u4").tolist() == coder.tokenizer.encode(word, add_special_tokens=False).ids, word
